"""Replace personal data by surrogates that keep a text readable.

Detected are e-mail addresses, phone numbers, card numbers, American social
security numbers, IP addresses, access keys and tokens, and names of persons whom a text names with a form of address at
least once; all their names are then replaced in the whole text, also where they
stand alone, behind initials or in capitals.  Each entity gets one
replacement in the whole corpus (coreference), made from a secret key: the
same kind of thing in the same layout, letter case and script, and for names of
the same gender.  Numbers go through a keyed permutation of their own space, so
different numbers stay different; for every kind a collision check redraws a
replacement that another entity already has or that equals its original.

Texts without personal data come back unchanged, null stays null, and all other
columns are kept.  Rows may repeat or share ids.  Only DataFrame functions run.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata
from collections import defaultdict
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.columns import let
from saleslake.llm.staging import stage

MALE = "Mr|Herr|Señor|Monsieur|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|Госпожа"
#: Forms of address that leave the gender open.
NEUTRAL = "Dr|Prof|Doctor|Professor|Доктор|Профессор"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
AMERICAN = (
    r"(?<![\p{N}+])(?:\+?1[ .-]?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])|\((?!0)\d{3}\)[ .-]?|(?!0)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
)
_GAP = r"(?: ?\(0\) ?| ?[/–] ?|[ \u00A0\u202F.-])?"
#: A plus sign and 8 to 15 digits, the area code perhaps in brackets.
INTERNATIONAL = (
    r"(?<![\p{N}+])\+(?=\d(?:[ \u00A0\u202F./()–-]{0,4}\d){7})"
    rf"\d{{1,3}}(?:[ .-]?\(\d{{2,5}}\)(?:{_GAP}\d){{4,10}}|(?:{_GAP}\d){{5,12}})(?!\d)"
)
#: A leading 0 and at least 9 digits, but no date.
NATIONAL = (
    r"(?<![\p{L}\p{N}+]|\p{N}[.,:/-])(?!\d\d(?:[ ./-]\d\d[ ./-](?:19|20)\d\d(?!\d)|\.\d\d\.?[–-]))"
    rf"(?:\(0\d{{1,5}}\)(?:{_GAP}\d){{4,10}}|0\d(?:{_GAP}\d){{7,14}})(?![\p{{L}}\p{{N}}])"
)
PHONE = f"(?:{AMERICAN}|{INTERNATIONAL}|{NATIONAL})"
#: What a number keeps: the country's code and the 0 before an area code.
PREFIX = r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:\D*\(0\))?|\(?0)"
ADDRESS = r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
#: An address in use on the internet or on one link, with or without a run of zeros left out.
ADDRESS6 = (
    r"(?<![\p{L}\p{N}:])(?i:[23][0-9a-f]{3}|fe80)"
    r"(?:(?::[0-9A-Fa-f]{1,4}){7}|(?::[0-9A-Fa-f]{1,4}){0,5}:(?:(?::[0-9A-Fa-f]{1,4}){1,6}|:))(?![\p{L}\p{N}]|:[0-9A-Fa-f])"
)
CARD = r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]\d{6}[ -]\d{5})(?![\p{L}\p{N}])"
SOCIAL_SECURITY = r"(?<![\p{L}\p{N}+-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{L}\p{N}]|-\d)"
#: What a key keeps, as it tells the service.
KEY_START = "(?:AKIA|ASIA|xox[abprs]-)"
KEY = rf"(?<![\p{{L}}\p{{N}}])(?={KEY_START})(?:[A-Z]{{4}}[0-9A-Z]{{16}}|xox[a-z]-(?=[A-Za-z-]*\d)[0-9A-Za-z-]{{10,120}})(?![\p{{L}}\p{{N}}])"
TOKEN = r"(?<![\p{L}\p{N}])(?=[0-9A-Za-z]*\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|[A-Za-z]{2,4}[-_]?[0-9A-Za-z]{32,120})(?![\p{L}\p{N}])"
TITLE = rf"(?:(?:{MALE}|{FEMALE}|{NEUTRAL})\.? ){{1,3}}+"
#: O'Brien, Müller-Schmidt; not the end of "Smith's".
NAME = r"\p{Lu}['’]?[\p{L}\p{M}]++(?:(?:[-‐‑]|['’](?=\p{Lu}\p{L}))[\p{L}\p{M}]++)*+"
INITIALS = r"(?:\p{Lu}\.[ -]?)"
PARTICLE = "(?:[Vv][ao]n|[Zz]u|[Dd](?:e[lrn]?|[aiu]|os)|[Ll](?:[ae]|[ao]s)|[Ee]l|[Tt]e[nr])"
#: Words that begin a sentence after "Mr K." and are no names.
OPENING = (
    "(?:The|This|That|There|Then|And|But|He|She|It|They|We|You|His|Her|In|On|At|When|Der|Die|Das|Ein|Eine|Er|Sie|Es|Wir|Und|Aber|Dann"
    "|Un|Une|Il|Elle|Et|Mais|Nous|Una|Ella|Pero|Он|Она|Это|Но)"
)
_NAMED = rf"(?:{PARTICLE} ){{0,2}}{NAME}"
_NEXT = rf"(?!{OPENING}(?!\p{{L}})){_NAMED}"
PERSON = rf"(?<!\p{{L}}){TITLE}(?:(?:{INITIALS}|\p{{Lu}} ){{1,4}}{_NEXT}|{_NAMED})(?: (?:{INITIALS}|\p{{Lu}} ){{0,4}}{_NEXT}){{0,3}}"
#: A name without a form of address is noted as "surname:Smith", with the kind of its first word.
BARE = "(surname|given name, (?:male|female|any)):"
ENTITY = f"{EMAIL}|{ADDRESS}|{ADDRESS6}|{SOCIAL_SECURITY}|{CARD}|{PHONE}|{KEY}|{TOKEN}|{PERSON}"
#: Every text with an entity matches this; it is much cheaper to test.
HINT = rf"[@\d]|A[KS]IA|(?:{MALE}|{FEMALE}|{NEUTRAL})[. ]"

CONSONANTS, VOWELS = "bdfgklmnprstvzjh", "aeiouaeiouaeioua"
LATIN, CYRILLIC = "bdfgklmnprstvzjhaeiou", "бдфгклмнпрствзжхаеиоу"
HEX = "0123456789abcdef"
MAX_REDRAWS = 60


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def _parts(mention: Column) -> Column:
    """A mention as (kind, value) parts; ``kept`` parts stay as they are."""

    def part(kind: Column | str, value: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("value"))

    def person(title: Column, words: Column, names: Column) -> Column:
        noted = F.regexp_extract(title, f"^{BARE}", 1)
        given = (
            F.when(title.rlike(rf"(?<!\p{{L}})(?:{MALE})[. ]"), "given name, male")
            .when(title.rlike(rf"(?<!\p{{L}})(?:{FEMALE})[. ]"), "given name, female").otherwise("given name, any")
        )
        first = F.when(noted != "", noted).when(F.size(names) > 1, given).otherwise("surname")

        def pieces(word: Column) -> Column:
            def piece(p: Column) -> Column:
                kept = ~p.rlike(r"^\p{L}") | (p.rlike(f"^{PARTICLE}$") & (F.size(names) > 0))
                kind = F.when(kept, "kept").when(p.rlike(r"^\p{Lu}\.?$"), "initial").when(word == F.get(names, F.lit(0)), first).otherwise("surname")
                return part(kind, p)

            split = F.regexp_extract_all(word, F.lit(r"\p{Lu}\.|[\p{L}\p{M}'’]+|[^\p{L}\p{M}'’]+"), F.lit(0))
            return F.concat(F.array(part("kept", F.lit(" "))), F.transform(split, piece))

        start = F.array(part("kept", F.when(noted != "", "").otherwise(title)))
        return F.concat(start, let(F.flatten(F.transform(words, pieces)), lambda p: F.slice(p, F.lit(2), F.size(p))))

    def named(title: Column) -> Column:
        words = F.split(F.substring(mention, F.char_length(title) + 1, F.char_length(mention)), " ")
        no_name = rf"^(?:{PARTICLE}|[\p{{Lu}}.-]|{INITIALS}+)$"
        return let(words, lambda w: let(F.filter(w, lambda x: ~x.rlike(no_name)), lambda names: person(title, w, names)))

    kind = (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(_whole(ADDRESS)), "address")
        .when(mention.rlike(_whole(ADDRESS6)), "address, version 6")
        .when(mention.rlike(_whole(SOCIAL_SECURITY)), "social security")
        .when(mention.rlike(_whole(CARD)), "card")
        .when(mention.rlike(_whole(PHONE)), "phone")
        .otherwise("token")
    )
    return F.when(mention.rlike(f"^{BARE}|{_whole(PERSON)}"), let(F.regexp_extract(mention, f"^(?:{TITLE}|{BARE})", 0), named)).otherwise(F.array(part(kind, mention)))


def _aliases(found: Column) -> Column:
    """The names, noted as in ``BARE``, by which a text may call the persons among its entities ``found``."""

    def names(mention: Column) -> Column:
        def of(parts: Column) -> Column:
            named = F.filter(parts, lambda p: ~p["kind"].isin("kept", "initial") & ~p["value"].rlike(f"^{PARTICLE}$"))
            full = F.regexp_replace(mention, f"^{TITLE}{INITIALS}*", "")
            words = F.transform(named, lambda p: F.concat(p["kind"], F.lit(":"), p["value"]))
            return F.when(F.size(named) > 1, F.concat(words, F.array(F.concat(named[0]["kind"], F.lit(":"), full)))).otherwise(words)

        return let(_parts(mention), of)

    persons = F.filter(F.array_distinct(found), lambda m: m.rlike(f"^{TITLE}"))
    return F.sort_array(F.array_distinct(F.flatten(F.transform(persons, names))), asc=False)


def _name_of(alias: Column) -> Column:
    return F.regexp_replace(alias, f"^{BARE}", "")


def _pattern(aliases: Column) -> Column:
    """``ENTITY`` or one of the names, the longer ones first; a genitive s may follow them."""
    names = F.transform(aliases, _name_of)
    either = F.sort_array(F.array_distinct(F.concat(names, F.transform(names, F.upper))), asc=False)
    quoted = F.array_join(F.transform(either, lambda n: F.concat(F.lit(r"\Q"), n, F.lit(r"\E"))), "|")
    start, end = rf"{ENTITY}|(?<![\p{{L}}\p{{M}}\p{{N}}]){INITIALS}{{0,4}}(?:", r")(?=[sS]?(?![\p{L}\p{M}\p{N}]))"
    return F.concat(F.lit(start), quoted, F.lit(end))


def _noted(mention: Column, aliases: Column) -> Column:
    """A name without a form of address as in ``BARE``; every other entity as it is."""

    def find(name: Column) -> Column:
        kind = F.regexp_extract(F.get(F.filter(aliases, lambda a: F.upper(_name_of(a)) == name), F.lit(0)), f"^{BARE}", 0)
        return F.concat(F.coalesce(kind, F.lit("")), mention)

    return let(F.upper(F.regexp_replace(mention, f"^{INITIALS}+", "")), find)


def _with_names(found: Column) -> Column:
    """(_pattern, _mentions): the entities ``found`` in a text and the bare names of its persons; no pattern if it has none."""

    def result(pattern: Column, mentions: Column) -> Column:
        return F.struct(pattern.alias("_pattern"), mentions.alias("_mentions"))

    def search(aliases: Column) -> Column:
        def by(pattern: Column) -> Column:
            return result(pattern, F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda m: _noted(m, aliases)))

        return let(_pattern(aliases), by)

    some = F.exists(found, lambda m: m.rlike(f"^{TITLE}"))
    return F.when(some, let(_aliases(found), search)).otherwise(result(F.lit(None).cast("string"), found))


@cache
def _other_letters(key: str) -> tuple[str, str]:
    """Every capital and small letter, and the one of its script that takes its place as an initial."""
    scripts = defaultdict(list)
    for c in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.category(c) == "Lu" and len(c.lower()) == 1:
            scripts[unicodedata.name(c).split()[0], c.isascii()].append(c)
    old, new = "", ""
    for letters in scripts.values():
        letters.sort(key=lambda c: hashlib.sha256(f"{key}|initial|{c}".encode()).digest())
        old, new = old + "".join(letters), new + "".join(letters[1:] + letters[:1])
    return old + old.lower(), new + new.lower()


def _number(text: Column) -> Column:
    return F.conv(F.substring(F.sha2(text, 256), 1, 14), 16, 10).cast("long")


def _permuted(left: Column, right: Column, left_size: Column, right_size: Column, salt: Column) -> Column:
    """A keyed one-to-one shuffle of the pairs (left, right) below the two sizes (a Feistel network)."""
    pair = F.struct(left.alias("l"), right.alias("r"))

    def turn(p: Column, i: Column) -> Column:
        moved = (p["l"] + _number(F.concat_ws("|", salt, i, p["r"]))) % left_size
        return F.struct(moved.alias("l"), ((p["r"] + _number(F.concat_ws("|", salt, i, F.lit("r"), moved))) % right_size).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(3)), pair, turn)


def _digits(value: Column, salt: Column) -> Column:
    """The digits of ``value``, permuted among all numbers of this length."""
    n = F.char_length(value)
    half = F.floor(n / 2).cast("int")
    sizes = F.pow(F.lit(10.0), half).cast("long"), F.pow(F.lit(10.0), n - half).cast("long")
    parts = F.substring(value, F.lit(1), half).cast("long"), F.substring(value, half + 1, n).cast("long")
    shuffled = _permuted(*parts, *sizes, F.concat_ws("|", salt, n))
    return let(shuffled, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), n - half, "0")))


def _refill(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced, in order, by ``digits``."""

    def at(i: Column) -> Column:
        own = F.substring(layout, i, F.lit(1))
        nth = F.char_length(F.regexp_replace(F.substring(layout, F.lit(1), i), r"\D", ""))
        return F.when(own.rlike(r"\d"), F.substring(digits, nth, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.char_length(layout)), at), "")


def _hexadecimal(address: Column, digest: Column) -> Column:
    """``address`` with all groups but the first taken from ``digest``, in its layout."""

    def at(i: Column) -> Column:
        own = F.substring(address, i, F.lit(1))
        return F.when((own == ":") | (i <= 4), own).otherwise(F.substring(digest, i, F.lit(1)))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.char_length(address)), at), "")


def _syllables(digest: Column, n: int) -> Column:
    letters = [F.translate(F.substring(digest, 2 * i + 1, 1), HEX, CONSONANTS) for i in range(n)]
    vowels = [F.translate(F.substring(digest, 2 * i + 2, 1), HEX, VOWELS) for i in range(n)]
    return F.concat(*[x for pair in zip(letters, vowels) for x in pair])


def _surrogate(kind: Column, value: Column, draw: Column, key: str) -> Column:
    """The replacement for a lower-case entity; another ``draw`` gives another one."""
    salt = F.concat_ws("|", F.lit(key), draw, kind)
    digest = F.sha2(F.concat_ws("|", salt, value), 256)
    digits = F.regexp_replace(value, r"\D", "")
    n = F.char_length(digits)
    changing = F.concat(F.substring(digits, n - 9, F.lit(3)), F.substring(digits, n - 3, F.lit(4)))
    american = let(
        _digits(changing, salt),
        lambda d: F.concat(F.substring(digits, F.lit(1), n - 10), F.substring(d, 1, 3), F.lit("555"), F.substring(d, 4, 4)),
    )
    kept = F.regexp_replace(F.regexp_extract(value, PREFIX, 0), r"\D", "")
    elsewhere = F.concat(kept, _digits(F.substring(digits, F.char_length(kept) + 1, n), salt))
    phone = F.when(value.rlike(_whole(AMERICAN)), american).otherwise(elsewhere)
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    size = F.lit(65536).cast("long")
    address = let(
        let(octets, lambda o: _permuted(F.get(o, F.lit(0)) * 256 + F.get(o, F.lit(1)), F.get(o, F.lit(2)) * 256 + F.get(o, F.lit(3)), size, size, salt)),
        lambda p: F.concat_ws(
            ".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256
        ),
    )
    name = F.concat(
        _syllables(digest, 4), F.when(kind == "given name, male", "n").when(kind.startswith("given name"), "").otherwise("rt")
    )
    ending = F.when(kind == "given name, female", "a").when(kind == "given name, any", "i")
    gendered = F.coalesce(F.concat(F.substring(name, 1, 7), ending), name)
    scripted = F.when(value.rlike(r"\p{IsCyrillic}"), F.translate(gendered, LATIN, CYRILLIC)).otherwise(gendered)
    # John and J. keep a common first letter.
    initial = F.translate(F.substring(value, 1, 1), *_other_letters(key))
    scripted = F.when(kind.startswith("given name"), F.concat(initial, F.substring(scripted, 2, 20))).otherwise(scripted)
    start = F.regexp_extract(value, f"(?i)^{KEY_START}", 0)
    token = F.concat(start, F.substring(F.concat(digest, F.sha2(digest, 256)), F.lit(1), F.char_length(value) - F.char_length(start)))
    email = F.concat(
        _syllables(digest, 5), F.lit("."), F.translate(F.substring(digest, 30, 2), "abcdef", "012345"),
        F.lit("@mail"), F.translate(F.substring(digest, 40, 1), "abcdef", "012345"), F.lit(".example.org"),
    )
    return (
        F.when(kind == "email", email).when(kind == "phone", _refill(value, phone))
        .when(kind.isin("card", "social security"), _refill(value, _digits(digits, salt))).when(kind == "address", address)
        .when(kind == "address, version 6", _hexadecimal(value, digest))
        .when(kind == "token", token).otherwise(scripted)
    )


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value): no two values of a kind share a surrogate."""
    drawn = entities.withColumn("draw", F.lit(0))
    holders = Window.partitionBy("kind", "surrogate").orderBy("draw", "value")
    for _ in range(MAX_REDRAWS):
        drawn = drawn.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("draw"), key))
        clash = (F.row_number().over(holders) > 1) | (F.col("surrogate") == F.col("value"))
        drawn = stage(drawn.withColumn("clash", clash), "surrogates")
        if not drawn.where("clash").limit(1).count():
            return drawn.select("kind", "value", "surrogate")
        drawn = drawn.select("kind", "value", (F.col("draw") + F.col("clash").cast("int")).alias("draw"))
    raise RuntimeError(f"surrogates still collide after {MAX_REDRAWS} draws; a kind has nearly as many entities as values")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with every detected entity in ``text`` replaced, and ``n_entities``, their number.

    All other columns are kept, whatever their names; only a column named
    ``n_entities`` gives way to the number.  Whoever has ``key`` can restore
    some of the originals.
    """
    others = [c for c in documents.columns if c not in ("text", "n_entities")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(0)
    replaced = _replaced(documents.select("text", row.alias("row")), key)
    return replaced.select(
        *[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns if c != "n_entities"], "n_entities"
    )


def _replaced(documents: DataFrame, key: str) -> DataFrame:
    """``replace_personal_data`` for (text, row)."""
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    suspects = stage(
        documents.where(hinted)
        .withColumn("_found", let(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)), _with_names))
        .select("*", "_found.*").drop("_found")
        .withColumn("_key", F.struct(F.xxhash64("_mentions"), F.hash("_mentions"))),
        "suspects",
    )
    named = suspects.where(F.size("_mentions") > 0)
    per_list = named.groupBy("_key").agg(F.first("_mentions").alias("_mentions"))
    mentions = stage(per_list.select("_key", F.explode(F.array_distinct("_mentions")).alias("mention")), "mentions")
    parts = mentions.select("mention").distinct().select("mention", F.posexplode(_parts(F.col("mention"))).alias("i", "part"))
    parts = stage(parts.select("mention", "i", "part.kind", F.col("part.value").alias("raw"), F.lower("part.value").alias("value")), "entities")
    drawn = draw_surrogates(parts.where("kind not in ('kept', 'initial')").select("kind", "value").distinct(), key)
    raw, new = F.col("raw"), F.col("surrogate")
    styled = (
        F.when(F.col("kind") == "initial", F.translate(raw, *_other_letters(key)))
        .when(new.isNull(), raw)
        .when((F.upper(raw) == raw) & (F.lower(raw) != raw), F.upper(new))
        .when(F.col("kind").isin("email", "token", "address, version 6"), new)
        .otherwise(F.initcap(new))
    )
    written = parts.join(drawn, ["kind", "value"], "left").groupBy("mention").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("i", styled.alias("s")))), lambda p: p["s"]), "").alias("new")
    )
    replacements = (
        mentions.join(stage(written, "replacements"), "mention")
        .groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias("_new"))
    )

    def rebuilt(between: Column) -> Column:
        new_ones = F.transform("_mentions", lambda m: F.element_at("_new", m))
        return F.array_join(F.zip_with(between, new_ones, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    changed = (
        named.join(stage(replacements, "replacement-maps"), "_key")
        .withColumn("text", rebuilt(F.split("text", F.coalesce("_pattern", F.lit(ENTITY)), -1)))
        .withColumn("n_entities", F.size("_mentions"))
    )
    columns = [*documents.columns, "n_entities"]
    unchanged = documents.where(~hinted).withColumn("n_entities", F.lit(0))
    nothing_found = suspects.where(F.size("_mentions") == 0).withColumn("n_entities", F.lit(0))
    return unchanged.select(columns).unionByName(nothing_found.select(columns)).unionByName(changed.select(columns))
