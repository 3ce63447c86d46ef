"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy (a named, versioned set of rules) is a
single bitwise test, and what each rule costs a policy comes from one
aggregation over the bits, without reading a text again.

A null text counts as empty: it has no words and fails ``too_few_words``.
Extra columns are kept; a column with the name of a ledger column is replaced.
Only DataFrame functions run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.columns import let, words_of

WORD_SEPARATORS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``fails`` holds; ``bit`` never changes once published."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * word_chars"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "shouting", "100 * n_exclamations > 10 * n_words"),
    Rule(5, "odd_word_length", "word_chars > 25 * n_words"),
)

#: Policies by version: the rules in force.
POLICIES = {
    "v1": ("too_few_words", "repeated_passages"),
    "v2": ("too_few_words", "repeated_passages", "many_symbols", "repeated_lines", "shouting", "odd_word_length"),
}

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclamations",
)


def policy_mask(version: str, rules: tuple[Rule, ...] = RULES) -> int:
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in POLICIES[version])


def repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

        def repeats(s: Column) -> Column:
            last = F.size(s) - 1
            same = F.transform(
                s,
                lambda x, k: F.when(
                    ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | ((k < last) & (F.get(s, k + 1)["h"] == x["h"])), x["i"]
                ),
            )
            return F.sort_array(F.filter(same, lambda i: i.isNotNull()))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

        def add(acc: Column, i: Column) -> Column:
            end = i + WINDOW
            return F.struct(end.alias("end"), (acc["total"] + end - F.greatest(i, acc["end"])).alias("total"))

        return F.aggregate(let(F.sort_array(placed), repeats), start, add, lambda acc: acc["total"])

    def hashed(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        )

    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        let(
            let(words, hashed),
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)),
        )
    )


def measure(documents: DataFrame) -> DataFrame:
    """``documents`` with the measurements that the rules read (all long)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WORD_SEPARATORS}]"))

    def facts(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"),
            F.char_length(F.array_join(w, "")).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        )

    found = (
        documents.drop(*MEASUREMENTS)
        .withColumn("_facts", let(words_of(F.col("text"), WORD_SEPARATORS), facts))
        .withColumn("_lines", let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("once"))))
    )
    values = {
        "n_words": F.col("_facts.n_words"),
        "word_chars": F.col("_facts.word_chars"),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.col("_lines.all"),
        "n_dup_lines": F.col("_lines.all") - F.col("_lines.once"),
        "n_repeat_words": F.col("_facts.n_repeat_words"),
        "n_exclamations": F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit(""))),
    }
    return found.withColumns({k: v.cast("long") for k, v in values.items()}).drop("_facts", "_lines")


def ledger(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with measurements and ``failed_rules``, a bitmask of the rules each one fails."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)) for r in rules]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measure(documents).withColumn("failed_rules", mask.cast("long"))


def passes(version: str, failed: str = "failed_rules") -> Column:
    """True for documents that fail no rule of the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(version))) == 0


def keep(documents: DataFrame, version: str) -> DataFrame:
    """The rows of ``documents``, unchanged, that pass a policy."""
    entries = ledger(documents.select("text", F.struct("*").alias("row")))
    return entries.where(passes(version)).select("row.*")


def ablations(entries: DataFrame, version: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted per bitmask, so at most 2**rules rows are read again.
    """
    mask = policy_mask(version, rules)
    masks = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    listed = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).alias("bit")) for r in rules if mask >> r.bit & 1])
    return (
        masks.select("bits", "n", F.explode(listed).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_only_by_it"),
        )
    )
