"""Find benchmark passages inside documents.

A benchmark item's windows are its runs of ``WINDOW`` words (a shorter item is
one window).  A document word is hit when it lies inside an occurrence of any
window.  The search is a prefix-filtered set join:

1. Documents and windows become sets of positioned shingles (three words, or
   all words of a shorter window).  The benchmark's shingles found anywhere in
   the corpus are counted.
2. A window can only occur where its rarest shingle does, so that one shingle
   is the window's whole join prefix.
3. Its position in the document fixes where the window would start; starts
   outside the document are dropped (the length and positional bounds).
4. The words at the remaining places are compared with the window's own.

Words are runs of digits, a-z and non-ASCII characters after A-Z are lowered.
Null texts have no words and null items match nothing.  Rows with equal
``doc_id`` are searched each for itself.  Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.columns import let, lower_ascii, words_of
from saleslake.llm.staging import discard, stage

SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WINDOW = 10
SHINGLE = 3


def words(text: str = "text") -> Column:
    return words_of(lower_ascii(F.col(text)), SEPARATORS)


def _shingles(w: Column, width: int) -> Column:
    """Hash of the ``width`` words from each position on; none if the text is shorter."""
    made = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
    return F.when(F.size(w) >= width, made).otherwise(F.array().cast("array<long>"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(window_id, words, items): each distinct window once, with the items that hold it."""
    items = benchmark.select("item_id", words().alias("w")).where(F.size("w") > 0)
    width = F.least(F.size("w"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("w") - width + 1)
    return (
        items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, width))).alias("words"))
        .groupBy("words").agg(F.collect_set("item_id").alias("items"))
        .withColumn("window_id", F.xxhash64("words"))
    )


def _candidates(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, candidates): where a window may start, with its words and items."""
    windows = stage(benchmark_windows(benchmark), "benchmark-windows")
    keys = stage(
        windows.select(
            "window_id", F.size("words").alias("length"),
            F.least(F.size("words"), F.lit(SHINGLE)).alias("width"),
            F.posexplode(
                F.when(F.size("words") == 1, _shingles(F.col("words"), 1))
                .when(F.size("words") == 2, _shingles(F.col("words"), 2))
                .otherwise(_shingles(F.col("words"), SHINGLE))
            ).alias("place", "shingle"),
        ),
        "benchmark-shingles",
    )
    wanted = stage(keys.select("shingle").distinct(), "wanted-shingles")
    widths = sorted(r[0] for r in keys.select("width").distinct().collect()) or [SHINGLE]

    def positions(w: Column) -> Column:
        return F.concat(*[
            F.transform(_shingles(w, width), lambda h, i: F.struct(h.alias("shingle"), i.alias("pos"))) for width in widths
        ])

    found = stage(
        documents.where("doc_id is not null")
        .select("doc_id", F.explode(let(words(), positions)).alias("s"))
        .select("doc_id", "s.shingle", "s.pos")
        .join(wanted, "shingle"),
        "shared-shingles",
    )
    frequency = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        keys.join(frequency, "shingle", "left")
        .groupBy("window_id", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("key"))
        .where("key.n > 0")
        .select("window_id", "length", "key.shingle", "key.place")
    )
    candidates = (
        found.join(rarest, "shingle")
        .where(F.col("pos") >= F.col("place"))
        .select("doc_id", "window_id", (F.col("pos") - F.col("place")).alias("start"))
        .join(windows, "window_id")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "words", "items")).alias("candidates"))
    )
    staged = stage(candidates, "passage-candidates")
    discard(found, windows, keys, wanted)
    return staged


def _verified(w: Column, candidates: Column) -> Column:
    """What the candidates that hold all their window's words cover."""
    occurs = F.filter(candidates, lambda c: F.slice(w, c["start"] + 1, F.size(c["words"])) == c["words"])
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(acc: Column, c: Column) -> Column:
        end = F.greatest(acc["end"], c["start"] + F.size(c["words"]))
        return F.struct(end.alias("end"), (acc["total"] + end - F.greatest(acc["end"], c["start"])).alias("total"))

    def result(hits: Column) -> Column:
        ids = F.flatten(F.transform(hits, lambda c: c["items"]))
        return F.struct(
            F.size(w).alias("n_words"),
            F.aggregate(hits, nothing, add, lambda acc: acc["total"]).alias("n_hit"),
            F.sort_array(F.transform(F.array_distinct(ids), lambda i: i.cast("string"))).alias("items"),
        )

    return let(F.sort_array(occurs), result)


def _searched(documents: DataFrame, candidates: DataFrame, how: str) -> DataFrame:
    empty = F.array().cast(candidates.schema["candidates"].dataType)
    return (
        documents.select("doc_id", "text")
        .join(candidates, "doc_id", how)
        .select("doc_id", let(words(), lambda w: _verified(w, F.coalesce("candidates", empty))).alias("r"))
        .select("doc_id", "r.n_words", "r.n_hit", "r.items")
    )


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items): one row per document.

    ``items`` are the distinct ids of the items with an occurring window,
    sorted as strings; items without an id count as hits but are not listed,
    and documents without an id are not searched.
    """
    return _searched(documents, _candidates(documents, benchmark), "left")


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, unchanged, that hold no benchmark passage."""
    candidates = _candidates(documents, benchmark)
    hit = stage(_searched(documents, candidates, "inner").where("n_hit > 0").select("doc_id").distinct(), "contaminated")
    return documents.join(hit, "doc_id", "left_anti").select(documents.columns)
