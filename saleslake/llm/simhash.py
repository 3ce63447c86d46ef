"""Near-duplicate groups by SimHash fingerprints, found with multi-index hashing.

A text's fingerprint has 64 bits; a bit is set when it is set in more than half
of the hashes of the text's word shingles.  Documents link when their
fingerprints differ in at most ``MOST_BITS`` bits, and a group is everything
reachable by links.  Links are found on the distinct fingerprints:

1. A fingerprint is cut into segments.  If two of them differ in few bits, then
   in some segment they differ in very few, by the pigeonhole principle.
2. Every fingerprint is entered in one table per segment, under the segment's
   value, and looks up all values in a small Hamming ball around its own.
3. What it meets there is compared on all 64 bits.

Thousands of near copies of one text would meet in millions of pairs.  Only
the groups are asked for, so each fingerprint first meets one leader per table
entry, and what is linked merges.  Afterwards only fingerprints of different
groups are compared, and all of those are, so the groups are exact.

Null and blank texts have the fingerprint zero and link like any other.  Rows
with equal ids or texts are each kept; a row without an id belongs to the group
of its text but never names one.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.staging import discard, shared_folder, stage
from saleslake.llm.word_arrays import blocks, spaced_words
from saleslake.operators.graph import connected_components

SEED = 42
MOST_BITS = 4
#: Ways to cut a fingerprint: (bits, radius of the ball searched) of each segment.
#: The radii plus one add up to more than ``MOST_BITS``, so no link is missed.
CUTS = (((22, 1), (21, 1), (21, 0)), ((32, 2), (32, 1)))


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                data, starts, ends, firsts = spaced_words(texts)
                counts = np.diff(firsts)
                made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
                bounds = np.concatenate([[0], np.cumsum(made)])
                begin = np.arange(bounds[-1]) + np.repeat(firsts[:-1] - bounds[:-1], made)
                last = begin + np.repeat(np.minimum(counts, width) - 1, made)
                hashes = np.fromiter(
                    (xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in zip(starts[begin].tolist(), ends[last].tolist())),
                    np.uint64, bounds[-1],
                )
                prints = np.zeros(len(counts), dtype=np.uint64)
                some = np.flatnonzero(made)
                for bit in map(np.uint64, range(64) if len(some) else ()):
                    ones = np.add.reduceat(hashes >> bit & np.uint64(1), bounds[some])
                    prints[some] |= (2 * ones > made[some]).astype(np.uint64) << bit
                ids = batch.column("doc_id").slice(first, len(texts)).cast(pa.int64())
                yield pa.record_batch([ids, pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return run


def fingerprints(documents: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, fingerprint) of every row, from shingles of ``width`` words (all words if there are fewer)."""
    return documents.select("doc_id", "text").mapInArrow(_fingerprints(width), "doc_id long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _balls(cut: tuple[tuple[int, int], ...]) -> list[tuple[int, int, int, int]]:
    """(segment, its mask, bits to flip, the highest of them) of every value to look up."""
    out, low = [], 0
    for segment, (bits, radius) in enumerate(cut):
        mask = ((1 << bits) - 1) << low
        for size in range(radius + 1):
            for places in combinations(range(low, low + bits), size):
                flips = sum(1 << p for p in places)
                out.append((segment, _signed(mask), _signed(flips), _signed(1 << max(places) if places else 0)))
        low += bits
    return out


def _cheapest_cut(fingerprints: int) -> tuple[tuple[int, int], ...]:
    """The cut with the least work: values looked up, times what each finds among evenly spread fingerprints."""
    return min(CUTS, key=lambda cut: len(_balls(cut)) * (1 + fingerprints / 2 ** min(bits for bits, _ in cut)))


def _entries(prints: DataFrame, balls: list[tuple[int, int, int, int]]) -> DataFrame:
    """(segment, value, print) of each value that a fingerprint looks up.

    Of two values that differ, the one whose highest differing bit is set looks
    for the other, so no pair is met from both sides.
    """
    ball = F.explode(F.array(*[F.struct(*[F.lit(x).cast("long").alias(n) for x, n in zip(b, ("segment", "mask", "flips", "top"))]) for b in balls]))
    return (
        prints.select("print", ball.alias("ball"))
        .where("ball.top = 0 or (print & ball.top) != 0")
        .selectExpr("cast(ball.segment as byte) as segment", "(print & ball.mask) ^ ball.flips as value", "print")
    )


def _close(x: str, y: str) -> Column:
    return F.bit_count(F.col(x).bitwiseXOR(F.col(y))).between(1, MOST_BITS)


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (print, component) after joining the components that ``links`` (a, b) connect."""
    joined = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), links)
    joined = joined.withColumnRenamed("component", "merged")
    return labels.join(joined, F.col("component") == F.col("node"), "left").select(
        "print", F.coalesce("merged", "component").alias("component")
    )


def _groups(prints: DataFrame) -> DataFrame:
    """(print, component) of every distinct fingerprint; a component is named by one of its fingerprints."""
    cut = _cheapest_cut(prints.count())
    balls = _balls(cut)
    table = _entries(prints, [b for b in balls if not b[2]])
    order = F.struct(F.xxhash64("print").alias("order"), "print")
    leaders = stage(
        table.groupBy("segment", "value").agg(F.min(order)["print"].alias("leader"), F.count(F.lit(1)).alias("entries")), "leaders"
    )
    met = stage(_entries(prints, balls).join(leaders, ["segment", "value"]).where("entries > 1 or print != leader"), "met")
    links = stage(
        met.where(_close("print", "leader"))
        .select(F.least("print", "leader").alias("a"), F.greatest("print", "leader").alias("b")).distinct(), "leader-links",
    )
    labels = stage(_merged(prints.withColumn("component", F.col("print")), links), "labels")

    # What shares an entry with others than the leader, and is not in one group with all of them.
    open_entries = stage(
        met.where("entries > 1").join(labels, "print").groupBy("segment", "value")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.first("leader").alias("leader"))
        .where("low != high")
        .join(labels.select(F.col("print").alias("leader"), F.col("component").alias("main")), "leader")
        .select("segment", "value", "main"), "open-entries",
    )
    seekers = stage(met.select("segment", "value", "print").join(open_entries, ["segment", "value"]).join(labels, "print"), "seekers")
    entered = stage(table.join(open_entries.drop("main"), ["segment", "value"]).join(labels, "print"), "entered")
    found = (
        (F.col("s.segment") == F.col("t.segment")) & (F.col("s.value") == F.col("t.value"))
        & (F.col("s.component") != F.col("t.component")) & _close("s.print", "t.print")
    )
    main = entered.join(open_entries, ["segment", "value"]).where("component != main")
    # The group of an entry's leader is often large: its members meet only what is not in it.
    pairs = seekers.where("component != main").alias("s").join(entered.alias("t"), found).select("s.component", "t.component").toDF("x", "y")
    pairs = pairs.unionByName(
        seekers.where("component = main").alias("s").join(main.alias("t"), found).select("s.component", "t.component").toDF("x", "y")
    )
    links = stage(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    merged = stage(_merged(labels, links), "merged-labels")
    discard(leaders, met, open_entries, seekers, entered, links, labels)
    return merged


def near_duplicate_groups(documents: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    ``fingerprint`` is written in hexadecimal; ``component_id`` is the smallest
    id of the document's group.
    """
    shared_folder(documents.sparkSession, "check")
    rows = stage(fingerprints(documents, width), "fingerprints")
    prints = stage(rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = _groups(prints.select("print"))
    first = prints.join(components, "print").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stage(components.join(first, "component").select("print", "component_id"), "named-fingerprints")
    return rows.join(named, rows["fingerprint"] == named["print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
