"""Pack tokenised documents into as few sequences of a fixed length as possible.

Packing is by minimum bin slack: a sequence takes the longest piece left and
the combination of other pieces that fills it best, found by subset-sum dynamic
programming over a bitset of reachable lengths; the combination is then removed.

Only lengths matter for that, so the plan is made on the number of pieces of
each length, at most ``capacity`` counts for any corpus, and each combination is
used as often as the counts allow.  Spark numbers the pieces of each length and
looks their places up in the plan; no task or group holds the corpus.

A null text is an empty document (it still has its end token).  Repeated rows
are packed each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.staging import stage
from saleslake.llm.tokens import ID_BYTES, word_encoder
from saleslake.llm.word_arrays import blocks

#: Groups in which pieces of one length are numbered, so that no common length meets in one task.
SPREAD = 64


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids and its end token, cut only beyond ``capacity``.

    ``ids`` are little-endian unsigned 32-bit integers.  Of a longer document
    the first piece takes what is left over; the others are full.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    width = capacity * ID_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, keeps_spaces=True)
        for batch in batches:
            for first, texts in blocks(batch.column("text"), 4 << 20):
                ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                rows = []
                for doc_id, raw in zip(ids, encoder.encode(texts.to_pylist())):
                    raw += end
                    cuts = [0, *range(len(raw) % width or width, len(raw), width), len(raw)]
                    rows += [(doc_id, k, a // ID_BYTES, (b - a) // ID_BYTES, raw[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                columns = zip(*rows)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the greatest sum up to ``room``: length -> times."""
    reachable, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reachable))
            reachable |= reachable << (length * times) & mask
            left -= times
            times *= 2
        if reachable >> room & 1:
            break
    total, used = reachable.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + times
            total -= length * times
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first number, end number, times, first sequence, offset).

    Piece ``i`` of a length, with ``first <= i < end``, goes to sequence
    ``first sequence + (i - first) // times`` at ``offset + (i - first) % times * length``.
    Every combination uses up at least one length, so the plan has at most
    ``capacity`` combinations.
    """
    left = {k: v for k, v in counts.items() if v}
    numbered = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        used = fullest(others, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        repeats = min(left[k] // n for k, n in used.items())
        offset = 0
        for length, times in sorted(used.items(), reverse=True):
            first = numbered[length]
            numbered[length] = first + times * repeats
            plan.append((length, first, numbered[length], times, sequence, offset))
            offset += length * times
            left[length] -= times * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return plan


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with ``sequence_id`` and ``offset``.

    Each sequence is filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SPREAD))
    short = pieces.where(F.col("length") < capacity).withColumn("_group", group)
    sizes = stage(short.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    places = spark.createDataFrame(plan, "length long, _from long, _to long, _times long, _sequence long, _offset long")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    nth = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    numbered = short.withColumn("_nth", nth).join(bases, ["length", "_group"]).withColumn("_nth", F.col("_nth") + F.col("_base"))
    # The plan has at most capacity * capacity / 2 short rows, and in practice a few thousand.
    found = numbered.join(
        F.broadcast(places.withColumnRenamed("length", "_length")),
        (F.col("length") == F.col("_length")) & (F.col("_nth") >= F.col("_from")) & (F.col("_nth") < F.col("_to")),
    )
    step = F.col("_nth") - F.col("_from")
    placed = found.withColumn("sequence_id", F.col("_sequence") + F.floor(step / F.col("_times"))).withColumn(
        "offset", F.col("_offset") + step % F.col("_times") * F.col("length")
    )
    columns = [*pieces.columns, "sequence_id", "offset"]
    # A full piece is a sequence of its own; negative numbers keep it apart from the planned ones.
    full = pieces.where(F.col("length") == capacity).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
    return placed.select(columns).unionByName(full.withColumn("offset", F.lit(0).cast("long")).select(columns))
