"""Sums of long count vectors over all partitions.

A task emits its vector in blocks; equal blocks of all tasks meet and are added
one by one, so no task holds more than its blocks, and the driver gets one
vector of a fixed length per name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 12
SCHEMA = "name string, block int, counts binary"


def vector_blocks(vectors: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The non-zero blocks of each named vector (its length is a multiple of ``BLOCK``)."""
    rows = [
        (name, i, part.astype("<f4" if part.max() < 1 << 24 else "<f8").tobytes())
        for name, vector in vectors.items() for i, part in enumerate(vector.reshape(-1, BLOCK)) if part.any()
    ]
    columns = zip(*rows) if rows else ([], [], [])
    types = [pa.string(), pa.int32(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["name", "block", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        keys = zip(batch.column("name").to_pylist(), batch.column("block").to_pylist())
        for key, counts in zip(keys, batch.column("counts").to_pylist()):
            part = np.frombuffer(counts, "<f4" if len(counts) == 4 * BLOCK else "<f8").astype(np.float64)
            sums[key] = sums[key] + part if key in sums else part
    columns = [[k[0] for k in sums], [k[1] for k in sums], [v.tobytes() for v in sums.values()]]
    types = [pa.string(), pa.int32(), pa.binary()]
    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["name", "block", "counts"])


def summed_vectors(blocks: DataFrame, length: int) -> dict[str, np.ndarray]:
    out: dict[str, np.ndarray] = {}
    for name, block, counts in blocks.repartition("name", "block").mapInArrow(_add, SCHEMA).collect():
        out.setdefault(name, np.zeros(length))[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(counts, "<f8")
    return out
