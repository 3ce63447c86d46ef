"""Store token ids as flat binary files that can be memory-mapped.

A data set is a folder of part files in ascending order of ``doc_id``:

- ``*.tokens``: the ids of the part's documents, one after the other, as
  little-endian unsigned integers of 16 bits, or of 32 where the vocabulary needs it;
- ``*.offsets``: little-endian 64-bit integers: per document its id, and where
  its tokens end in the part.

The parts table names each part with its numbers of documents and tokens; prefix
sums over it give each part's base, the place of its first token in the whole
data set.  Part names are unique to a task attempt and only those of successful
attempts get into the table, so a lost executor leaves no wrong data.

A null text is an empty document that has only its end token.  Documents
without an id come first and read back with a null id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.staging import stage
from saleslake.llm.tokens import word_encoder
from saleslake.llm.word_arrays import blocks

NO_ID = np.iinfo(np.int64).min


def open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder given as a path or URI."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location[5:].lstrip("/")
    return fs.FileSystem.from_uri(location)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text and write the part files; returns the parts table.

    ``folder`` must be seen by all executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, keeps_spaces=False)
        kind = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        end = np.array([end_id], dtype="<u4").tobytes()
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        name = f"part-{uuid.uuid4().hex}"
        ids, ends, total = [], [], 0
        with files.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in batches:
                for first, texts in blocks(batch.column("text"), 4 << 20):
                    ids.append(batch.column("doc_id").slice(first, len(texts)).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False))
                    encoded = encoder.encode(texts.to_pylist())
                    sizes = np.array([len(x) for x in encoded]) // 4 + 1
                    ends.append(total + np.cumsum(sizes))
                    total = int(ends[-1][-1])
                    out.write(np.frombuffer(end.join([*encoded, b""]), "<u4").astype(kind).tobytes())
        if not ids:
            return
        table = np.stack([np.concatenate(ids), np.concatenate(ends)], axis=1).astype("<i8")
        with files.open_output_stream(f"{path}/{name}.offsets") as out:
            out.write(table.tobytes())
        row = [[name], [kind.itemsize], [int(table[0, 0])], [len(table)], [total]]
        yield pa.record_batch(
            [pa.array(v, t) for v, t in zip(row, [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
            names=["part", "id_bytes", "first_id", "documents", "tokens"],
        )

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stage(ordered.mapInArrow(run, "part string, id_bytes int, first_id long, documents long, tokens long"), "token-parts")


def read_token_files(spark: SparkSession, folder: str, parts: DataFrame) -> DataFrame:
    """(doc_id, start, ids): each document's place in the data set and its ids, unsigned 32-bit."""
    # One row per part file, in order: the data set's table of contents.
    listed = sorted(parts.collect(), key=lambda p: p["first_id"])
    bases = np.concatenate([[0], np.cumsum([p["tokens"] for p in listed], dtype=np.int64)])
    contents = [(p["part"], p["id_bytes"], int(base)) for p, base in zip(listed, bases)]

    def mapped(files: fs.FileSystem, path: str, kind: str) -> np.ndarray:
        if isinstance(files, fs.LocalFileSystem):
            return np.memmap(path, dtype=kind, mode="r")
        with files.open_input_file(path) as source:
            return np.frombuffer(source.read(), dtype=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for number in (n for batch in batches for n in batch.column("id").to_pylist()):
            name, width, base = contents[number]
            table = mapped(files, f"{path}/{name}.offsets", "<i8").reshape(-1, 2)
            tokens = mapped(files, f"{path}/{name}.tokens", f"<u{width}")
            starts = np.concatenate([[0], table[:-1, 1]])
            for k in range(0, len(table), 1000):
                ends = table[k : k + 1000, 1]
                ids = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts[k : k + 1000], ends)]
                doc_ids = table[k : k + 1000, 0]
                yield pa.record_batch(
                    [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(base + starts[k : k + 1000]), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return spark.range(0, len(contents), 1, max(len(contents), 1)).mapInArrow(run, "doc_id long, start long, ids binary")
