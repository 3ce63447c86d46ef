"""Language identification by multinomial naive Bayes over hashed character n-grams.

Features are runs of one to three characters of the lower-case text, in which
everything but letters counts as a word boundary.  Training adds up n-gram
counts per language over all labelled documents; the matrix of log
probabilities has a fixed size and goes to every task, which scores whole
batches in numpy.

A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.vectors import SCHEMA, summed_vectors, vector_blocks
from saleslake.llm.word_arrays import blocks

BUCKETS = 1 << 16
SMOOTHING = 0.5
UNKNOWN = "und"
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text number) of every n-gram; texts without letters have none."""
    lowered = [f"{t.lower()} " for t in texts.fill_null("").to_pylist()]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(lowered), dtype=np.int32), [len(t) for t in lowered])
    codes = np.where(_is_letter()[codes], codes, 0)
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    codes, owner = codes[keep].astype(np.uint64), owner[keep]
    found = []
    gram = np.zeros(len(codes), np.uint64)
    for n in range(1, 4):
        gram = gram[: len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :] + np.uint64(n)
        inside = owner[: len(gram)] == owner[n - 1 :]
        if n == 1:
            inside = codes != 0
        mixed = gram * np.uint64(0xD6E8FEB86659FD93)
        found.append(((mixed >> np.uint64(48)).astype(np.int32)[inside], owner[: len(gram)][inside]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the (bucket, language) matrix of log probabilities, from (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for first, texts in blocks(batch.column("text"), 1 << 20):
                names = batch.column("lang").slice(first, len(texts)).dictionary_encode()
                grams, owner = character_ngrams(texts)
                size = len(names.dictionary) * BUCKETS
                lang = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                counts = np.bincount(lang[owner] * BUCKETS + grams, minlength=size).reshape(-1, BUCKETS)
                for name, row in zip(names.dictionary.to_pylist(), counts):
                    totals[name] = totals.get(name, 0) + row
        yield vector_blocks(totals)

    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    sums = summed_vectors(usable.mapInArrow(count, SCHEMA), BUCKETS)
    languages = sorted(sums)
    counts = np.stack([sums[x] for x in languages], axis=1) + SMOOTHING if languages else np.zeros((BUCKETS, 0))
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def predict(documents: DataFrame, languages: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language and its posterior probability."""
    matrix = documents.sparkSession.sparkContext.broadcast(log_probabilities)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            for first, texts in blocks(batch.column("text"), 1 << 20):
                n = len(texts)
                grams, owner = character_ngrams(texts)
                seen = np.bincount(owner, minlength=n) > 0
                totals = np.stack(
                    [np.bincount(owner, matrix.value[grams, k], minlength=n) for k in range(len(languages))] or [np.zeros(n)], axis=1
                )
                odds = np.exp(totals - totals.max(axis=1, keepdims=True))
                best = np.where(seen & bool(languages), totals.argmax(axis=1), len(languages))
                score = np.where(best < len(languages), 1 / odds.sum(axis=1), 0.0)
                ids = batch.column("doc_id").slice(first, n).cast(pa.int64())
                yield pa.record_batch([ids, pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
