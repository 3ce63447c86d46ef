"""Grade documents with an ordinal (cumulative-link) regression on hashed words.

Ratings are ordered grades 0, 1, ..., K.  One weight per hashed word gives a
document's score s, and ordered thresholds turn it into probabilities:
P(grade > k) = sigmoid(s - threshold k).  From these come the expected grade and
the probability of the top grade, by which documents are selected.

The model is fitted on at most ``SAMPLE`` rated documents (those with the
smallest hashes of their ids) in one task; every document is scored whole.
A text without words has expected grade 0 and is not selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.word_arrays import SPACE, blocks, split_words, text_bytes, word_hashes

WEIGHT_BITS = 22
SAMPLE = 20_000
#: A word gets a weight only if the mean grade of its documents is so many standard errors
#: from the overall mean; otherwise rare words would learn the sample by heart.
LEAST_DEVIATION = 3.0
STEPS, RATE, DECAY = 200, 0.05, 2e-5


_NOT_LETTERS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of the distinct words of each text, and each text's first one, with the end.

    Words count both as they stand, which shows stray signs, and without punctuation.
    """
    raw, bounds = text_bytes(texts)
    found, owners = [], []
    for separates in (SPACE, _NOT_LETTERS):
        starts, ends, firsts = split_words(raw, bounds, separates)
        found.append((word_hashes(raw, starts, ends) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64))
        owners.append(np.repeat(np.arange(len(texts)), np.diff(firsts)))
    both = np.unique(np.concatenate(owners) << WEIGHT_BITS | np.concatenate(found))
    return both & ((1 << WEIGHT_BITS) - 1), np.searchsorted(both >> WEIGHT_BITS, np.arange(len(texts) + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(numbers: np.ndarray, owner: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(weight numbers, weights, thresholds) by Adam on the mean log-likelihood of the grades."""
    used, place = np.unique(numbers, return_inverse=True)
    surplus = np.bincount(place, (grades - grades.mean())[owner], minlength=len(used))
    telling = np.abs(surplus) >= LEAST_DEVIATION * max(grades.std(), 1e-9) * np.sqrt(np.bincount(place, minlength=len(used)))
    keep = telling[place]
    used, place, owner = used[telling], (np.cumsum(telling) - 1)[place[keep]], owner[keep]
    top, n = int(grades.max(initial=1)), len(grades)
    weights = np.zeros(len(used))
    above = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    first = -np.log(above[0] / (1 - above[0]))
    gaps = np.log(np.maximum(np.diff(-np.log(above / (1 - above))), 1e-2))
    values = np.concatenate([weights, [first], gaps])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(n)
    for step in range(1, STEPS + 1):
        weights = values[: len(used)]
        thresholds = values[len(used)] + np.concatenate([[0], np.cumsum(np.exp(values[len(used) + 1 :]))])
        score = np.bincount(owner, weights[place], minlength=n)
        tail = np.column_stack([np.ones(n), _sigmoid(score[:, None] - thresholds), np.zeros(n)])
        likelihood = np.maximum(tail[rows, grades] - tail[rows, grades + 1], 1e-9)
        slope = tail * (1 - tail)
        upper, lower = slope[rows, grades] / likelihood, slope[rows, grades + 1] / likelihood
        by_score = upper - lower
        by_threshold = np.array([lower[grades == k].sum() - upper[grades == k + 1].sum() for k in range(top)]) / n
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(place, by_score[owner], minlength=len(used)) / n - DECAY * weights,
            [later[0]], later[1:] * np.exp(values[len(used) + 1 :]),
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    thresholds = values[len(used)] + np.concatenate([[0], np.cumsum(np.exp(values[len(used) + 1 :]))])
    return used, values[: len(used)], thresholds


def train(documents: DataFrame, ratings: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights by hashed word, and thresholds, from (doc_id, grade); null ratings are ignored.

    Without any rated document the model gives every text the grade 0.
    """
    rated = (
        ratings.where("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    )
    sample = documents.select("doc_id", "text").join(rated, "doc_id").select("text", F.col("grade").cast("int"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, owners, grades, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for first, part in blocks(batch.column("numbers_of"), 1 << 21):
                found, firsts = features(part)
                numbers.append(found)
                owners.append(n + np.repeat(np.arange(len(part)), np.diff(firsts)))
                grades.append(batch.column("grade").slice(first, len(part)).to_numpy(zero_copy_only=False).astype(np.int64))
                n += len(part)
        if not n:
            return
        used, weights, thresholds = fit(np.concatenate(numbers), np.concatenate(owners), np.concatenate(grades))
        yield pa.record_batch([pa.array([x], pa.list_(t)) for x, t in ((used, pa.int64()), (weights, pa.float64()), (thresholds, pa.float64()))], names=["used", "weights", "thresholds"])

    fitted = sample.withColumnRenamed("text", "numbers_of").repartition(1).mapInArrow(
        gather, "used array<long>, weights array<double>, thresholds array<double>"
    ).toArrow()
    dense = np.zeros(1 << WEIGHT_BITS, dtype=np.float32)
    if not fitted.num_rows:
        return dense, np.array([np.inf])
    dense[np.array(fitted["used"][0].as_py(), dtype=np.int64)] = fitted["weights"][0].as_py()
    return dense, np.array(fitted["thresholds"][0].as_py())


def grade(documents: DataFrame, weights: np.ndarray, thresholds: np.ndarray) -> DataFrame:
    """(doc_id, expected_grade, p_top): ``p_top`` is the probability of the highest grade."""
    model = documents.sparkSession.sparkContext.broadcast((weights, thresholds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense, limits = model.value
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                found, firsts = features(texts)
                sums = np.concatenate([[0.0], np.cumsum(dense[found], dtype=np.float64)])
                tails = _sigmoid((sums[firsts[1:]] - sums[firsts[:-1]])[:, None] - limits) * (np.diff(firsts) > 0)[:, None]
                ids = batch.column("doc_id").slice(first, len(texts)).cast(pa.int64())
                yield pa.record_batch([ids, pa.array(tails.sum(axis=1)), pa.array(tails[:, -1].copy())], names=["doc_id", "expected_grade", "p_top"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, expected_grade double, p_top double")
