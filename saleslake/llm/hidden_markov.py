"""A hidden Markov language model over words, and the likelihood of whole texts.

Tokens are the words of the lower-case text (A-Z only) and one end token.  The
most frequent words are symbols of their own; every other word belongs to the
class of its last two bytes and, within the class, has its smoothed relative
frequency, so every text has a probability above zero.

Training counts all words of the corpus, starts from a small model fitted on at
most ``START_DOCUMENTS`` documents, and runs Baum-Welch rounds over the whole
corpus until one gains less than ``TOLERANCE`` a token: each task returns its
expected counts, whose sum gives the next model.  Scoring runs the scaled forward recursion over each whole text.

The words of a text that are too rare for the table of counts that every task
holds are looked up in the full table with a join, so counts are exact.  A null
text has only the end token.  Repeated rows are scored each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.staging import stage
from saleslake.llm.vectors import BLOCK, SCHEMA, summed_vectors, vector_blocks
from saleslake.llm.word_arrays import BYTE_VALUES, blocks, mix, split_words, text_bytes, word_hashes

STATES = 8
OWN_SYMBOLS = 8192
CLASSES = 256
SYMBOLS = OWN_SYMBOLS + CLASSES
PAD = SYMBOLS
#: Words whose counts every task holds, and the slots of that table (a power of two).
HELD_WORDS, SLOTS = 600_000, 1 << 21
START_DOCUMENTS, START_ROUNDS = 1500, 25
#: Training ends with the round that raises the natural log likelihood by less than this a token.
TOLERANCE = 0.001
#: Training counts stretches of so many tokens side by side.  Each but a text's first is led by the tokens before it,
#: which are not counted again but settle its state.  Scoring always runs over whole texts.
STRETCH, LEAD = 128, 8
SMOOTHING = 0.1
END = np.uint64(0x5851F42D4C957F2D)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token per text, their classes, and each text's first token, with the end."""
    raw, bounds = text_bytes(texts)
    starts, ends, firsts = split_words(raw, bounds)
    before_last = np.where(ends - 2 >= starts, BYTE_VALUES[raw[np.maximum(ends - 2, 0)]], np.uint64(0)) if len(ends) else np.zeros(0, np.uint64)
    classes = (mix(before_last * np.uint64(3) + BYTE_VALUES[raw[ends - 1]]) >> np.uint64(56)).astype(np.int64)
    places = firsts[1:]
    return (
        np.insert(word_hashes(raw, starts, ends), places, END),
        np.insert(classes, places, 0),
        firsts + np.arange(len(firsts)),
    )


@dataclass
class Vocabulary:
    """Counts and symbols of the frequent words, by slot, and the totals behind the smoothed frequencies."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    total: int
    distinct: int
    class_weight: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = (words & np.uint64(SLOTS - 1)).astype(np.int64)
        return slots, self.words[slots] == words

    def symbols_of(self, words: np.ndarray, classes: np.ndarray) -> np.ndarray:
        slots, held = self.find(words)
        own = self.symbols[slots]
        return np.where(held & (own >= 0), own, OWN_SYMBOLS + classes)


def count_words(documents: DataFrame) -> DataFrame:
    """(word, class, n) over all tokens of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens(texts)[:2] for _, texts in blocks(batch.column("text"))]
            if not parts:
                continue
            words, first, n = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
            classes = np.concatenate([p[1] for p in parts])[first]
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(classes.astype(np.int32)), pa.array(n)], names=["word", "class", "n"])

    found = documents.select("text").mapInArrow(run, "word long, class int, n long")
    return stage(found.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")), "word-counts")


def frequent_words(counts: DataFrame) -> pa.Table:
    """The most frequent words first, at most ``HELD_WORDS``.

    How many words are about equally frequent tells from which count on all fit,
    so no task has to order them.
    """
    level = F.floor(64 * F.log2("n"))
    least, held = 1 << 20, 0
    for found, words in sorted(counts.groupBy(level).count().collect(), reverse=True):
        held += words
        if held > HELD_WORDS:
            break
        least = found
    return counts.where(level >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def vocabulary(counts: DataFrame) -> Vocabulary:
    top = frequent_words(counts)
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(np.int64)
    classes = top["class"].to_numpy().astype(np.int64)
    slots = (words & np.uint64(SLOTS - 1)).astype(np.int64)
    table, held, symbols = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64), np.full(SLOTS, -1, np.int16)
    order = np.arange(len(words))[::-1]  # the more frequent word takes a shared slot
    table[slots[order]], held[slots[order]] = words[order], n[order]
    own = np.arange(min(OWN_SYMBOLS, len(words)))
    own = own[table[slots[own]] == words[own]]
    symbols[slots[own]] = own
    sizes = {r["class"]: (r["n"], r["v"]) for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    all_n, all_v = (np.array([sizes.get(k, (0, 0))[i] for k in range(CLASSES)], dtype=np.float64) for i in (0, 1))
    rest_n = all_n - np.bincount(classes[own], n[own], minlength=CLASSES)
    rest_v = all_v - np.bincount(classes[own], minlength=CLASSES)
    return Vocabulary(table, held, symbols, int(all_n.sum()), int(all_v.sum()), rest_n + SMOOTHING * (rest_v + 1))


@dataclass
class Model:
    """Start (K), transition (K, K) and emission (symbol, K) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def stretches(symbols: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into columns of ``LEAD + STRETCH`` symbols, the last of each text padded, and which begin a text.

    A column starts with the last ``LEAD`` symbols of the one before it.
    """
    sizes = np.diff(firsts)
    per_text = np.maximum(-(-(sizes - LEAD) // STRETCH), 1)
    owner = np.repeat(np.arange(len(sizes)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at = firsts[owner] + number * STRETCH + np.arange(LEAD + STRETCH)[:, None]
    return np.where(at < firsts[owner + 1], symbols[np.minimum(at, len(symbols) - 1)], PAD), number == 0


def expected_counts(model: Model, columns: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch counts (start, moves, emits) and the log likelihood of the columns of ``stretches``."""
    steps, n = columns.shape
    likely = np.vstack([model.emits, np.ones(STATES)])[columns]
    forward, scale = np.empty((steps, n, STATES)), np.empty((steps, n, 1))
    usual = np.linalg.matrix_power(model.moves, 1 << 12)[0]
    now = np.where(begins[:, None], model.start, usual)
    for t in range(steps):
        now = (now if t == 0 else now @ model.moves) * likely[t]
        scale[t] = now.sum(axis=1, keepdims=True)
        now = now / scale[t]
        forward[t] = now
    likely /= scale
    counted = columns.copy()
    counted[:LEAD, ~begins] = PAD
    held = (counted != PAD)[:, :, None]
    back = np.ones((n, STATES))
    moves = np.zeros((STATES, STATES))
    for t in range(steps - 1, 0, -1):
        arriving = likely[t] * back
        moves += forward[t - 1].T @ (arriving * held[t])
        forward[t] *= back
        back = arriving @ model.moves.T
    forward[0] *= back
    flat = counted.ravel()
    emits = np.stack([np.bincount(flat, forward[:, :, k].ravel(), minlength=SYMBOLS + 1)[:SYMBOLS] for k in range(STATES)], axis=1)
    return forward[0][begins].sum(axis=0), moves * model.moves, emits, float(np.log(scale[held]).sum())


def maximised(start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
    """The model of the given counts; a little of the overall frequency keeps every symbol possible."""
    overall = emits.sum(axis=1) + 1e-3
    emits = emits + 20 * (overall / overall.sum())[:, None]
    return Model((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _to_vector(start: np.ndarray, moves: np.ndarray, emits: np.ndarray, likelihood: float = 0.0) -> np.ndarray:
    flat = np.concatenate([[likelihood], start, moves.ravel(), emits.ravel()])
    return np.concatenate([flat, np.zeros(-len(flat) % BLOCK)])


def _from_vector(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    a, b = 1 + STATES, 1 + STATES + STATES**2
    return v[1:a], v[a:b].reshape(STATES, STATES), v[b : b + SYMBOLS * STATES].reshape(SYMBOLS, STATES)


VECTOR = len(_to_vector(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((SYMBOLS, STATES))))


def _first_model(columns: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Counts after a few rounds on a small corpus, from states that each begin with some of its stretches."""
    rng = np.random.default_rng(7)
    lead = rng.integers(0, STATES, columns.shape[1])
    emits = np.zeros((SYMBOLS + 1, STATES))
    np.add.at(emits, (columns, np.broadcast_to(lead, columns.shape)), 1.0)
    counts = np.ones(STATES), np.eye(STATES) * 1e4, emits[:SYMBOLS]
    for _ in range(START_ROUNDS):
        counts = expected_counts(maximised(*counts), columns, begins)[:3]
    return _to_vector(*counts)


def train(documents: DataFrame, words: Vocabulary) -> Model:
    """Fit the model on every row of ``documents`` (doc_id, text)."""
    held = documents.sparkSession.sparkContext.broadcast(words)

    def columns_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found, classes, firsts = tokens(texts)
        return stretches(held.value.symbols_of(found, classes), firsts)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [columns_of(texts) for batch in batches for _, texts in blocks(batch.column("text"))]
        if parts:
            yield vector_blocks({"model": _first_model(*(np.concatenate(p, axis=-1) for p in zip(*parts)))})

    def improve(model):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(VECTOR)
            for batch in batches:
                for _, texts in blocks(batch.column("text"), 1 << 20):
                    total += _to_vector(*expected_counts(model.value, *columns_of(texts)))
            yield vector_blocks({"model": total})

        return run

    some = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(START_DOCUMENTS)
    small = documents.join(some, "doc_id", "left_semi").select("text").repartition(1).mapInArrow(begin, SCHEMA)
    vector = summed_vectors(small, VECTOR).get("model", np.zeros(VECTOR))
    before, now = -np.inf, -np.finfo(float).max
    while now - before >= TOLERANCE:
        before = now
        model = documents.sparkSession.sparkContext.broadcast(maximised(*_from_vector(vector)))
        vector = summed_vectors(documents.select("text").mapInArrow(improve(model), SCHEMA), VECTOR).get("model", vector)
        now = vector[0] / max(words.total, 1)
    return maximised(*_from_vector(vector))


def log_likelihoods(model: Model, symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Natural log probability of each whole symbol sequence, by the scaled forward recursion."""
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    begins, lasting = firsts[:-1][order], np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
    found = np.zeros(len(sizes))
    now = np.broadcast_to(model.start, (len(sizes), STATES))
    for t, n in enumerate(lasting):
        ended = len(now) > n
        if ended or t % 8 == 0:
            scale = now.sum(axis=1)
            found[: len(now)] += np.log(scale)
            now = now[:n] / scale[:n, None]
        now = (now if t == 0 else now @ model.moves) * model.emits[symbols[begins[:n] + t]]
    if len(now):
        found[: len(now)] += np.log(now.sum(axis=1))
    out = np.empty(len(sizes))
    out[order] = found
    return out


PARTIAL = "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rare array<long>"


def score(documents: DataFrame, counts: DataFrame, words: Vocabulary, model: Model) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) per row of (doc_id, text, held_out).

    ``base_score`` is the log10 probability under smoothed word frequencies
    alone, ``score`` that under the model.
    """
    shared = documents.sparkSession.sparkContext.broadcast((words, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        log_counts = np.log10(words.counts + SMOOTHING)
        class_logs = np.log10(words.class_weight)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in blocks(batch.column("text"), 16 << 20):
                pieces = [tokens(t) for _, t in blocks(texts)]
                found, classes = (np.concatenate([p[i] for p in pieces]) for i in (0, 1))
                firsts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in pieces]))])
                slots, held = words.find(found)
                symbols = np.where(held & (words.symbols[slots] >= 0), words.symbols[slots], OWN_SYMBOLS + classes)
                shares = np.where(held, log_counts[slots], 0.0)
                in_class = symbols >= OWN_SYMBOLS

                def per_text(values: np.ndarray) -> np.ndarray:
                    return np.add.reduceat(values, firsts[:-1])

                n = len(texts)
                likelihood = log_likelihoods(model, symbols, firsts) / np.log(10)
                likelihood += per_text(np.where(in_class, shares - class_logs[classes], 0.0))
                rare = np.concatenate([[0], np.cumsum(per_text((~held).astype(np.int64)))]).astype(np.int32)
                yield pa.record_batch(
                    [
                        pa.array(np.arange(row, row + n)), batch.column("doc_id").slice(first, n), batch.column("held_out").slice(first, n),
                        pa.array(np.diff(firsts)), pa.array(per_text((held & (words.counts[slots] > 0)).astype(np.int64))),
                        pa.array(per_text(shares)), pa.array(likelihood),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(found[~held].view(np.int64))),
                    ],
                    names=[c.split()[0] for c in PARTIAL.split(", ")],
                )
                row += n

    given = documents.select(F.col("doc_id").cast("long"), "text", "held_out")
    partial = stage(given.mapInArrow(run, PARTIAL), "partial-scores")
    looked_up = (
        partial.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
        .groupBy("row").agg(F.count("n").alias("found"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("shares"))
    )
    shares, found = F.coalesce("shares", F.lit(0.0)), F.coalesce("found", F.lit(0))
    weight = float(np.log10(words.total + SMOOTHING * (words.distinct + 1)))
    return partial.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + found).alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + shares - F.col("n_tokens") * F.lit(weight)).alias("base_score"), (F.col("score") + shares).alias("score"),
    )
