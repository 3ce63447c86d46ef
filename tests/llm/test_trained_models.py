"""Models against held-out rows and brute-force probabilities; all texts are made up."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm import hidden_markov, language_id, quality_classifier

WORDS = {"xx": "the and of thing water house with".split(), "yy": "der und ist nicht zwölf über schon".split()}


def prose(language, n):
    return " ".join(random.choices(WORDS[language], k=n))


def test_language_of_unseen_texts(spark):
    random.seed(3)
    labelled = [(prose(k, 12), k) for k in WORDS for _ in range(40)] + [(None, "xx"), ("text", None)]
    model = language_id.train(spark.createDataFrame(labelled, "text string, lang string"))
    rows = [(i, prose(k, 5)) for i, k in enumerate(["xx", "yy"] * 10)] + [(50, None), (51, "12 !?")]
    found = {r["doc_id"]: r for r in language_id.predict(spark.createDataFrame(rows, "doc_id long, text string"), *model).collect()}
    assert [found[i]["lang_pred"] for i in range(20)] == ["xx", "yy"] * 10
    assert (found[50]["lang_pred"], found[51]["lang_pred"], found[50]["score"]) == ("und", "und", 0.0)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_grades_of_unseen_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = quality_classifier.train(documents, labels.where(~unseen))
    assert (np.diff(model[1]) > 0).all()
    graded = quality_classifier.grade(documents, *model).join(labels.where(unseen), "doc_id").toPandas()
    assert ((graded.p_top >= 0.5) == (graded.grade == 2)).mean() > 0.9
    empty = quality_classifier.grade(spark.createDataFrame([(1, None)], "doc_id long, text string"), *model).first()
    assert (empty["expected_grade"], empty["p_top"]) == (0.0, 0.0)


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    k = hidden_markov.STATES
    model = hidden_markov.Model(*(x / x.sum(axis=-1, keepdims=True) for x in (rng.random(k), rng.random((k, k)))), rng.random((5, k)))
    symbols = np.array([0, 3, 1, 2, 4, 4])
    found = hidden_markov.log_likelihoods(model, symbols, np.array([0, 4, 6]))
    for value, text in zip(found, (symbols[:4], symbols[4:])):
        total = 0.0
        for path in itertools.product(range(k), repeat=len(text)):
            p = model.start[path[0]] * model.emits[text[0], path[0]]
            for a, b, s in zip(path, path[1:], text[1:]):
                p *= model.moves[a, b] * model.emits[s, b]
            total += p
        assert abs(value - np.log(total)) < 1e-9


def _random_model(rng, symbols):
    k = hidden_markov.STATES
    moves, emits = rng.random((k, k)), rng.random((symbols, k))
    start = rng.random(k)
    return hidden_markov.Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def test_training_counts_equal_a_sum_over_all_paths():
    model = _random_model(np.random.default_rng(2), hidden_markov.SYMBOLS)
    text, k = np.array([5, 0, 7, 5]), hidden_markov.STATES
    start, moves, emits, total = np.zeros(k), np.zeros((k, k)), np.zeros((hidden_markov.SYMBOLS, k)), 0.0
    for path in itertools.product(range(k), repeat=len(text)):
        p = model.start[path[0]] * np.prod(model.emits[text, path]) * np.prod(model.moves[path[:-1], path[1:]])
        total += p
        start[path[0]] += p
        np.add.at(moves, (path[:-1], path[1:]), p)
        np.add.at(emits, (text, path), p)
    found = hidden_markov.expected_counts(model, *hidden_markov.stretches(text, np.array([0, len(text)])))
    for got, expected in zip(found, (start / total, moves / total, emits / total, np.log(total))):
        np.testing.assert_allclose(got, expected, atol=1e-9)


def test_long_texts_are_counted_whole_and_begin_once():
    rng = np.random.default_rng(3)
    model, sizes = _random_model(rng, hidden_markov.SYMBOLS), [1, 8, 127, 136, 137, 264, 265, 3000]
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    symbols = rng.integers(0, 50, firsts[-1])
    start, moves, emits, likelihood = hidden_markov.expected_counts(model, *hidden_markov.stretches(symbols, firsts))
    assert abs(start.sum() - len(sizes)) < 1e-6 and abs(moves.sum() - (len(symbols) - len(sizes))) < 1e-6
    np.testing.assert_allclose(emits.sum(axis=1)[:50], np.bincount(symbols, minlength=50))
    assert abs(likelihood / hidden_markov.log_likelihoods(model, symbols, firsts).sum() - 1) < 1e-3


@pytest.mark.parametrize("held_words", [3, 600_000])
def test_word_frequencies_are_exact_however_few_are_held(spark, monkeypatch, held_words):
    monkeypatch.setattr(hidden_markov, "HELD_WORDS", held_words)
    texts = ["The cat and the dog", "the end", None, "", "a dog\ta cat \u00c9t\u00e9", "the end"]
    unseen = "the dog was new"
    documents = spark.createDataFrame(list(enumerate([*texts, unseen])), "doc_id long, text string").withColumn("held_out", F.col("doc_id") == 6)
    training = documents.where("not held_out")
    counts = hidden_markov.count_words(training)
    words = hidden_markov.vocabulary(counts)
    scored = hidden_markov.score(documents, counts, words, hidden_markov.train(training, words)).collect()
    split = [[*("".join(c.lower() if c.isascii() else c for c in t or "").split()), None] for t in [*texts, unseen]]
    seen = Counter(w for t in split[:-1] for w in t)
    total = sum(seen.values())
    for r in scored:
        tokens = split[r["doc_id"]]
        expected = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in seen for w in tokens), total)
        assert r["base_score"] == pytest.approx(expected) and r["score"] < 0
