import random

import numpy as np

from saleslake.llm import repetitions


def all_runs(words, least):
    """Every run, by comparing the words with themselves at each distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_comparison_at_every_distance():
    random.seed(3)
    for _ in range(1500):
        words = random.choices(range(random.choice([1, 2, 3, 5])), k=random.randrange(45))
        words[len(words) // 2 :] = (words[:4] * 9)[: random.randrange(30)]
        for least in (2, 12):
            assert repetitions.runs_of(words, least) == all_runs(words, least)


def test_stretches_hold_whole_runs():
    random.seed(4)
    for _ in range(500):
        texts = [random.choices(range(2), k=random.randrange(60)) for _ in range(3)]
        words = np.array([w + 1 for t in texts for w in t], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        firsts = np.cumsum([0, *map(len, texts)])
        found = [[], [], []]
        for text, start, end in repetitions.repeated_stretches(words, firsts, 6):
            found[text] += [(a + start - firsts[text], n, q) for a, n, q in repetitions.runs_of(words[start:end].tolist())]
        assert found == [all_runs(t, 12) for t in texts]


def test_texts_collapse_to_first_periods(spark):
    rows = [
        (1, "start " + "a b c " * 5 + "end"), (1, "start " + "a b c " * 5 + "end"), (2, None), (3, ""), (4, "\t \n"),
        (5, "A a " * 3), (6, "x y\u0085z " * 12), (7, "go on " * 40_000 + "stop"), (None, "no run\nhere"),
    ]
    df = spark.createDataFrame([(*r, "other", 1) for r in rows], "doc_id long, text string, runs string, start int")
    got = {(r.doc_id, r.text): [tuple(x) for x in r.runs] for r in repetitions.find_runs(df).collect()}
    assert got == {
        (1, "start a b c end"): [(1, 15, 3)], (2, ""): [], (3, ""): [], (4, ""): [], (5, "A a A a A a"): [],
        (6, "x y\u0085z"): [(0, 12, 1)], (7, "go on stop"): [(0, 80_000, 2)], (None, "no run here"): [],
    }
    summary = {r.doc_id: r for r in repetitions.summarise(repetitions.find_runs(df)).collect()}
    assert (summary[7].start, summary[7].length, summary[7].period, summary[7].exponent_milli) == (0, 80_000, 2, 40_000_000)
    assert (summary[2].n_runs, summary[2].start, summary[2].exponent_milli) == (0, None, None)
    assert repetitions.summarise(repetitions.find_runs(df.limit(0))).collect() == []
