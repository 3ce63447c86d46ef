import random

from saleslake.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    forms, rows = {}, []
    beside = {w: [x for x in counts if near(w, x)] for w in counts}
    for word, n in counts.items():
        best = min(beside[word], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.append((word, n, len(beside[word]), form, counts.get(form), root))
    return sorted(rows)


def test_variants_equal_all_pairs(spark, monkeypatch):
    # Small cells, so that searches have to cross from one to another.
    monkeypatch.setattr(spelling, "CELL", 20)
    random.seed(7)
    stems = ["".join(random.choices("abcdeé", k=random.randint(6, 9))) for _ in range(60)]
    words = set(stems)
    for stem in stems * 5:
        k = random.randrange(len(stem))
        words.add(random.choice([stem[:k] + stem[k + 1 :], stem[:k] + "b" + stem[k + 1 :], stem[:k] + "a" + stem[k:], stem[::-1]]))
    # One chain of forms over four steps, and two equally frequent forms.
    chain = {"zzzzzzz": 5, "zzzzzzzz": 25, "zzzzzzzzz": 125, "zzzzzzzzzz": 625, "yyyyyya": 40, "yyyyyyb": 40, "yyyyyy": 5, "q" * 3000: 6, "q" * 3001: 30}
    counts = {w: random.choice([5, 6, 30, 200]) for w in words if len(w) >= 6} | chain
    texts = [f"{w.upper() if w.isascii() else w}, " * n for w, n in counts.items()]
    texts += [None, "", "short words no more", "seldom seldom-seldom Seldom"]
    df = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, word int, near string")
    assert sorted(tuple(r) for r in spelling.variants(df).collect()) == expected(counts)


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.variants(empty).collect() == []
