import random

import xxhash

from saleslake.llm import simhash

COLUMNS = "doc_id long, text string, fingerprint string, component string"


def fingerprint(text, width=5):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1 if words else 0))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(rows):
    """Smallest reachable id of every row, by comparing all pairs."""
    prints = [fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(prints):
        for j, y in enumerate(prints[:i]):
            if (x ^ y).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((i for h, (i, _) in zip(group, rows) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, f"{p:016x}", first[g]) for (i, _), p, g in zip(rows, prints, group)), key=repr)


def found(df):
    return sorted((tuple(r) for r in simhash.near_duplicate_groups(df).collect()), key=repr)


def test_groups_equal_all_pairs(spark):
    random.seed(5)
    words = [f"word{i}" for i in range(200)]
    rows = []
    for _ in range(8):
        base = random.choices(words, k=150)
        for _ in range(25):
            copy = list(base)
            copy[random.randrange(len(copy))] = random.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "one", "ONE", "a b c d e", "É é ÉÉ f g h", "long text " * 20_000, rows[0], rows[0]]
    rows = [(i * 7 % 1009, text) for i, text in enumerate(rows)] + [(3, "one"), (3, "other words here"), (None, "one"), (None, "alone without id")]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], COLUMNS)
    assert found(df) == groups(rows)


def test_no_documents(spark):
    assert found(spark.createDataFrame([], COLUMNS)) == []


def test_every_cut_finds_all_close_fingerprints():
    for cut in simhash.CUTS:
        assert sum(bits for bits, _ in cut) == 64
        assert sum(radius + 1 for _, radius in cut) > simhash.MOST_BITS
