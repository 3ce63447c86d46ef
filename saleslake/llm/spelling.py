"""Spelling variants: words one edit away from a much more frequent word.

Two words are near if they differ by exactly one inserted, deleted or replaced
character.  A word's form is its most frequent near word, if that is ``ratio``
times as frequent; following forms leads to its root.

Near words are found by how often they have each letter.  One edit adds a letter
or takes one away, or does both, so the letter counts of near words lie at most
two apart (L1 distance), in a known direction for each pair of lengths.  Words of
one length are kept in a k-d tree over their letter counts; a search enters only
boxes within that distance, and compares the letters in order where it ends.

The upper levels of the trees are fitted to a sample of at most ``SAMPLE`` words
and cut the words into cells; Spark deals every word to its own cell and, as a
search, to each cell that it may have near words in.  The lower levels are built
within a cell.  The sample only decides where cells end: every word is searched
for in full.

Null texts have no words.  Rows may repeat; each counts.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.staging import discard, shared_folder, stage
from saleslake.llm.word_arrays import LOWER, blocks

#: Words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 500_000
#: Most words that the upper levels of the trees are fitted to, and words in a cell, on average.
SAMPLE, CELL = 200_000, 10_000
#: Words of a tree's smallest boxes.
LEAF = 16
#: Counters of letters.  Letters that share one only make the search enter more boxes.
LETTERS = 96

FOUND = "word string, n long, near string, near_n long"


def _counts(shortest: int):
    pattern = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")
    lower = LOWER.tobytes()

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for _, texts in blocks(batch.column("text")):
                joined = "\n".join(filter(None, texts.to_pylist()))
                counts.update(pattern.findall(joined.encode().translate(lower).decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return run


def count_words(documents: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n) of the words with ``shortest`` letters and ``least`` occurrences or more.

    Words are unbroken stretches of A-Z, a-z and the letters from À to ÿ; A-Z count as a-z.
    """
    counted = documents.select("text").mapInArrow(_counts(shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _characters(words: list[str]) -> np.ndarray:
    """One row of code points per word; the words have one length."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _letter_counts(characters: np.ndarray) -> np.ndarray:
    cells = np.arange(len(characters))[:, None] * LETTERS + characters % LETTERS
    return np.bincount(cells.ravel(), minlength=len(characters) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


def _split(counts: np.ndarray) -> tuple[int, int] | None:
    """(letter, count) that parts the words most evenly; none if all have the same letters."""
    middle = counts.mean(axis=0).astype(np.int32)
    fewer = (counts <= middle).sum(axis=0)
    letter = int(np.argmax(np.minimum(fewer, len(counts) - fewer)))
    return (letter, int(middle[letter])) if 0 < fewer[letter] < len(counts) else None


def _both_sides(count: np.ndarray, most: int, more: np.ndarray, less: np.ndarray):
    """Which searches enter the box with up to ``most`` of a letter, and which the one with more.

    ``more`` and ``less`` tell whether a search may still find words with one
    letter more or less; crossing a border uses that up.
    """
    left = (count <= most) | ((count == most + 1) & less)
    right = (count > most) | ((count == most) & more)
    return (
        (left, more[left], less[left] & (count[left] <= most)),
        (right, more[right] & (count[right] > most), less[right]),
    )


def _fit(counts: np.ndarray, cells: int, cell: int) -> tuple:
    """A tree of (letter, most, fewer, more) over the sample, down to numbered cells, and the next free number."""
    split = _split(counts) if cells > 1 else None
    if split is None:
        return cell, cell + 1
    fewer = counts[:, split[0]] <= split[1]
    left, cell = _fit(counts[fewer], cells // 2, cell)
    right, cell = _fit(counts[~fewer], cells - cells // 2, cell)
    return (*split, left, right), cell


def _reached(tree, counts: np.ndarray, more: np.ndarray, less: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, words) for every cell of ``tree`` that each word's search enters."""
    todo = [(tree, np.arange(len(counts)), more, less)]
    while todo:
        node, words, more, less = todo.pop()
        if not len(words):
            continue
        if isinstance(node, int):
            yield node, words
            continue
        letter, most, *below = node
        for child, (enters, m, s) in zip(below, _both_sides(counts[words, letter], most, more, less)):
            todo.append((child, words[enters], m, s))


def _deal(trees: dict[int, tuple]):
    """Each word to its cell, and as a search to every cell that may hold near words of its length or one letter more."""
    names = ["cell", "word", "n", "sought"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.utf8_length(batch.column("word"))
            for size in pc.unique(sizes).to_pylist():
                rows = batch.filter(pc.equal(sizes, size))
                counts = _letter_counts(_characters(rows.column("word").to_pylist()))
                no, yes = np.zeros(len(counts), dtype=bool), np.ones(len(counts), dtype=bool)
                for tree, more, less, sought in ((size, no, no, False), (size, yes, yes, True), (size + 1, yes, no, True)):
                    for cell, words in _reached(trees[tree], counts, more, less) if tree in trees else ():
                        found = rows.take(pa.array(words))
                        yield pa.record_batch(
                            [pa.array(np.full(len(words), cell)), *found.columns, pa.array(np.full(len(words), sought))], names=names
                        )

    return run


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``short`` is one edit from each row of ``long``, which has as many letters or one more."""
    size = short.shape[1]
    ahead = short[:, None] == long[None, :, :size]
    if size == long.shape[1]:
        return ahead.sum(axis=2) == size - 1
    behind = short[:, None] == long[None, :, 1:]
    same_start = np.logical_and.accumulate(ahead, axis=2).sum(axis=2)
    same_end = np.logical_and.accumulate(behind[:, :, ::-1], axis=2).sum(axis=2)
    return same_start + same_end >= size


def _near_in_cell(words: np.ndarray, searches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(search, word) numbers of near words, by a k-d tree over the cell's words."""
    counts, sought = _letter_counts(words), _letter_counts(searches)
    more = np.ones(len(searches), dtype=bool)
    todo = [(np.arange(len(words)), np.arange(len(searches)), more, more & (words.shape[1] == searches.shape[1]))]
    while todo:
        box, seeking, more, less = todo.pop()
        if not len(seeking):
            continue
        split = _split(counts[box]) if len(box) > LEAF else None
        if split is None:
            step = max(1, (1 << 22) // (len(box) * words.shape[1]))
            for k in range(0, len(seeking), step):
                s, w = np.nonzero(_one_edit(searches[seeking[k : k + step]], words[box]))
                yield seeking[k + s], box[w]
            continue
        letter, most = split
        fewer = counts[box, letter] <= most
        for inside, (enters, m, s) in zip((fewer, ~fewer), _both_sides(sought[seeking, letter], most, more, less)):
            todo.append((box[inside], seeking[enters], m, s))


def _search(cell: pa.Table) -> pa.Table:
    own = cell.filter(pc.invert(cell["sought"]))
    out = []
    if len(own):
        words = _characters(own["word"].to_pylist())
        sought = cell.filter(cell["sought"])
        sizes = pc.utf8_length(sought["word"])
        for size in (words.shape[1] - 1, words.shape[1]):
            searches = sought.filter(pc.equal(sizes, size))
            if not len(searches):
                continue
            found = list(_near_in_cell(words, _characters(searches["word"].to_pylist())))
            s, w = (pa.array(np.concatenate(x) if x else np.zeros(0, np.int64)) for x in zip(*found)) if found else (pa.array([], pa.int64()),) * 2
            a, b = searches.take(s), own.take(w)
            # Words of one length search for each other; of two lengths only the shorter searches.
            for x, y in ((a, b),) if size == words.shape[1] else ((a, b), (b, a)):
                out.append(pa.table([x["word"], x["n"], y["word"], y["n"]], names=["word", "n", "near", "near_n"]))
    empty = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())]).empty_table()
    return pa.concat_tables([empty, *out]).combine_chunks()


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) of every two near words in ``words`` (word, n: distinct words), both ways round."""
    total = words.count()
    every = max(1, -(-total // SAMPLE))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toPandas()["word"]
    trees, cell = {}, 0
    sizes = {r[0]: r[1] for r in words.groupBy(F.char_length("word")).count().collect()}
    by_size = {size: group.tolist() for size, group in sample.groupby(sample.str.len())}
    for size, n in sizes.items():
        fitted = _letter_counts(_characters(by_size.get(size, ["a" * size])))
        trees[size], cell = _fit(fitted, -(-n // CELL), cell)
    dealt = words.select("word", "n").mapInArrow(_deal(trees), "cell long, word string, n long, sought boolean")
    return dealt.groupBy("cell").applyInArrow(_search, FOUND)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms; each round doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        if not joined.where("next is not null").limit(1).count():
            return roots
        before, roots = roots, stage(joined.select("word", F.coalesce("next", "root").alias("root")), "roots")
        discard(before)


def variants(documents: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word that ``count_words`` finds.

    Of equally frequent near words the form is the first in code-point order.
    A word without a form (null) is its own root.
    """
    shared_folder(documents.sparkSession, "check")
    words = stage(count_words(documents, shortest, least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    kept = -F.col("best.n") >= ratio * F.col("n")
    near = stage(
        near.select("word", "n_near", F.when(kept, F.col("best.word")).alias("form"), F.when(kept, -F.col("best.n")).alias("form_n")), "near-words"
    )
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")
    )
