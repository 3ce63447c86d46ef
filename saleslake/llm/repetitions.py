"""Periodic runs of words: stretches that repeat the same words over and over.

A run with period ``q`` is a stretch of at least two periods in which words ``q``
apart are identical, ``q`` being the smallest such distance, and which no
neighbouring word extends.  Boilerplate, broken scrapes and generated loops show
up as runs; collapsing a run keeps its first period.

Runs are found in a suffix automaton of the words.  Its suffix links form a
tree; every state on the way from a prefix to the root stands for endings of
that prefix and remembers where it last occurred.  States with the same last
occurrence form segments of the way.  Appending a word recolours the whole way
(the ``access`` of a link-cut tree), and each segment passed on it tells that its
longest ending has occurred ``q`` words before.  If it is at least ``q`` words
long, the two occurrences touch or overlap and make a square, the beginning of
a run, which is then followed to its end.  Every run is met at its first square.

A run of ``least`` words or more repeats some ``least // 2`` words everywhere in
it.  Only stretches covered by such repeats go through the automaton; they are
found for many texts at once by hashing, and hold every run whole.

Texts are taken whole, one at a time.  A null text has no words and an empty
collapsed text.  Repeated rows and rows without an id are each reported; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.word_arrays import CASED_VALUES, blocks, mix, split_words, text_bytes, word_hashes

RUNS = "array<struct<start: long, length: long, period: long>>"


def repeated_stretches(words: np.ndarray, firsts: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """(text, first word, end) of every longest stretch covered by ``width`` words that its text repeats."""
    counts = np.maximum(np.diff(firsts) - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) + np.repeat(firsts[:-1] - np.cumsum(counts) + counts, counts)
    grams = mix(owner.astype(np.uint64))
    for k in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[place + k]
    grams = mix(grams)
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    repeated = np.zeros(len(grams) + 1, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    at = np.flatnonzero(repeated)
    if not len(at):
        return []
    apart = np.flatnonzero((place[at][1:] > place[at][:-1] + width) | (owner[at][1:] != owner[at][:-1]))
    heads, tails = np.concatenate([[0], apart + 1]), np.concatenate([apart, [len(at) - 1]])
    return list(zip(owner[at][heads].tolist(), place[at][heads].tolist(), (place[at][tails] + width).tolist()))


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of every prefix."""
    links, lengths, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        state, at = len(links), last
        links.append(0)
        lengths.append(lengths[last] + 1)
        steps.append({})
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = links[at]
        if at >= 0:
            target = steps[at][word]
            if lengths[target] > lengths[at] + 1:
                # Shorter endings of ``target`` now occur more often than its longest one.
                copy = len(links)
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                steps.append(steps[target].copy())
                links[target] = copy
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = links[at]
                target = copy
            links[state] = target
        prefixes.append(state)
        last = state
    return links, lengths, prefixes


class _Segments:
    """The tree of suffix links, cut into segments of one last occurrence each.

    A segment is a splay tree ordered by depth; its root keeps the occurrence.
    """

    def __init__(self, links: list[int]):
        self.up = list(links)
        self.shallower, self.deeper = [-1] * len(links), [-1] * len(links)
        self.seen = [-1] * len(links)

    def _rotate(self, x: int) -> None:
        up, shallower, deeper = self.up, self.shallower, self.deeper
        parent = up[x]
        above = up[parent]
        if shallower[parent] == x:
            moved = shallower[parent] = deeper[x]
            deeper[x] = parent
        else:
            moved = deeper[parent] = shallower[x]
            shallower[x] = parent
        if moved >= 0:
            up[moved] = parent
        if above >= 0:
            if shallower[above] == parent:
                shallower[above] = x
            elif deeper[above] == parent:
                deeper[above] = x
        up[parent], up[x] = x, above

    def _inner(self, x: int) -> bool:
        parent = self.up[x]
        return parent >= 0 and (self.shallower[parent] == x or self.deeper[parent] == x)

    def _to_root(self, x: int) -> None:
        top = x
        while self._inner(x):
            top = parent = self.up[x]
            if self._inner(parent):
                top = above = self.up[parent]
                straight = (self.shallower[above] == parent) == (self.shallower[parent] == x)
                self._rotate(parent if straight else x)
            self._rotate(x)
        self.seen[x] = self.seen[top]

    def access(self, state: int, now: int) -> list[tuple[int, int]]:
        """(deepest state, last occurrence) of the segments between ``state`` and the root, which become one."""
        passed, below = [], -1
        while state >= 0:
            self._to_root(state)
            seen = self.seen[state]
            passed.append((state, seen))
            cut = self.deeper[state]
            if cut >= 0:
                self.seen[cut] = seen
            self.deeper[state] = below
            below, state = state, self.up[state]
        self.seen[below] = now
        return passed


def runs_of(words: list[int], least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words, by start, then period."""
    links, lengths, prefixes = _automaton(words)
    segments, followed, found = _Segments(links), {}, []
    for end, prefix in enumerate(prefixes):
        for state, seen in segments.access(prefix, end):
            period, common = end - seen, lengths[state]
            if seen < 0 or period > common or followed.get(period, -1) >= end:
                continue
            last = end
            while last + 1 < len(words) and words[last + 1] == words[last + 1 - period]:
                last += 1
            followed[period] = last
            start = end - common - period + 1
            if last - start + 1 >= least:
                found.append((start, last - start + 1, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The words of ``text``, one space apart, without what runs repeat."""
    words = text.encode().split()  # at ASCII white space, unlike str.split
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def _find(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                raw, bounds = text_bytes(texts)
                starts, ends, firsts = split_words(raw, bounds)
                words = word_hashes(raw, starts, ends, CASED_VALUES)
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
                for text, begin, end in repeated_stretches(words, firsts, least // 2):
                    shift = begin - int(firsts[text])
                    runs[text] += [(start + shift, n, q) for start, n, q in runs_of(words[begin:end].tolist(), least)]
                collapsed = [_collapsed(text or "", found) for text, found in zip(texts.to_pylist(), runs)]
                named = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
                ids = batch.column("doc_id").slice(first, len(texts)).cast(pa.int64())
                yield pa.record_batch([ids, pa.array(named, kind), pa.array(collapsed, pa.string())], names=["doc_id", "runs", "text"])

    return run


def find_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """(doc_id, runs, text) of every row: its runs of at least ``least`` words, by start, then period, and its collapsed text.

    ``start`` counts words from 0.  Of each run, the collapsed text keeps the
    first period.
    """
    return documents.select("doc_id", "text").mapInArrow(_find(least), f"doc_id long, runs {RUNS}, text string")


def summarise(found: DataFrame) -> DataFrame:
    """One row of numbers per row of ``find_runs``: its longest run (the first of equals), and digests of the rest."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
