"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes without ASCII white space; A-Z count as a-z.  The
hash of a word is a polynomial over randomised byte values modulo 2**64, so
all words of a batch come from a few passes over its bytes and no Python
string is made.  Equal words have equal hashes in every process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
#: Byte values that tell A-Z from a-z.
CASED_VALUES = BYTE_VALUES.copy()
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Bytes hashed at once; bounds the memory of a batch of long texts.
BLOCK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    return (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and each text's start, with the end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(raw: np.ndarray, bounds: np.ndarray, separates: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end) of every word in ``raw`` and the first word's number of each text, with the end."""
    inside = ~separates[raw]
    previous = np.zeros(len(raw), dtype=bool)
    previous[1:] = inside[:-1]
    cuts = bounds[(bounds > 0) & (bounds < len(raw))]
    previous[cuts] = False
    starts = np.flatnonzero(inside & ~previous)
    following = np.zeros(len(raw), dtype=bool)
    following[:-1] = inside[1:]
    following[cuts - 1] = False
    ends = np.flatnonzero(inside & ~following) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    up, down = _powers_for(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def spaced_words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The texts with a-z for A-Z and one space between words, as one byte string.

    With it come the (start, end) of every word in that string, and the first
    word's number of each text, with the end.
    """
    raw, bounds = text_bytes(texts)
    starts, ends, firsts = split_words(raw, bounds)
    inside = ~SPACE[raw]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    place = np.concatenate([[0], np.cumsum(keep)])
    return np.where(inside, LOWER[raw], 32).astype(np.uint8)[keep].tobytes(), place[starts], place[ends], firsts


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES):
    """Cut a column into (first row, slice) pairs of about ``block_bytes`` each; texts stay whole."""
    _, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the first word's number of each text, with the end."""
    raw, bounds = text_bytes(texts)
    starts, ends, firsts = split_words(raw, bounds)
    return word_hashes(raw, starts, ends), firsts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text, ascending, and each text's first one, with the end.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    words, firsts = hashed_words(texts)
    return ranked_shingle_sets(words, firsts, np.zeros(len(words), np.uint8), width)[:2]


def ranked_shingle_sets(words: np.ndarray, firsts: np.ndarray, ranks: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``shingle_sets`` of the texts that ``hashed_words`` gave, and the least of ``ranks`` (one a word) in each shingle."""
    counts = np.diff(firsts)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), made)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made) + firsts[owner]
    shingle = np.zeros(len(owner), dtype=np.uint64)
    least = ranks[place] if len(words) else np.zeros(0, ranks.dtype)
    short = counts[owner] < width
    for k in range(width):
        here = ~short | (k < counts[owner])
        at = np.minimum(place + k, max(len(words) - 1, 0))
        shingle = np.where(here, mix(shingle * _BASE + (words[at] if len(words) else np.uint64(0)) + np.uint64(k + 1)), shingle)
        least = np.where(here, np.minimum(least, ranks[at]), least)
    order = np.lexsort((shingle, owner))
    shingle, owner, least = shingle[order], owner[order], least[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    shingle, owner = shingle[new], owner[new]
    return shingle, np.searchsorted(owner, np.arange(len(counts) + 1)), least[new]
