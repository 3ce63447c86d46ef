"""Encode many texts with a tokenizer of the ``tokenizers`` library, once per distinct word.

The tokenizers used here never join a word that ends before a space with what
follows the space, so a text's ids are those of its space-separated words in
order.  Words are encoded by the library, many in one call, and kept; a text is
then a join of known byte strings.  Texts in which a space meets other white
space, or that hold one of the tokenizer's special tokens, do not follow the
rule and are encoded whole.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np

ID_BYTES = 4
WORDS_PER_CALL = 256
#: Signs that make a token apart from the letters before them.
PUNCTUATION = ".,;:!?"


class WordEncoder:
    """Texts to ids, as little-endian unsigned 32-bit bytes.

    ``keeps_spaces``: whether ids depend on the space before a word.
    ``cached_words`` bounds the memory of a worker: beyond it, words that did
    not occur since the cache was last half full are forgotten.
    """

    def __init__(self, path: str, keeps_spaces: bool, cached_words: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_spaces = keeps_spaces
        self.cached_words = cached_words
        #: Ids of each word; none for what the rule above does not hold for.
        self.known: dict[str, bytes | None] = {}
        self.earlier: dict[str, bytes | None] = {}
        self.endings: dict[str, bytes] = {}
        self.ignores_case = self.ids("A") == self.ids("a")
        # A sign that is a token of its own wherever it stands between words.
        self.mark = "\r" if keeps_spaces else "\x01"
        ids = self.ids(f"a{self.mark} b" if keeps_spaces else f"a {self.mark} b")
        self.mark_id = ids[1] if len(ids) == 3 else None

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _bytes(self, text: str) -> bytes:
        return np.array(self.ids(text), dtype="<u4").tobytes()

    def _ending(self, signs: str) -> bytes:
        """Ids of punctuation right after a letter."""
        if signs not in self.endings:
            self.endings[signs] = self._bytes(f"a{signs}")[len(self._bytes("a")) :]
        return self.endings[signs]

    def _remembered(self, words: set[str]) -> set[str]:
        """Those of ``words`` that the older half of the cache knows; they count as recent again."""
        again = {w: self.earlier[w] for w in words if w in self.earlier}
        self.known.update(again)
        return again.keys()

    def _learn_all(self, words: set[str]) -> None:
        """Learn ``words``; those that differ in case or final punctuation alone are encoded once."""
        uneven = {w for w in words if not w or w[0].isspace() or w[-1].isspace()}
        self.known.update(dict.fromkeys(uneven))
        parts = {}
        for word in words - uneven:
            stem = word.rstrip(PUNCTUATION)
            if not stem or not (stem[-1].isascii() and stem[-1].isalpha()):
                stem = word
            parts[word] = (stem.lower() if self.ignores_case and stem.isascii() else stem), word[len(stem) :]
        stems = {stem for stem, _ in parts.values()}.difference(self.known)
        self._learn(list(stems - self._remembered(stems)))
        self.known.update({w: self.known[stem] + self._ending(signs) if signs else self.known[stem] for w, (stem, signs) in parts.items()})

    def _learn(self, words: list[str]) -> None:
        before = " " if self.keeps_spaces else ""
        plain = [w for w in words if self.mark not in w] if self.mark_id is not None else []
        if len(plain) < len(words):
            self.known.update({w: self._bytes(before + w) for w in set(words).difference(plain)})
        joint = f"{self.mark} " if self.keeps_spaces else f" {self.mark} "
        groups = [plain[i : i + WORDS_PER_CALL] for i in range(0, len(plain), WORDS_PER_CALL)]
        lines = [before + joint.join(g) for g in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            marks = np.flatnonzero(ids == self.mark_id)
            if len(marks) != len(group) - 1:
                self.known.update({w: self._bytes(before + w) for w in group})
                continue
            raw = ids.tobytes()
            starts = [0, *((marks + 1) * ID_BYTES).tolist()]
            ends = [*(marks * ID_BYTES).tolist(), len(raw)]
            self.known.update({w: raw[a:b] for w, a, b in zip(group, starts, ends)})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        if len(self.known) > self.cached_words // 2:
            self.known, self.earlier = {}, self.known
        whole = [not t or t[0].isspace() or any(s in t for s in self.special) for t in texts]
        split = [[] if w else t.split(" ") for t, w in zip(texts, whole)]
        rest = 1 if self.keeps_spaces else 0
        unknown = set().union(*(words[rest:] for words in split)).difference(self.known)
        self._learn_all(unknown - self._remembered(unknown))
        return [self._bytes(t or "") if w else self._joined(t, words) for t, words, w in zip(texts, split, whole)]

    def _joined(self, text: str, words: list[str]) -> bytes:
        try:
            if self.keeps_spaces:
                return self._bytes(words[0]) + b"".join(map(self.known.__getitem__, words[1:]))
            return b"".join(map(self.known.__getitem__, words))
        except TypeError:  # a word without ids of its own
            return self._bytes(text)


@cache
def word_encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    """The encoder of this worker process, with the words that earlier tasks have learnt."""
    return WordEncoder(path, keeps_spaces)
