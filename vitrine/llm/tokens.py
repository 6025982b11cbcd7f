"""Token ids of whole texts, from encoding every distinct word only once.

A tokenizer that treats words one by one gives a text the ids of its words in a row.
Texts repeat their words, so a task remembers the ids of those it has met and puts texts
together from them.  The caller cuts texts only where its tokenizer starts afresh.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

#: Remembered words; beyond it a task forgets those that it met only once.
MAX_WORDS = 1 << 20
SECTION_CHARS = 1 << 20
Encode = Callable[[list[str]], list[list[int]]]


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, for use in a task. A task has one core, which threads would only contend for."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


class _Rows:
    """Runs of ids, one for each word; the arrays double when they are full."""

    def __init__(self):
        self.start, self.ids, self.words = np.zeros(1024, np.int64), np.zeros(4096, np.int32), 0

    def extend(self, sizes: np.ndarray, ids: np.ndarray) -> None:
        ends = self.start[self.words] + np.cumsum(sizes)
        begin, end, words = int(self.start[self.words]), int(ends[-1]), self.words + len(sizes)
        if words >= len(self.start):
            self.start = np.resize(self.start, 2 * words)
        if end > len(self.ids):
            self.ids = np.resize(self.ids, 2 * end)
        self.start[self.words + 1:words + 1], self.words = ends, words
        self.ids[begin:end] = ids

    def take(self, at: np.ndarray) -> np.ndarray:
        sizes = self.start[at + 1] - self.start[at]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[at] - ends + sizes, sizes)]


class _Places(dict):
    """Numbers words as they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class WordTable:
    """The ids of words under one or more tokenizers, each given as a function from words to their ids."""

    def __init__(self, *encoders: Encode):
        self._encoders = encoders
        self._places, self._rows = _Places(), [_Rows() for _ in encoders]
        self._again = np.zeros(1024, bool)

    def _forget(self) -> None:
        """Keeps the words met again since the last time, unless they leave too little room."""
        kept = np.flatnonzero(self._again[:len(self._places)])
        if len(kept) > MAX_WORDS // 2:
            kept = kept[:0]
        words = list(self._places)
        self._places = _Places((words[at], i) for i, at in enumerate(kept.tolist()))
        for i, rows in enumerate(self._rows):
            self._rows[i] = _Rows()
            if len(kept):
                self._rows[i].extend(np.diff(rows.start)[kept], rows.take(kept))
        self._again[:] = False

    def look_up(self, words: list[str]) -> list[np.ndarray]:
        """For each tokenizer, the ids of all words in order."""
        if len(self._places) > MAX_WORDS:
            self._forget()
        known = len(self._places)
        at = np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))
        if len(self._places) > len(self._again):
            self._again = np.append(self._again, np.zeros(len(self._places), bool))
        self._again[at[at < known]] = True
        if len(self._places) > known:
            new = list(islice(reversed(self._places), len(self._places) - known))[::-1]
            for encode, rows in zip(self._encoders, self._rows):
                found = encode(new)
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                rows.extend(sizes, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())))
        return [rows.take(at) for rows in self._rows]


def sections(text: str, limit: int = SECTION_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``limit`` characters, each but the first beginning with a space
    that stands between two characters that are not white space."""
    at = 0
    while len(text) - at > limit:
        cut = text.find(" ", at + limit)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1:cut + 2].isspace() or cut + 1 == len(text)):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]
