"""Words of many texts at once, as numpy arrays of hashes.

A word is a run of bytes other than space and the control characters 9 to 13;
A to Z count as lower case.  Texts are handled in blocks of bounded size, so the
memory of a task does not depend on how many rows a batch holds.  A single text
longer than a block is one block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
#: The word pattern for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


@dataclass
class Words:
    """hashes: one per word, in order; offsets: text i owns words offsets[i]:offsets[i+1];
    start, end: byte positions in ``data``, the lower-cased block."""

    data: bytes
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


def text_blocks(batch: pa.RecordBatch, column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as UTF-8) for runs of rows of about ``limit`` bytes; null is empty."""
    first, texts, size = 0, [], 0
    for row, value in enumerate(batch.column(column).cast(pa.binary())):
        text = value.as_py() or b""
        if texts and size + len(text) > limit:
            yield first, texts
            first, texts, size = row, [], 0
        texts.append(text)
        size += len(text) + 1
    if texts:
        yield first, texts
    # workers stay alive between tasks; what earlier batches took goes back to the system
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        _powers = np.full(n, _BASE, np.uint64)
        _inverses = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    return _powers, _inverses


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes modulo 2**64 of the byte spans, from one running sum."""
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start])


def split_words(texts: list[bytes]) -> Words:
    """All words of ``texts`` with their hashes."""
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    data = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(space.view(np.int8), prepend=1))
    start, end = edges[::2], edges[1::2]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return Words(data.tobytes(), span_hashes(data, start, end), start, end, np.searchsorted(start, bounds))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; fewer words give one shingle of all of them."""
    n = min(size, len(hashes))
    if not n:
        return hashes
    out = hashes[: len(hashes) - n + 1].copy()
    for i in range(1, n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i: len(hashes) - n + 1 + i]
    return mix(out)
