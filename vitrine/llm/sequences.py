"""Longest common subsequences by bit-parallel arithmetic on whole integers."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence

import numpy as np

#: Texts of about this many characters together are compared with another one at once, which bounds the memory.
SIDE_BY_SIDE = 1 << 18


def common_length(a: Sequence, b: Sequence) -> int:
    """Length of the longest common subsequence of two sequences."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for x in b:
        hit = free & places.get(x, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


def common_lengths(one: str, many: Sequence[str]) -> np.ndarray:
    """``common_length`` of one text with each of many, at least one."""
    ends = np.cumsum([len(text) + 1 for text in many])
    cuts = np.flatnonzero(np.diff(ends // SIDE_BY_SIDE)) + 1
    return np.concatenate([_side_by_side(one, part) for part in np.split(np.array(many, object), cuts)])


def _side_by_side(one: str, many: np.ndarray) -> np.ndarray:
    """The texts share the same integers. A bit after each takes what an addition carries out of it."""
    ends = np.cumsum([len(text) + 1 for text in many])
    codes = np.frombuffer("\n".join([*many, ""]).encode("utf-32-le"), "<u4")
    inside = np.ones(len(codes), bool)
    inside[ends - 1] = False

    def bits(chosen: np.ndarray) -> int:
        return int.from_bytes(np.packbits(chosen, bitorder="little").tobytes(), "little")

    places = {x: bits((codes == ord(x)) & inside) for x in set(one)}
    free = full = bits(inside)
    for x in one:
        hit = free & places[x]
        free = ((free + hit) | (free ^ hit)) & full
    left = np.unpackbits(np.frombuffer(free.to_bytes(-(-len(codes) // 8), "little"), np.uint8), count=len(codes), bitorder="little")
    return np.diff(ends, prepend=0) - 1 - np.add.reduceat(left, np.append(0, ends[:-1]), dtype=np.int64)


def similarity(a: str, b: str) -> float:
    """Edit similarity: the share of characters that need no insertion or deletion."""
    total, low, high = len(a) + len(b), 0, 0
    if a == b or not total:
        return 1.0
    short = min(len(a), len(b))
    while low < short and a[low] == b[low]:
        low += 1
    while high < short - low and a[-1 - high] == b[-1 - high]:
        high += 1
    return 2 * (low + high + common_length(a[low:len(a) - high], b[low:len(b) - high])) / total


def in_order(items: Sequence, place: Mapping) -> list:
    """The longest selection of ``items``, in their order, whose places ascend."""
    ends, last, before = [], [], {}
    for x in items:
        at = bisect_left(ends, place[x])
        before[x] = last[at - 1] if at else None
        ends[at:at + 1], last[at:at + 1] = [place[x]], [x]
    out, x = [], last[-1] if last else None
    while x is not None:
        out.append(x)
        x = before[x]
    return out[::-1]
