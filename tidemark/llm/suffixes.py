"""Suffix arrays by induced sorting, a whole character bucket at a time in numpy."""

from __future__ import annotations

import numpy as np


class _Buckets:
    """Positions per first character, appended in order."""

    def __init__(self, text: np.ndarray, size: int) -> None:
        self.text, self.parts = text, [[] for _ in range(size)]

    def add(self, positions: np.ndarray) -> None:
        if len(positions):
            first = self.text[positions]
            order = np.argsort(first, kind="stable")
            first, positions = first[order], positions[order]
            cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
            for c, part in zip(first[np.concatenate([[0], cuts])].tolist(), np.split(positions, cuts), strict=True):
                self.parts[c].append(part)

    def take(self, c: int) -> np.ndarray:
        return np.concatenate(self.parts[c]) if self.parts[c] else np.zeros(0, np.int64)


def _induce(text: np.ndarray, smaller: np.ndarray, size: int, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the ordered leftmost-smaller ones.

    ``smaller`` marks suffixes smaller than the next. One pass up the buckets places the
    larger suffixes before those already placed, one pass down the smaller ones.
    """
    def spread(buckets: _Buckets, c: int, of_kind: np.ndarray) -> np.ndarray:
        """Bucket ``c`` with what it induces into itself, one repeat of its character at a time."""
        placed, now = [], buckets.take(c)
        while len(now):
            placed.append(now)
            before = now[now > 0] - 1
            before = before[of_kind[before]]
            inside = text[before] == c
            now = before[inside]
        whole = np.concatenate(placed) if placed else np.zeros(0, np.int64)
        before = whole[whole > 0] - 1
        buckets.add(before[of_kind[before] & (text[before] != c)])
        return whole

    seeds, up, down = _Buckets(text, size), _Buckets(text, size), _Buckets(text, size)
    seeds.add(lms)
    larger, large = ~smaller, []
    for c in range(size):
        large.append(spread(up, c, larger))
        before = seeds.take(c)
        before = before[before > 0] - 1
        up.add(before[larger[before]])
    result = []
    if smaller[-1]:
        down.add(np.array([len(text) - 1]))
    for c in range(size - 1, -1, -1):
        small = spread(down, c, smaller)
        before = large[c][::-1]
        before = before[before > 0] - 1
        down.add(before[smaller[before]])
        result += [small, large[c][::-1]]
    return np.concatenate(result)[::-1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` in order; its last character must be 0 and occur nowhere else."""
    n, size = len(text), int(text.max()) + 1
    step = np.diff(text.astype(np.int64))
    deciding = np.minimum.accumulate(np.where(step != 0, np.arange(n - 1), n)[::-1])[::-1]
    smaller = np.append(step[deciding] > 0, True) if n > 1 else np.ones(1, bool)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(lms):
        return _induce(text, smaller, size, lms)
    # Name the leftmost-smaller substrings in order; equal ones share a name.
    order = _induce(text, smaller, size, lms)
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    order = order[is_lms[order]]
    end = np.append(lms[1:], n - 1)
    length = np.zeros(n, np.int64)
    length[lms] = end - lms + 1
    a, b = order[:-1], order[1:]
    differ, active, k = length[a] != length[b], np.flatnonzero(length[a] == length[b]), 0
    while len(active):
        active = active[k < length[a[active]]]
        unequal = text[a[active] + k] != text[b[active] + k]
        differ[active[unequal]] = True
        active, k = active[~unequal], k + 1
    names = np.zeros(n, np.int64)
    names[order] = np.cumsum(np.concatenate([[0], differ]))
    # Order the string of names by doubling: each round ranks twice as many names at once.
    rank, reach = names[lms], 1
    while rank.max() + 1 < len(lms):
        after = np.zeros(len(lms), np.int64)
        after[:-reach] = rank[reach:] + 1
        pair = rank * (len(lms) + 1) + after
        by = np.argsort(pair, kind="stable")
        new = np.zeros(len(lms), np.int64)
        new[by[1:]] = np.cumsum(pair[by[1:]] != pair[by[:-1]])
        rank, reach = new, reach * 2
    return _induce(text, smaller, size, lms[np.argsort(rank)])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before it in ``order`` and the length of their common prefix.

    Lengths are in text order. Only where the characters to the left differ is a length
    compared out; elsewhere it is one less than its left neighbour's.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    left = lambda x: text[np.maximum(x - 1, 0)]
    own = (before < 0) | (at == 0) | (before == 0) | (left(at) != left(before))
    active = np.flatnonzero(own & (before >= 0))
    length, k = np.zeros(n, np.int64), 0
    while len(active):  # the end character is unique, so every comparison ends inside the text
        active = active[text[active + k] == text[before[active] + k]]
        k += 1
        length[active] = k
    source = np.maximum.accumulate(np.where(own, at, 0))
    return before, np.maximum(length[source] - (at - source), 0)
