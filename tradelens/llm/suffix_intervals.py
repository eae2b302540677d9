"""Repeated strings of a set of byte segments, from their Burrows-Wheeler transform.

Suffixes of all segments are sorted; each segment ends in a mark of its own, so no
string runs on into the next one. Common-prefix lengths of neighbouring suffixes are
then derived by increasing value: a border between two suffixes is known to have length
l + 1 as soon as, after extending backwards by one byte, a border of length l lies
between the two. The search goes breadth-first and stops at the wanted length; borders
still unknown by then join suffixes that share at least that many bytes.
"""

from __future__ import annotations

import numpy as np

_PACKED = 7


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes; symbol 0 ends a segment, and earlier ends sort first."""
    n = len(symbols)
    key, open_ = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(_PACKED, dtype=np.int64)])
    for j in range(_PACKED):
        key = (key << 9) | np.where(open_, padded[j : j + n], 0)
        open_ &= padded[j : j + n] > 0
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = (ranked[1:] != ranked[:-1]) | ~open_[order][1:]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.cumsum(fresh) - 1
    width = _PACKED
    while not fresh.all():
        after = np.zeros(n, dtype=np.int64)
        after[: n - width] = rank[width:] + 1
        # Only suffixes whose rank is shared still need sorting.
        shared = ~fresh | ~np.append(fresh[1:], True)
        at = np.flatnonzero(shared)
        rows = order[at]
        pair = rank[rows] * np.int64(n + 1) + after[rows]
        inner = np.argsort(pair, kind="stable")
        order[at] = rows[inner]
        pair = pair[inner]
        fresh = np.ones(n, dtype=bool)
        fresh[at[1:]] = pair[1:] != pair[:-1]
        rank[order] = np.cumsum(fresh) - 1
        width *= 2
    return order


def repeated_starts(segments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment number and offset of every string of ``length`` bytes found twice or more."""
    sizes = np.array([len(s) for s in segments], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols = np.frombuffer(b"\0".join([*segments, b""]), dtype=np.uint8).astype(np.int16) + 1
    symbols[bounds[1:] - 1] = 0
    n = len(symbols)
    order = suffix_array(symbols)
    first = symbols[order]
    before = symbols[order - 1]  # the transform; the first suffix is preceded by the last end
    # Row reached by extending each suffix backwards, and the row before it that extends by the same byte.
    by_byte = np.argsort(before, kind="stable")
    reached = np.arange(n)
    known = np.ones(n + 1, dtype=bool)
    known[1:n] = (first[1:] != first[:-1]) | (first[1:] == 0)
    last, current = by_byte[:-1], by_byte[1:]
    open_ = ~known[1:n]
    border, low, high = reached[1:][open_], last[open_], current[open_]
    for _ in range(length - 1):
        if not len(border):
            break
        passed = np.cumsum(known[:n], dtype=np.int32)
        found = passed[high] > passed[low]
        if not found.any():
            break
        known[border[found]] = True
        border, low, high = border[~found], low[~found], high[~found]
    same = ~known
    repeated = order[same[:n] | same[1:]]
    segment = np.searchsorted(bounds, repeated, side="right") - 1
    return segment, repeated - bounds[segment]
