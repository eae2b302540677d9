"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and tab to carriage return. Texts are
taken whole; a null text has no words. Work is cut into blocks of documents so
that memory follows the block, not the batch that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time (a longer text makes a block of its own).
BLOCK_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes between plain words, free of case and punctuation: all ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + 1)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(factors)
    return known[:n]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums of codes[i] * base ** i, from which the hash of any span follows."""
    sums = np.empty(len(codes) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for every span; equal spans get equal values."""
    return (sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts]


class Block:
    """Consecutive texts: their bytes and the bounds of each text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first
        self.size = len(bounds) - 1

    def words(self, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start byte, end byte and text number of every word; ``between`` marks the bytes between words."""
        inside = np.zeros(len(self.data) + 1, dtype=bool)
        np.logical_not(between[self.data], out=inside[1:])
        before = inside[:-1].copy()
        filled = self.bounds[:-1] < self.bounds[1:]
        before[self.bounds[:-1][filled]] = False
        starts = np.flatnonzero(inside[1:] & ~before)
        after = np.append(inside[2:], False)
        after[self.bounds[1:][filled] - 1] = False
        ends = np.flatnonzero(inside[1:] & ~after) + 1
        return starts, ends, np.searchsorted(self.bounds, starts, side="right") - 1

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
        """A 64-bit value per word; with fold_case, A-Z count as a-z."""
        codes = _BYTE_CODES[_LOWER] if fold_case else _BYTE_CODES
        return mix(span_hashes(prefix_sums(codes[self.data]), starts, ends))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an Arrow string array into blocks of whole texts; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        low, high = offsets[first], offsets[last]
        yield Block(data[low:high], offsets[first : last + 1] - low, first)
        first = last
