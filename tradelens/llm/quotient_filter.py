"""Counting quotient filters: exact, compact counters of short word sequences.

A sequence of up to three word numbers of ``bits`` bits each is scrambled by a permutation
that can be undone. Its first part is the quotient, the other two the remainder. Counters are
kept in the order of both, so the quotient need not be written: every quotient only has the
number of counters that share it. The remainder is kept whole, so nothing is lost, and equal
sequences of different filters meet when the sorted filters are merged.

The leading bits of the quotient split a filter into shards of equal ranges. The permutation
spreads sequences evenly over them, however often some of them or their words occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tradelens.llm.text_arrays import mix

ROUNDS = 4
_ESCAPE = 255


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _turn(parts: list[np.ndarray], step: int, bits: int) -> None:
    """Change one part by a mixture of the other two; a second time undoes it."""
    one, two, three = step % 3, (step + 1) % 3, (step + 2) % 3
    salt = np.uint64(step + 1)
    parts[one] = parts[one] ^ (mix(mix(parts[two] + salt) + parts[three]) & _mask(bits))


def scramble(words: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotient (``bits`` bits) and remainder (twice as many) of sequences of three word numbers."""
    parts = list(words)
    for step in range(3 * ROUNDS):
        _turn(parts, step, bits)
    return parts[0], parts[1] << np.uint64(bits) | parts[2]


def restore(quotient: np.ndarray, remainder: np.ndarray, bits: int) -> list[np.ndarray]:
    """The word numbers that ``scramble`` was given."""
    parts = [quotient, remainder >> np.uint64(bits), remainder & _mask(bits)]
    for step in reversed(range(3 * ROUNDS)):
        _turn(parts, step, bits)
    return parts


def _small(values: np.ndarray) -> bytes:
    """Counts as one byte each; those that don't fit follow as eight bytes."""
    large = values >= _ESCAPE
    return np.where(large, _ESCAPE, values).astype(np.uint8).tobytes() + values[large].astype("<u8").tobytes()


def _read_small(data: bytes, n: int) -> np.ndarray:
    values = np.frombuffer(data, np.uint8, n).astype(np.int64)
    values[values == _ESCAPE] = np.frombuffer(data, "<u8", offset=n)
    return values


@dataclass
class Counters:
    """Sorted counters: quotient, remainder and count of every distinct sequence."""

    quotient: np.ndarray
    remainder: np.ndarray
    count: np.ndarray

    @classmethod
    def merged(cls, quotient: np.ndarray, remainder: np.ndarray, count: np.ndarray, bits: int) -> Counters:
        """Add up the counts of equal sequences."""
        if not len(quotient):
            return cls(quotient, remainder, count)
        if 3 * bits <= 64:
            order = np.argsort(quotient << np.uint64(2 * bits) | remainder)
        else:
            order = np.lexsort((remainder, quotient))
        quotient, remainder = quotient[order], remainder[order]
        new = np.append(True, (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1]))
        first = np.flatnonzero(new)
        return cls(quotient[first], remainder[first], np.add.reduceat(count[order], first))

    def shards(self, bits: int, shard_bits: int) -> list[tuple[int, bytes, bytes, bytes]]:
        """One filter per shard that holds counters: shard, counters per quotient, remainders, counts."""
        slots = 1 << (bits - shard_bits)
        bounds = np.searchsorted(self.quotient, np.arange((1 << shard_bits) + 1, dtype=np.uint64) * np.uint64(slots))
        width, found = -(-2 * bits // 8), []
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            own = slice(bounds[shard], bounds[shard + 1])
            runs = np.bincount((self.quotient[own] - np.uint64(shard * slots)).astype(np.int64), minlength=slots)
            remainders = self.remainder[own].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
            found.append((shard, _small(runs), remainders.tobytes(), _small(self.count[own])))
        return found


def read_shard(shard: int, runs: bytes, remainders: bytes, counts: bytes, bits: int, shard_bits: int) -> Counters:
    """The counters that one filter holds."""
    slots = 1 << (bits - shard_bits)
    size = _read_small(runs, slots)
    quotient = np.repeat(np.arange(slots, dtype=np.uint64) + np.uint64(shard * slots), size)
    width = -(-2 * bits // 8)
    padded = np.zeros((len(quotient), 8), dtype=np.uint8)
    padded[:, :width] = np.frombuffer(remainders, np.uint8).reshape(-1, width)
    return Counters(quotient, padded.view("<u8")[:, 0].astype(np.uint64), _read_small(counts, len(quotient)))
