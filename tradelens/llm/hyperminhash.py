"""HyperMinHash signatures of word-shingle sets.

A set is its distinct five-word shingles (all words as one shingle when there
are fewer). Each shingle's hash picks one of REGISTERS buckets; a bucket keeps
its smallest remaining hash in floating form, as a count of leading zeros plus
MANTISSA_BITS following bits, sixteen bits in all. A bucket that got no shingle
borrows the register of another one, found by a fixed pseudo-random sequence,
so that two sets agree in a register with a chance equal to their similarity
whatever their sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tradelens.llm.text_arrays import Block, blocks, mix

SHINGLE_WORDS = 5
REGISTERS = 128
MANTISSA_BITS = 10
_BUCKET_BITS = REGISTERS.bit_length() - 1
_STEPS = np.array([3, 5, 7, 11, 13], dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text of a block, and the text each belongs to,
    sorted by text, then hash."""
    starts, ends, doc = block.words()
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    words = block.word_hashes(starts, ends, fold_case=True)
    per_doc = np.bincount(doc, minlength=block.size)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, dtype=np.uint64)])
    owner = np.concatenate([doc, np.full(SHINGLE_WORDS - 1, -1)])
    total = np.zeros(len(words), dtype=np.uint64)
    for j in range(SHINGLE_WORDS):
        inside = owner[j : j + len(words)] == doc
        total += np.where(inside, padded[j : j + len(words)] * _STEPS[j], np.uint64(0))
    first = np.zeros(len(words), dtype=bool)
    first[np.flatnonzero(np.diff(doc, prepend=-1))] = True
    whole = owner[SHINGLE_WORDS - 1 : SHINGLE_WORDS - 1 + len(words)] == doc
    taken = whole | (first & (per_doc[doc] < SHINGLE_WORDS))
    hashes, doc = mix(total[taken]), doc[taken]
    bounds = np.searchsorted(doc, np.arange(block.size + 1)).tolist()
    for low, high in zip(bounds, bounds[1:]):
        hashes[low:high].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[fresh], doc[fresh]


def registers(hashes: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Signature matrix (texts x REGISTERS, 16-bit); texts without shingles get zeros."""
    bucket = (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    rest = (hashes << np.uint64(_BUCKET_BITS)) | np.uint64(1)
    slot = doc * REGISTERS + bucket
    least = np.full(n_docs * REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    if len(slot):
        # Hashes are sorted within a text, so the first of each slot is its smallest.
        at = np.flatnonzero(np.diff(slot, prepend=-1))
        least[slot[at]] = rest[at]
    filled = (least != np.iinfo(np.uint64).max).reshape(n_docs, REGISTERS)
    exponent = np.frexp(least.astype(np.float64))[1]
    exponent = np.minimum(exponent, 64)
    zeros = (64 - exponent).astype(np.uint64)
    bits = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    found = ((np.minimum(zeros, np.uint64(62)) + np.uint64(1)) << np.uint64(MANTISSA_BITS)) | bits
    found = found.astype(np.uint16).reshape(n_docs, REGISTERS)
    found[~filled] = 0
    _borrow(found, filled)
    return found


def _borrow(found: np.ndarray, filled: np.ndarray) -> None:
    own = found.copy()
    row, column = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    attempt = 1
    while len(row):
        source = (mix(column.astype(np.uint64) + np.uint64(attempt * REGISTERS)) % np.uint64(REGISTERS)).astype(np.int64)
        ready = filled[row, source]
        found[row[ready], column[ready]] = own[row[ready], source[ready]]
        row, column = row[~ready], column[~ready]
        attempt += 1


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of signature rows, corrected for registers that
    agree by chance: the chance that both hold the same number of leading zeros,
    given the sizes, times the chance that the mantissas agree."""
    share = (a == b).mean(axis=1)
    chance = np.zeros(len(share))
    for zeros in range(63):
        low, high = 0.5 ** (zeros + 1), 0.5**zeros
        both = 1.0
        for size in (size_a, size_b):
            load = np.maximum(size / REGISTERS, 1.0)
            both = both * (np.exp(-load * low) - np.exp(-load * high))
        chance += both
    chance *= 0.5**MANTISSA_BITS
    return np.clip((share - chance) / (1 - chance), 0, 1)


def sign(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: size of its set, a 128-bit digest of the set (two columns),
    and its signature."""
    sizes, digests, signatures = [], [], []
    for block in blocks(texts):
        hashes, doc = shingle_sets(block)
        size = np.bincount(doc, minlength=block.size)
        bounds = np.concatenate([[0], np.cumsum(size)])
        digest = np.empty((block.size, 2), dtype=np.uint64)
        for k, codes in enumerate((hashes * np.uint64(0xA24BAED4963EE407), mix(hashes ^ np.uint64(0x9FB21C651E98DF25)))):
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes, dtype=np.uint64)])
            digest[:, k] = mix(sums[bounds[1:]] - sums[bounds[:-1]])
        sizes.append(size)
        digests.append(digest)
        signatures.append(registers(hashes, doc, block.size))
    if not sizes:
        return np.zeros(0, np.int64), np.zeros((0, 2), np.uint64), np.zeros((0, REGISTERS), np.uint16)
    return np.concatenate(sizes), np.concatenate(digests), np.concatenate(signatures)
