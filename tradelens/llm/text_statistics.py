"""Counts over documents and their lines that quality models build on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tradelens.llm.text_arrays import Block, mix, prefix_sums, span_hashes

WINDOW = 5
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LETTER = _UPPER | np.roll(_UPPER, 32)
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_CODES = mix(np.arange(9000, 9256, dtype=np.uint64))
_STEPS = np.array([3, 5, 7, 11, 13], dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Counts:
    """Per-line arrays, the text that each line belongs to, and per-text arrays."""

    line_text: np.ndarray
    lines: dict[str, np.ndarray]
    texts: dict[str, np.ndarray]


def _repeated_words(words: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Words inside a five-word window that their text holds twice or more."""
    n = len(words)
    covered = np.zeros(n + 1, dtype=np.int32)
    if n < WINDOW:
        return covered[:n] > 0
    windows = np.zeros(n - WINDOW + 1, dtype=np.uint64)
    for j, step in enumerate(_STEPS):
        windows += words[j : j + len(windows)] * step
    whole = text[: len(windows)] == text[WINDOW - 1 :]
    # Equal windows of one text share a value; the text number keeps texts apart.
    value = mix(windows + mix(text[: len(windows)].astype(np.uint64)))
    value[~whole] = np.flatnonzero(~whole).astype(np.uint64)
    bounds = np.searchsorted(text[: len(windows)], np.arange(n_texts + 1)).tolist()
    twice = np.zeros(len(windows), dtype=bool)
    for low, high in zip(bounds, bounds[1:]):
        ordered = np.sort(value[low:high])
        same = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(same):
            twice[low:high] = np.isin(value[low:high], same)
    at = np.flatnonzero(twice & whole)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    return np.cumsum(covered[:n]) > 0


def count(block: Block) -> Counts:
    """Exact counts for every line and text of a block."""
    data, bounds = block.data, block.bounds
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), bounds[owner + 1])
    inner = np.where((ends > starts) & (data[np.maximum(ends - 1, 0)] == 10), ends - 1, ends) if len(data) else ends

    def inside(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[inner] - sums[starts]

    word_start, word_end, word_text = block.words()
    sums = prefix_sums(_CODES[data])
    words = mix(span_hashes(sums, word_start, word_end))
    repeated = _repeated_words(words, word_text, block.size)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (word_text[1:] == word_text[:-1])
    word_line = np.searchsorted(starts, word_start, side="right") - 1

    def per_line(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(word_line, weights=weights, minlength=len(starts)).astype(np.int64)

    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    n_words = per_line()

    line_hash = mix(span_hashes(sums, starts, inner) + mix(owner.astype(np.uint64)))
    filled = np.flatnonzero(n_words > 0)
    seen = np.zeros(len(starts), dtype=np.int64)
    first = np.unique(line_hash[filled], return_index=True)[1]
    seen[filled] = 1
    seen[filled[first]] = 0
    last = data[np.maximum(inner - 1, 0)] if len(data) else np.zeros(0, dtype=np.uint8)
    lines = {
        "words": n_words,
        "chars": points[inner] - points[starts],
        "word_chars": per_line(points[word_end] - points[word_start]),
        "letters": inside(_LETTER[data]),
        "upper": inside(_UPPER[data]),
        "symbols": inside(_SYMBOLS[data]),
        "digits": inside(_DIGIT[data]),
        "shouts": inside(data == ord("!")),
        "again": per_line(again),
        "repeated": per_line(repeated),
        "seen": seen,
        "closed": np.isin(last, np.frombuffer(b".!?:", dtype=np.uint8)).astype(np.int64),
    }
    texts = {k: np.bincount(owner, weights=v, minlength=block.size).astype(np.int64) for k, v in lines.items()}
    texts["lines"] = np.bincount(owner, weights=n_words > 0, minlength=block.size).astype(np.int64)
    return Counts(owner, lines, texts)


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Length-free features from the counts of lines or texts, one row each."""
    words, chars = np.maximum(counts["words"], 1), np.maximum(counts["chars"], 1)
    return np.stack(
        [
            counts["upper"] / np.maximum(counts["letters"], 1),
            np.minimum(8 * counts["symbols"] / chars, 1),
            np.minimum(counts["shouts"] / words, 1),
            counts["again"] / words,
            counts["repeated"] / words,
            np.minimum(4 * counts["digits"] / chars, 1),
            np.minimum(counts["word_chars"] / words / 10, 2),
            np.log1p(counts["words"]) / 5,
        ],
        axis=1,
    )
