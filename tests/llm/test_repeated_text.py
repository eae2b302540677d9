"""Repeated passages against a search for every string, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tradelens.llm import repeated_text
from tradelens.llm.suffix_intervals import repeated_starts


def test_repeated_strings_equal_counting():
    draw = random.Random(1)
    for _ in range(200):
        length = draw.randint(1, 12)
        letters = b"ab\x00c"[: draw.randint(1, 4)]
        parts = [bytes(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(draw.randint(1, 8))]
        uses = Counter(p[i : i + length] for p in parts for i in range(len(p) - length + 1))
        expected = {
            (k, i) for k, p in enumerate(parts) for i in range(len(p) - length + 1) if uses[p[i : i + length]] > 1
        }
        row, start = repeated_starts(parts, length)
        assert set(zip(row.tolist(), start.tolist())) == expected


def _made_up_texts():
    draw = random.Random(8)
    letters = "abcdefgh éß\n"
    passage = "".join(draw.choices(letters, k=320))
    texts = [None, "", "short", "x" * 500, "ab" * 300, passage[:199], passage[:200]]
    for _ in range(25):
        own = ["".join(draw.choices(letters, k=draw.randint(0, 400))) for _ in range(2)]
        low = draw.randint(0, 100)
        texts.append(own[0] + passage[low : low + draw.randint(100, 320)] + own[1])
    return texts + texts[-2:]


@pytest.mark.parametrize(
    "crowded, search_bytes", [(repeated_text.CROWDED, repeated_text.SEARCH_BYTES), (2, repeated_text.SEARCH_BYTES), (2, 1)]
)
def test_removed_bytes_equal_counting(spark, monkeypatch, crowded, search_bytes):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    monkeypatch.setattr(repeated_text, "SEARCH_BYTES", search_bytes)
    texts = _made_up_texts()
    raw = [(t or "").encode() for t in texts]
    uses = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {row.doc_id or 0: row for row in repeated_text.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(raw):
        gone = set()
        for i in range(len(text) - 199):
            if uses[text[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert bytes(found[k].kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert {i for span in found[k].removed for i in range(span.start, span.end)} == gone


def test_no_search_holds_all_surroundings_of_a_common_passage(spark, monkeypatch):
    """Sixty made-up texts share a passage between different words; a search gets few of their runs."""
    monkeypatch.setattr(repeated_text, "CROWDED", 10)
    search = repeated_text._search

    def bounded_search(group):
        assert group.groupby("anchor").size().max() <= 10
        return search(group)

    monkeypatch.setattr(repeated_text, "_search", bounded_search)
    draw = random.Random(4)
    letters = "abcdefgh "
    passage = "".join(draw.choices(letters, k=260))
    own = [["".join(draw.choices(letters, k=150)) for _ in range(2)] for _ in range(60)]
    texts = [before + passage + after for before, after in own]
    uses = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for row in repeated_text.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = texts[row.doc_id]
        gone = {j for i in range(len(text) - 199) if uses[text[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert len(gone) >= 260
        assert bytes(row.kept).decode() == "".join(c for i, c in enumerate(text) if i not in gone)


def test_empty_table(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
