"""Ranked search against scores worked out one by one, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tradelens.llm import ranked_search

DOCS = "doc_id long, text string, score string, segment int"


def _terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _plain_search(docs, items, top=20):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_words = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    rows = []
    for item_id, text in dict.fromkeys(items):
        scores = []
        for doc_id, c in counted:
            score = 0
            for term in _terms(text):
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    measure = 75 + 25 * c.total() * n_docs // n_words
                    score += weight * (10**9 * c[term] // (1000 * c[term] + 12 * measure))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        for rank, (score, known, doc_id) in enumerate(sorted(scores)[:top], 1):
            rows.append((item_id, rank, doc_id if known else None, -score))
    return sorted(rows, key=str)


@pytest.mark.parametrize("share", [2, 16])
def test_equals_scores_one_by_one(spark, monkeypatch, share):
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", 1500)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 5)
    monkeypatch.setattr(ranked_search, "PRIMING_SEGMENTS", share)
    draw = random.Random(5)
    words = [f"Wort{i}ß" for i in range(300)]
    usual = [1 / (i + 1) for i in range(300)]
    docs = [(i * 7 % 401, " ".join(draw.choices(words, usual, k=draw.choice([1, 9, 40, 200])))) for i in range(160)]
    docs += [(900, None), (901, ""), (902, "--- !"), (None, "wort1ß,WORT2ß"), (903, "wort1ß wort2ß")] + docs[:4]
    items = [(i, "; ".join(draw.choices(words, usual, k=12))) for i in range(9)]
    items += [(50, "wort1ß wort1ß WORT2ß"), (51, None), (52, "unheard"), (None, "wort3ß"), items[0]]
    found = ranked_search.best_documents(
        spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == _plain_search(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert ranked_search.best_documents(docs, items).count() == 0
    assert ranked_search.best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
