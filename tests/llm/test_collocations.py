"""Collocations against plain counting, and quotient filters against a round trip."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import collocations, quotient_filter

DOCS = "doc_id long, lang string, text string, word string, score long"


def _plain(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i : i + n])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in found.items():
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            longer = [b for p, b in found.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if not any(100 * b >= 50 * a for b in longer):
                ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _made_up_rows():
    draw = random.Random(2)
    words = ["the", "The", "of", "New", "york", "é", "日本", "a", "b", "c\xa0d", "x"]
    rows = []
    for i in range(150):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(60))
        rows.append((["en", "de", None, "und"][i % 4 if i < 40 else 0], text + "new york times"))
    return rows + [("en", None), ("fr", ""), ("fr", " .. "), ("en", "single")] + rows[:3]


@pytest.mark.parametrize("top", [7, 2000])
def test_equals_plain_counting(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "PART_BYTES", 3000)
    monkeypatch.setattr(collocations, "SHARD_COUNTERS", 500)
    monkeypatch.setattr(collocations, "NUMBERED_WORDS", 4)
    rows = _made_up_rows()
    docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], DOCS).repartition(3)
    found = collocations.collocations(docs, least=6, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == _plain(rows, 6, top)


def test_word_parts_are_compact_and_few_to_a_file(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(collocations, "PART_BYTES", 20_000)
    monkeypatch.setattr(collocations, "new_work_dir", lambda spark, name: str(tmp_path / name))
    draw = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in draw.zipf(1.5, 150_000)) for _ in range(10)]
    docs = spark.createDataFrame([(i, "en", t, "x", 1) for i, t in enumerate(texts)], DOCS).coalesce(1)
    collocations.collocations(docs)
    parts = spark.read.parquet(str(tmp_path / "word-parts"))
    assert parts.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= collocations.FILE_PARTS
    held = parts.agg(F.count("*"), F.sum(F.octet_length("codes"))).first()
    assert held[0] > collocations.FILE_PARTS and held[1] < 2 * 150_000 * len(texts)


def test_no_texts_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 9_876_543_210_123, 98_765_432_101_234, 12_345_678_901_234
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    score = row.select(collocations._score(row.a, row.l, row.r).alias("score")).first().score
    assert score == 10**6 * a * a // (left * right)


@pytest.mark.parametrize("bits", [8, 17, 31])
def test_filters_keep_every_sequence_and_count(bits):
    draw = np.random.default_rng(1)
    words = [draw.integers(0, 1 << bits, 5000, dtype=np.uint64) for _ in range(3)]
    words = [np.concatenate([w, w[:900], np.repeat(w[:1], 700)]) for w in words]
    counters = quotient_filter.Counters.merged(
        *quotient_filter.scramble(words, bits), np.ones(len(words[0]), dtype=np.int64), bits
    )
    found = Counter()
    for shard in counters.shards(bits, 5 if bits < 31 else 20):
        held = quotient_filter.read_shard(*shard, bits, 5 if bits < 31 else 20)
        back = quotient_filter.restore(held.quotient, held.remainder, bits)
        found.update(dict(zip(zip(*(w.tolist() for w in back)), held.count.tolist())))
    assert found == Counter(zip(*(w.tolist() for w in words)))
