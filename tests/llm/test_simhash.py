"""SimHash groups against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64

from tradelens.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def _plain_fingerprint(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, ids):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for g, k in zip(group, ids):
        if k is not None:
            smallest[g] = min(k, smallest.get(g, k))
    return [smallest.get(g) for g in group]


def _rows():
    draw = random.Random(8)
    rows = [(3, None), (1, ""), (2, " \n\t"), (4, "Ä b"), (5, "ä B"), (6, "one\x0btwo three"), (None, "one two three"), (7, "\xa0x y z")]
    for family in range(8):
        words = [f"W{draw.randrange(900)}é" for _ in range(draw.choice([4, 60, 900]))]
        for _ in range(8):
            copy = list(words)
            copy[draw.randrange(len(copy))] = "new"
            rows.append((100 + len(rows), draw.choice([" ", "\n", " \t "]).join(copy)))
    return rows + rows[8:11]


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 1])
def test_groups_equal_all_pairs_comparison(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 700)
    rows = _rows()
    values = [_plain_fingerprint(text) for _, text in rows]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_groups(docs, crowded).collect()]
    expected = zip([k for k, _ in rows], values, _groups(values, [k for k, _ in rows]))
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 3])
def test_no_link_is_lost_between_close_fingerprints(spark, crowded):
    draw = random.Random(3)
    values = {0, 2**64 - 1}
    for _ in range(30):
        value = draw.getrandbits(64)
        for _ in range(12):
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.add(value)
    values = sorted(values)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), crowded)
    links = [(r.a % 2**64, r.b % 2**64) for r in links.collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    group = {v: v for v in values}
    for a, b in links:
        old, new = group[a], group[b]
        group = {v: new if g == old else g for v, g in group.items()}
    expected = _groups(values, values)
    assert len(set(group.values())) == len(set(expected))


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
