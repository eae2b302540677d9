"""Near-duplicate groups against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tradelens.llm import hyperminhash
from tradelens.llm.components import components
from tradelens.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, component string"


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _made_up_rows():
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "One  TWO"), (5, "one two three"), (None, "one two")]
    for family in range(12):
        base = draw.choices(vocabulary, k=draw.choice([8, 40, 120, 600]))
        for _ in range(9):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    return rows + rows[10:13]


def test_groups_equal_all_pairs_comparison(spark):
    rows = _made_up_rows()
    sets = [_shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = []
    for k, (doc_id, _) in enumerate(rows):
        ids = [rows[i][0] for i in range(len(rows)) if group[i] == group[k] and rows[i][0] is not None]
        expected.append((doc_id, len(sets[k]), min(ids) if sets[k] else doc_id))
    found = near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)

    kept = drop_near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    assert kept.columns == ["doc_id", "text", "component"]
    texts = [r.text for r in kept.collect()]
    groups = {group[i] for i in range(len(rows)) if sets[i]}
    assert len([t for t in texts if _shingles(t)]) == len(groups)
    assert len([t for t in texts if not _shingles(t)]) == 3


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shared", [0.3, 0.75, 0.95])
def test_estimate_is_near_the_similarity(shared):
    import numpy as np

    random_hashes = np.random.default_rng(2).integers(0, 2**63, 6000, dtype=np.uint64) * np.uint64(2)
    common = int(4000 * shared)
    only = (4000 - common) // 2
    a, b = random_hashes[: common + only], np.concatenate([random_hashes[:common], random_hashes[5000 : 5000 + only]])
    signed = [hyperminhash.registers(np.sort(x), np.zeros(len(x), dtype=np.int64), 1) for x in (a, b)]
    sizes = [np.array([len(a)]), np.array([len(b)])]
    assert abs(hyperminhash.similarity(*signed, *sizes)[0] - shared) < 0.17


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (3, 2), (201, 200)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {found[i] for i in range(41)} == {0}
    assert {found[i] for i in range(100, 130)} == {100}
    assert found[201] == 200
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
