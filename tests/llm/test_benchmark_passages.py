"""Benchmark passages in made-up documents, copied and edited."""

from __future__ import annotations

import gc
import random
import weakref

import pyarrow as pa

from tradelens.llm import decontaminate
from tradelens.llm.decontaminate import ItemIndex, benchmark_matches, drop_contaminated, least_edits
from tradelens.llm.text_arrays import blocks


def test_edits_equal_the_usual_table():
    draw = random.Random(3)
    for _ in range(300):
        item, text = draw.choices(range(4), k=draw.randint(1, 9)), draw.choices(range(4), k=draw.randint(0, 14))
        above = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            row = [i]
            for j, other in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
            above = row
        assert least_edits(item, text)[0] == min(above)


def test_finds_long_items_wherever_their_edits_are():
    """Made-up items of 41 to 400 words, with all allowed edits next to each other."""
    draw = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    items = [draw.choices(words, k=k) for k in [41, 59, 79, 119] * 5 + [draw.randint(200, 400) for _ in range(20)]]
    index = ItemIndex(list(range(len(items))), [" ".join(item) for item in items])
    for place in (0, 0.5, 1):
        texts = []
        for item in items:
            edits = len(item) // 10
            low = int(place * (len(item) - edits))
            for new in (draw.choices(["new", "other"], k=edits), []):
                edited = item[:low] + new + item[low + edits :]
                texts.append(" ".join(draw.choices(words, k=70) + edited + draw.choices(words, k=70)))
        found = [[i["item_id"] for i in own] for block in blocks(pa.array(texts)) for own in index.find(block)]
        assert sum(own == [k // 2] for k, own in enumerate(found)) >= 0.98 * len(texts)


def test_finds_edited_items_and_nothing_else(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = [draw.choices(words, k=draw.randint(12, 60)) for _ in range(40)]
    docs, expected = [(None, None), (900, ""), (901, "w1 w2")], {}
    for k, item in enumerate(items * 5):
        edited = list(item)
        for _ in range(len(item) // 10):
            at = draw.randrange(len(edited))
            edited[at : at + draw.randrange(2)] = draw.choices(["new"], k=draw.randrange(2))
        docs.append((k, " ".join(draw.choices(words, k=50) + edited + draw.choices(words, k=50)).upper() + "!"))
        expected[k] = k % 40
    for k in range(300, 400):
        docs.append((k, " ".join(draw.choices(words, k=300))))
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(
        [(k, " ".join(item)) for k, item in enumerate(items)] + [(77, None), (78, "w1 w2"), (None, "")], "item_id long, text string"
    )
    found = {r.doc_id: [i.item_id for i in r.benchmark_items] for r in benchmark_matches(table, benchmark).collect()}
    hits = [found[k] == [item] for k, item in expected.items()]
    assert sum(hits) >= 0.98 * len(hits)
    assert found[901] == [78]
    assert not any(found[k] for k in [None, 900, *range(300, 400)])
    assert drop_contaminated(table, benchmark).columns == table.columns
    assert benchmark_matches(table, benchmark.limit(0)).where("size(benchmark_items) > 0").count() == 0
    assert benchmark_matches(table.limit(0), benchmark).count() == 0


def test_finds_short_items_by_their_exact_words():
    index = ItemIndex([1, 2, 3, 4, 5], ["Alpha", "beta gamma", "one, two three four", "gamma beta", None])
    texts = ["x alpha", "beta", "gamma; alphabet", "beta-Gamma! beta", "one two three", "two one two three four", ""]
    found = [[(i["item_id"], i["first_word"]) for i in own] for own in index.find(next(blocks(pa.array(texts))))]
    assert found == [[(1, 1)], [], [], [(2, 0), (4, 1)], [], [(3, 1)], []]


def test_several_passes_find_the_same_with_one_index_at_a_time(spark, monkeypatch):
    draw = random.Random(2)
    items = [" ".join(draw.choices([f"w{i}" for i in range(500)], k=15)) for _ in range(20)]
    texts = [None, "", "w1", *(f"{a} x {b}" for a, b in zip(items, items[7:]))]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts + texts[-2:])], "doc_id long, text string, benchmark_items int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def found():
        matches = benchmark_matches(docs, benchmark)
        assert matches.columns == docs.columns
        return {r.doc_id: sorted(tuple(i) for i in r.benchmark_items) for r in matches.collect()}

    expected, built = found(), []

    def build(*args):
        gc.collect()
        assert not any(known() for known in built)
        index = ItemIndex(*args)
        built.append(weakref.ref(index))
        return index

    monkeypatch.setattr(decontaminate, "ItemIndex", build)
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", 6)
    assert found() == expected and len(expected) == len(texts) + 2 and len(built) == 4
