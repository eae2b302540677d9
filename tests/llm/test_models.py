"""Classifiers on labelled test documents and on odd rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tradelens.llm import boosted_trees, line_field
from tradelens.llm.line_rules import judge_lines
from tradelens.llm.quality import score_quality
from tradelens.llm.toxicity import drop_toxic, score_toxicity, train
from tradelens.llm.url_filter import judge_urls, url_margins

ODD_ROWS = [(None, None, None), (1, "", "en"), (2, " \n\t ", "xx"), (3, "one", None), (3, "one", None), (4, "a b\n" * 9000, "en")]


def test_decoding_finds_the_best_path():
    random_values = np.random.default_rng(1)
    field = line_field.LineField(random_values.normal(size=3), random_values.normal(size=(2, 2)))
    sizes = [4, 0, 1, 7, 3]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    features = random_values.normal(size=(bounds[-1], 3))
    states = field.decode(features, bounds)
    for low, high in zip(bounds, bounds[1:]):
        own = features[low:high] @ field.weights

        def value(path):
            return sum(s * o for s, o in zip(path, own)) + sum(field.pairs[a, b] for a, b in zip(path, path[1:]))

        best = max(itertools.product((0, 1), repeat=int(high - low)), key=value)
        assert tuple(states[low:high]) == best


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(3).random((4000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    found = boosted_trees.fit(rows[:3000], labels[:3000]).probability(rows[3000:])
    assert ((found > 0.5) == labels[3000:]).mean() > 0.97
    assert np.allclose(boosted_trees.fit(rows[:9], np.ones(9)).probability(rows), 0.95)


def test_toxic_words_are_learned():
    # Made-up insults stand in for toxic words.
    draw = random.Random(7)
    words, bad = [f"w{i}" for i in range(800)], ["zork", "blarg", "fnord"]
    texts, labels = [], []
    for k in range(900):
        text = draw.choices(words, k=draw.randint(5, 120))
        if k % 3 == 0:
            for word in draw.sample(bad, 2):
                text.insert(draw.randrange(len(text)), word)
        texts.append(" ".join(text))
        labels.append(int(k % 3 == 0))
    network = train(texts, np.array(labels), ["en"] * len(texts))
    from tradelens.llm.toxicity import _words
    import pyarrow as pa

    slots, bounds = _words(pa.array(["w1 w2 w3 " * 50 + "Zork!", "w4 w5 w6 " * 50, ""]))
    scores = network.scores(network.slots[slots], bounds)
    assert scores[0] > 0.5 > max(scores[1:])

    # A text scores the same alone and before any other.
    texts = ["w1 w2 w3", "zork blarg fnord", "", "w4", "fnord zork", "w5 w6"]
    alone = [network.scores(network.slots[s], b)[0] for s, b in (_words(pa.array([text])) for text in texts)]
    slots, bounds = _words(pa.array(texts))
    assert np.allclose(network.scores(network.slots[slots], bounds), alone, rtol=1e-5, atol=0)


def test_models_hold_up_on_unseen_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    rows = score_quality(docs, labels).join(labels.drop("toxic").withColumnRenamed("quality", "good"), "doc_id").collect()
    assert np.mean([(r.quality >= 0.3) == bool(r.good) for r in rows]) > 0.95
    judged = judge_lines(docs, labels).join(labels, "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept == bool(r.quality) for r in judged]) > 0.95


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_rows_and_clashing_columns(spark, labelled):
    columns = "doc_id long, text string, lang string, score int, toxicity int, quality int"
    docs = spark.createDataFrame([(*r, 1, 1, 1) for r in ODD_ROWS], columns)
    marks = [(1, 1, 0), (3, 0, 1), (4, 0, 1), (None, 1, 1), (2, None, None), (3, 0, 1)] if labelled else []
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    for scored, column in ((score_toxicity(docs, labels), "toxicity"), (score_quality(docs, labels), "quality")):
        assert all(0 <= r[column] <= 1 for r in scored.collect()) and scored.count() == len(ODD_ROWS)
    assert drop_toxic(docs, labels).columns == docs.columns
    judged = judge_lines(docs, labels).collect()
    assert len(judged) == len(ODD_ROWS)
    assert {r.n_words for r in judged} == {0, 1, 18000}
    assert judge_lines(docs.limit(0), labels).count() == 0


def test_line_counts_equal_plain_counting(spark):
    texts = ["a b c d e f a b c d e\n\n x\n x\nx#|", "é ü z  w\n" * 3, "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for row in judge_lines(docs, labels).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = text.split("\n")
        again = sum(bool(line.strip(" ")) and line in lines[:i] for i, line in enumerate(lines))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_urls(spark):
    urls = {
        "https://a.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://x.net/de?q=://y": ("x.net", "/de", "net/", "block"),
        "http://example.org/fr/#a": ("example.org", "/fr/", "org/fr/", "allow"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    made_up = [f"http://{w}.site{i % 7}.com/page/{i}" for i in range(400) for w in ("news", "casino-win")]
    pages = spark.createDataFrame([(u, "x") for u in [*urls, *made_up]], "url string, host string")
    found = {r.url: r for r in judge_urls(pages).collect()}
    for url, expected in urls.items():
        assert tuple(found[url][c] for c in ("host", "path", "rule", "verdict")) == expected
    right = [found[u].verdict == ("block" if "casino" in u else "allow") for u in made_up]
    assert np.mean(right) > 0.98
    assert judge_urls(pages.limit(0)).count() == 0


def test_url_margins_equal_plain_counting(spark, monkeypatch):
    """Made-up URLs with far more than 65,536 different contexts, scored in several parts."""
    monkeypatch.setattr("tradelens.llm.url_filter.PART_BYTES", 30_000)
    draw = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz0123456789-/é"
    rows = [("http://" + "".join(draw.choices(letters, k=40)), int(k % 3 == 0), int(k % 3 == 1)) for k in range(3000)]
    rows += [rows[0], ("", 1, 0)]
    uses, seen = (Counter(), Counter()), (Counter(), Counter())

    def steps(url):
        text = b"\n" * 5 + url.encode()
        return [[(text[i - order : i], text[i]) for order in range(6)] for i in range(5, len(text))]

    for url, *trains in rows:
        for model in (0, 1):
            if trains[model]:
                for step in steps(url):
                    uses[model].update(step)
                    seen[model].update(context for context, _ in step)

    def log_share(model, step):
        share = 1 / 256
        for gram in step:
            share = (uses[model][gram] + 2 * share) / (seen[model][gram[0]] + 2)
        return np.log(share)

    found = {r.url: r.margin for r in url_margins(spark.createDataFrame(rows, "url string, accepted int, rejected int")).collect()}
    assert found.keys() == {url for url, *_ in rows}
    for url, margin in found.items():
        assert np.isclose(margin, sum(log_share(1, s) - log_share(0, s) for s in steps(url)) / max(len(steps(url)), 1))
