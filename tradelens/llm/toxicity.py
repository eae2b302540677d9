"""Toxicity scores from a small convolutional network over whole texts.

Plain words are hashed to embeddings; filters one, two and three words wide slide over
the text, each keeps its strongest response, and a logistic layer weighs them. Words
seen in fewer than three training texts share one embedding. Training (NumPy, on the
driver, over at most TRAINING_PER_CLASS labelled texts of each class, which arrive as
hashed words) starts the first
embedding dimension from how much more often a word stands in toxic texts, then descends
the log loss; only the strongest responses carry a gradient. Thresholds are calibrated
by language on texts set aside from training.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tradelens.llm.labelled import held_out, training_rows
from tradelens.llm.text_arrays import PUNCTUATION, blocks

TRAINING_PER_CLASS = 2500
_WIDTHS, _FILTERS, _DIMS, _SLOT_BITS = (1, 2, 3), 8, 8, 22
_WORDS_AT_ONCE = 150_000
_EPOCHS, _BATCH, _RATE = 6, 64, 0.05


@dataclass
class Network:
    """slots maps word hashes to rows of the embeddings; row 0 is any rare word."""

    slots: np.ndarray
    words: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def responses(self, rows: np.ndarray) -> list[np.ndarray]:
        """Filter outputs at every word, per width; rows end with padding of two rare words."""
        n = len(rows) - max(_WIDTHS) + 1
        if n < len(self.words):
            own = self.words[rows]
            return [sum(own[j : j + n] @ part for j, part in enumerate(width)) for width in self.filters]
        return [
            sum((self.words @ part)[rows[j : j + n]] for j, part in enumerate(width)) for width in self.filters
        ]

    def scores(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scores of consecutive texts, some at a time; one without words scores as its bias alone."""
        found, low = [np.zeros(0)], 0
        while low < len(bounds) - 1:
            high = max(int(np.searchsorted(bounds, bounds[low] + _WORDS_AT_ONCE, side="right")) - 1, low + 1)
            found.append(self._scores(rows[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]))
            low = high
        return np.concatenate(found)

    def _scores(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pooled = np.zeros((len(bounds) - 1, len(self.weights)), dtype=np.float32)
        filled = np.flatnonzero(np.diff(bounds) > 0)
        if len(filled):
            # Padding after every text keeps the wider filters from reading the next one.
            pad = max(_WIDTHS) - 1
            at = np.arange(len(rows)) + pad * np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            padded = np.zeros(len(rows) + pad * (len(bounds) - 1), dtype=rows.dtype)
            padded[at] = rows
            best = [np.maximum.reduceat(x[at], bounds[filled], axis=0) for x in self.responses(padded)]
            pooled[filled] = np.maximum(np.concatenate(best, axis=1), 0)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30)))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every word, and the bounds of the texts."""
    slots, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for block in blocks(texts):
        starts, ends, text = block.words(PUNCTUATION)
        hashes = block.word_hashes(starts, ends, fold_case=True)
        slots.append((hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64))
        counts.append(np.bincount(text, minlength=block.size))
    return np.concatenate(slots), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def train(texts: list[str | None], labels: np.ndarray, langs: list[str | None]) -> Network:
    """Fit the network to texts. Without texts of both classes every score is the known class, or 0."""
    return _fit(*_words(pa.array(texts, pa.large_string())), labels, langs)


def _fit(slots: np.ndarray, bounds: np.ndarray, labels: np.ndarray, langs: list[str | None]) -> Network:
    labels = np.asarray(labels, dtype=np.float64)
    random = np.random.default_rng(5)
    aside = random.random(len(labels)) < 0.2
    text = np.repeat(np.arange(len(labels)), np.diff(bounds))
    pairs = np.unique(text * (1 << _SLOT_BITS) + slots)
    own, slot = pairs >> _SLOT_BITS, pairs & ((1 << _SLOT_BITS) - 1)
    pairs_used = ~aside[own]
    seen, at, total = np.unique(slot[pairs_used], return_inverse=True, return_counts=True)
    toxic = np.bincount(at, weights=labels[own[pairs_used]], minlength=len(seen))
    common = np.argsort(-total, kind="stable")[:60_000]
    common = common[total[common] >= 3]
    known, total, toxic = seen[common], total[common], toxic[common]
    table = np.zeros(1 << _SLOT_BITS, dtype=np.uint16)
    table[known] = np.arange(1, len(known) + 1)
    n_toxic, n_clean = max(labels[~aside].sum(), 1), max((1 - labels[~aside]).sum(), 1)
    lean = np.log((toxic + 1) / (n_toxic + 2)) - np.log((total - toxic + 1) / (n_clean + 2))
    words = random.normal(0, 0.05, (len(known) + 1, _DIMS)).astype(np.float32)
    words[0], words[1:, 0] = 0, lean
    filters = [random.normal(0, 0.1, (w, _DIMS, _FILTERS)).astype(np.float32) for w in _WIDTHS]
    for width in filters:
        width[:, 0, :] += 0.5
    network = Network(table, words, filters, np.full(len(_WIDTHS) * _FILTERS, 0.1, dtype=np.float32), -1.0)
    if labels.min(initial=1) == labels.max(initial=0) or not len(labels):
        network.weights[:] = 0
        network.bias = 30.0 if len(labels) and labels[0] else -30.0
        return network
    rows = table[slots]
    balance = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
    trained = np.flatnonzero(~aside & (np.diff(bounds) > 0))
    for epoch in range(_EPOCHS):
        rate = _RATE / (1 + epoch)
        random.shuffle(trained)
        for at in range(0, len(trained), _BATCH):
            _step(network, rows, bounds, trained[at : at + _BATCH], labels, balance, rate)
    # The common threshold becomes 0.5; with few toxic texts set aside, all of them set it.
    scores = network.scores(rows, bounds)
    common = _thresholds(scores, labels, langs, aside) or _thresholds(scores, labels, langs, aside | True, 1)
    network.bias -= float(np.log(common[None] / (1 - common[None])))
    network.thresholds = {None: 0.5} | _thresholds(network.scores(rows, bounds), labels, langs, aside)
    return network


def _step(net: Network, rows, bounds, picked, labels, balance, rate) -> None:
    """One gradient step over some texts."""
    pad = np.zeros(max(_WIDTHS) - 1, dtype=np.int64)
    places, pooled = [], np.zeros((len(picked), len(net.weights)), dtype=np.float32)
    for k, text in enumerate(picked):
        own = np.concatenate([rows[bounds[text] : bounds[text + 1]], pad])
        found = []
        for w, response in enumerate(net.responses(own)):
            at = response.argmax(axis=0)
            pooled[k, w * _FILTERS : (w + 1) * _FILTERS] = response[at, np.arange(_FILTERS)]
            found.append(at)
        places.append((own, found))
    active = pooled > 0
    pooled = np.maximum(pooled, 0)
    scores = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.bias, -30, 30)))
    error = ((scores - labels[picked]) * balance[picked] / len(picked)).astype(np.float32)
    back = error[:, None] * net.weights * active
    net.weights -= rate * (pooled.T @ error)
    net.bias -= rate * float(error.sum())
    for k, (own, found) in enumerate(places):
        for w, at in enumerate(found):
            push = back[k, w * _FILTERS : (w + 1) * _FILTERS]
            for j in range(_WIDTHS[w]):
                word = own[at + j]
                toward = net.filters[w][j] * push
                net.filters[w][j] -= rate * (net.words[word].T * push)
                np.add.at(net.words, word[word > 0], -rate * toward.T[word > 0])


def _thresholds(scores, labels, langs, aside, least: int = 20) -> dict[str | None, float]:
    """By language, the threshold with the best F1 on texts set aside; None stands for any other
    language. Languages with fewer than ``least`` toxic texts among them get none."""
    langs = np.array([x or "" for x in langs])
    found: dict[str | None, float] = {}
    for lang in [None, *sorted(set(langs.tolist()))]:
        chosen = aside & ((langs == lang) | (lang is None))
        if labels[chosen].sum() < least:
            continue
        order = np.argsort(-scores[chosen], kind="stable")
        ranked, hits = scores[chosen][order], np.cumsum(labels[chosen][order])
        f1 = 2 * hits / (np.arange(1, len(ranked) + 1) + hits[-1])
        best = int(f1.argmax())
        after = ranked[best + 1] if best + 1 < len(ranked) else 0.0
        found[lang or None] = float(np.clip((ranked[best] + after) / 2, 1e-6, 1 - 1e-6))
    return found


@F.arrow_udf(BinaryType())
def _packed_words(texts: pa.Array) -> pa.Array:
    """Slots of each text's words as 32-bit integers."""
    slots, bounds = _words(texts)
    packed = slots.astype("<u4")
    return pa.array([packed[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())


def _trained(docs: DataFrame, labels: DataFrame) -> Network:
    sample = training_rows(docs, labels, "toxic", TRAINING_PER_CLASS)
    rows = sample.select(_packed_words("text").alias("words"), "lang", "label").toArrow().to_pylist()
    rows.sort(key=lambda row: (row["words"], row["label"], row["lang"] or ""))
    slots = np.frombuffer(b"".join(row["words"] for row in rows), dtype="<u4")
    bounds = np.cumsum([0] + [len(row["words"]) // 4 for row in rows])
    return _fit(slots, bounds, np.array([row["label"] for row in rows]), [row["lang"] for row in rows])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and is_toxic, the score against its language's threshold.

    The text alone makes the score; texts that are null or without words score low, as
    nothing speaks against them. Languages with few labelled texts, and null, use the
    common threshold (0.5 if that is missing too). Columns of those names are replaced.
    """
    network = _trained(docs, labels)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for block in blocks(texts):
            starts, ends, text = block.words(PUNCTUATION)
            slot = block.word_hashes(starts, ends, fold_case=True) >> np.uint64(64 - _SLOT_BITS)
            bounds = np.searchsorted(text, np.arange(block.size + 1))
            parts.append(network.scores(network.slots[slot.astype(np.int64)], bounds))
        return pa.array(np.concatenate(parts).astype(np.float64))

    common = F.lit(network.thresholds.get(None, 0.5))
    threshold = common
    if "lang" in docs.columns:
        for lang, value in network.thresholds.items():
            if lang is not None:
                threshold = F.when(F.col("lang") == lang, F.lit(value)).otherwise(threshold)
    return docs.withColumn("toxicity", score("text")).withColumn("is_toxic", F.col("toxicity") >= threshold)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the held-out fifth marked."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "is_toxic",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that are not toxic, with their own columns."""
    return score_toxicity(docs, labels).where(~F.col("is_toxic")).select(*docs.columns)
