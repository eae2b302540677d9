"""Keep documents whose lines are mostly content.

Every line of a text gets features of its own (case, symbols, repetition, length) and a
conditional random field labels the sequence. The labels come from documents marked good
or bad: lines of good ones are content; lines of bad ones start as boilerplate and are
labelled anew by the field in a few rounds, since bad documents hold proper lines too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import line_field
from tradelens.llm.labelled import training_rows
from tradelens.llm.text_arrays import blocks
from tradelens.llm.text_statistics import Counts, count, shares

TRAINING_PER_CLASS = 500
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_CONTENT_PERCENT = 50
_ROUNDS = 3
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_content_words")
_FROM = ("words", "word_chars", "symbols", "seen", "repeated")


def _features(counts: Counts) -> tuple[np.ndarray, np.ndarray]:
    """Features of all lines that have words, and their line numbers."""
    kept = np.flatnonzero(counts.lines["words"] > 0)
    lines = {name: values[kept] for name, values in counts.lines.items()}
    extra = [lines["seen"], lines["closed"], lines["words"] < 4, np.ones(len(kept))]
    return np.concatenate([shares(lines), np.stack(extra, axis=1)], axis=1), kept


def train(texts: list[str | None], good: np.ndarray) -> line_field.LineField:
    """Fit the field to documents marked good (1) or bad (0); without any, lines count as content."""
    features, owners = [np.zeros((0, 12))], [np.zeros(0, dtype=np.int64)]
    for block in blocks(pa.array(texts, pa.large_string())):
        counts = count(block)
        rows, kept = _features(counts)
        features.append(rows)
        owners.append(counts.line_text[kept] + block.first)
    rows, owner = np.concatenate(features), np.concatenate(owners)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    fixed = np.asarray(good, dtype=np.int64)[owner]
    states, field = fixed, line_field.fit(rows[:0], np.zeros(1, dtype=np.int64), fixed[:0])
    for _ in range(_ROUNDS if len(rows) else 0):
        field = line_field.fit(rows, bounds, states)
        states = np.maximum(fixed, field.decode(rows, bounds))
    return field


def judge_lines(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_content_words, base_failed and kept.

    A document fails the base rules with fewer than ten words or more than a fifth of
    them in repeated five-word windows. Others are kept if at least half of their words
    stand in content lines. Null texts have no words. ``labels`` has doc_id and quality.
    """
    sample = training_rows(docs, labels, "quality", TRAINING_PER_CLASS).select("text", "label").collect()
    sample.sort(key=lambda row: (row.label, row.text or ""))
    field = train([row.text for row in sample], np.array([row.label for row in sample]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                counts = count(block)
                rows, kept = _features(counts)
                owner = counts.line_text[kept]
                states = field.decode(rows, np.searchsorted(owner, np.arange(block.size + 1)))
                content = np.bincount(owner, weights=states * counts.lines["words"][kept], minlength=block.size)
                found = [counts.texts[name] for name in _FROM] + [content.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.size), *[pa.array(x) for x in found]],
                    names=["doc_id", *_COUNTS],
                )

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{name} long" for name in _COUNTS)
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    enough = 100 * F.col("n_content_words") >= LEAST_CONTENT_PERCENT * F.col("n_words")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts of every document and whether it is kept."""
    judged = judge_lines(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_content_words"
    )
