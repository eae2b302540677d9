"""Document quality from boosted trees over statistics of the whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tradelens.llm import boosted_trees
from tradelens.llm.labelled import held_out, training_rows
from tradelens.llm.text_arrays import blocks
from tradelens.llm.text_statistics import count, shares

TRAINING_PER_CLASS = 4000
_WORST = 5
_FEATURES = 8 + _WORST + 3


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Features of every text: shares over the whole text, the largest share that any of
    its lines has, and how many lines repeat or end a sentence."""
    parts = [np.zeros((0, _FEATURES))]
    for block in blocks(texts):
        counts = count(block)
        worst = np.zeros((block.size, _WORST))
        if len(counts.line_text):
            first = np.flatnonzero(np.diff(counts.line_text, prepend=-1))
            worst[counts.line_text[first]] = np.maximum.reduceat(shares(counts.lines)[:, :_WORST], first, axis=0)
        lines = np.maximum(counts.texts["lines"], 1)
        extra = [counts.texts["seen"] / lines, counts.texts["closed"] / lines, np.log1p(counts.texts["lines"])]
        parts.append(np.concatenate([shares(counts.texts), worst, np.stack(extra, axis=1)], axis=1))
    return np.concatenate(parts)


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array(list(document_statistics(texts)), pa.list_(pa.float64()))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with quality, the chance (0 to 1) that a text is good, from its text alone.

    Trained on at most TRAINING_PER_CLASS labelled documents of each class. Null and
    empty texts get the score of a text without words. A column quality is replaced.
    """
    sample = training_rows(docs, labels, "quality", TRAINING_PER_CLASS)
    rows = sample.select(_statistics("text").alias("features"), "label").toPandas()
    rows = rows.sort_values("label", kind="stable", ignore_index=True)
    features = np.array(rows.features.tolist(), dtype=np.float64).reshape(-1, _FEATURES)
    trees = boosted_trees.fit(features, rows.label.to_numpy(dtype=np.float64))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(trees.probability(document_statistics(texts)))

    return docs.withColumn("quality", score("text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, with the held-out fifth marked; from 0.3 a document counts as good."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )
