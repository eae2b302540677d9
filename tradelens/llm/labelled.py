"""Labelled documents for training: a bounded sample, without the held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """A fixed fifth of all ids, never trained on."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """text, lang and label (0 or 1) of at most ``per_class`` labelled documents of each class,
    picked by a hash of their id. The sample is small by its bound, so it is broadcast."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        "doc_id is not null and label is not null"
    )
    picked = [
        known.where(~held_out() & (F.col("label") == value)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    sample = picked[0].unionByName(picked[1])
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lang.alias("lang"))
    return texts.join(F.broadcast(sample), "doc_id").select("text", "lang", "label")
