"""Text rules that fill missing labels, label features and label reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens import config
from tradelens.functions.text import normalize_review, rule_match

LINE_KEY = ["trader_id", "source_file", "source_row"]


def add_norm_review(df: DataFrame, text_col: str = "combined_review") -> DataFrame:
    """norm_review: the review normalised for rule matching."""
    return df.withColumn("norm_review", normalize_review(F.col(text_col)))


def add_rule_matches(df: DataFrame, rules: dict[str, list[str]] | None = None) -> DataFrame:
    """<label>_rule for each rule label: 1.0 on a match, else null (needs norm_review)."""
    return df.withColumns(
        {f"{label}_rule": rule_match(F.col("norm_review"), label, rules) for label in config.RULE_LABELS}
    )


def fill_from_rules(df: DataFrame, rules: dict[str, list[str]] | None = None) -> DataFrame:
    """Fill missing rule labels from the text rules and mark them 'rule'.

    Known labels never change. The pre-fill values are kept as
    ``<label>_before_rules`` for the reports that count fills.
    """
    if "norm_review" not in df.columns:
        df = add_norm_review(df)
    df = add_rule_matches(df, rules)
    df = df.withColumns({f"{label}_before_rules": F.col(label) for label in config.RULE_LABELS})
    sources = {
        f"{label}_source": F.when(
            F.col(label).isNull() & F.col(f"{label}_rule").isNotNull(), F.lit("rule")
        ).otherwise(F.col(f"{label}_source"))
        for label in config.RULE_LABELS
    }
    labels = {label: F.coalesce(F.col(label), F.col(f"{label}_rule")) for label in config.RULE_LABELS}
    return df.withColumns(sources).withColumns(labels)


def add_label_features(df: DataFrame) -> DataFrame:
    """label_<name> copies of the 14 labels with the count and mean of the known ones."""
    known = F.filter(F.array(*[F.col(c) for c in config.LABELS]), lambda x: x.isNotNull())
    count = F.size(known)
    total = F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x)
    return df.withColumns({f"label_{c}": F.col(c) for c in config.LABELS}).withColumns(
        {
            "behavior_label_available_count": count.cast("int"),
            "behavior_label_mean": F.when(count > 0, total / count),
        }
    )


def rule_summary(filled: DataFrame) -> DataFrame:
    """Per trader and rule label: labels missing before filling, filled by a rule, and still missing.

    Counted from the values, not from the source text, which may already say 'rule'.
    """
    aggs = []
    for label in config.RULE_LABELS:
        before = F.col(f"{label}_before_rules")
        aggs += [
            F.count_if(before.isNull()).alias(f"{label}__missing"),
            F.count_if(before.isNull() & F.col(label).isNotNull()).alias(f"{label}__filled"),
            F.count_if(F.col(label).isNull()).alias(f"{label}__still"),
        ]
    per_trader = filled.groupBy("trader_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.col(f"{label}__missing").alias("missing_checked"),
                F.col(f"{label}__filled").alias("rule_positive_fills"),
                F.col(f"{label}__still").alias("still_missing"),
            )
            for label in config.RULE_LABELS
        ]
    )
    return per_trader.select("trader_id", F.inline(rows))


def label_coverage(filled: DataFrame) -> DataFrame:
    """Per trader and label: known, ones, zeros, missing and the share known."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for label in config.LABELS:
        c = F.col(label)
        aggs += [
            F.count(c).alias(f"{label}__known"),
            F.count_if(c == 1.0).alias(f"{label}__one"),
            F.count_if(c == 0.0).alias(f"{label}__zero"),
            F.count_if(c.isNull()).alias(f"{label}__missing"),
        ]
    per_trader = filled.groupBy("trader_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.col(f"{label}__known").alias("known"),
                F.col(f"{label}__one").alias("value_1"),
                F.col(f"{label}__zero").alias("value_0"),
                F.col(f"{label}__missing").alias("missing"),
                (F.col(f"{label}__known") / F.col("__rows")).cast("double").alias("coverage"),
            )
            for label in config.LABELS
        ]
    )
    return per_trader.select("trader_id", F.inline(rows))
