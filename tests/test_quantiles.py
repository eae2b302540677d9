"""Distributed exact quantiles equal Spark's percentile aggregate."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tradelens.operators.quantiles import exact_quantiles


def test_exact_quantiles_equal_percentile(spark):
    rng = random.Random(5)
    rows = []
    for g in range(6):
        n = [0, 1, 2, 7, 50, 400][g]
        for _ in range(n):
            rows.append((g, rng.choice([None, rng.random(), float(rng.randint(0, 3))]), rng.gauss(0, 1)))
    rows.append((9, None, None))
    df = spark.createDataFrame(rows, "g long, a double, b double").repartition(5)
    wanted = {"a25": ("a", 0.25), "a50": ("a", 0.5), "b33": ("b", 0.33), "b75": ("b", 0.75)}
    got = {r.g: r for r in exact_quantiles(df, ["g"], {"a": F.col("a"), "b": F.col("b")}, wanted).collect()}
    want = {
        r.g: r
        for r in df.groupBy("g")
        .agg(
            F.percentile("a", 0.25).alias("a25"),
            F.percentile("a", 0.5).alias("a50"),
            F.percentile("b", 0.33).alias("b33"),
            F.percentile("b", 0.75).alias("b75"),
        )
        .collect()
    }
    assert set(got) == set(want)
    for g in want:
        for c in wanted:
            if want[g][c] is None:
                assert got[g][c] is None, (g, c)
            else:
                assert got[g][c] == pytest.approx(want[g][c], abs=1e-12), (g, c)


def test_equal_values_are_counted_before_they_are_ranked(spark):
    """One account with most rows and a flag of two values: few rows remain to be ranked."""
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(99)).alias("trader_id"),
        (F.col("id") % 3 == 0).cast("int").alias("flag"),
        F.pmod(F.hash("id"), F.lit(1000)).alias("value"),
    )
    wanted = {"flag_q": ("flag", 0.67), "low": ("value", 0.25), "high": ("value", 0.9)}
    got = exact_quantiles(rows, ["trader_id"], {"flag": F.col("flag"), "value": F.col("value")}, wanted)
    want = rows.groupBy("trader_id").agg(
        F.percentile("flag", 0.67).alias("flag_q"), F.percentile("value", 0.25).alias("low"), F.percentile("value", 0.9).alias("high")
    )
    for a, b in zip(got.orderBy("trader_id").collect(), want.orderBy("trader_id").collect(), strict=True):
        assert a.trader_id == b.trader_id and all(abs(a[c] - b[c]) < 1e-9 for c in wanted)
