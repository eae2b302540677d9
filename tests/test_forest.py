"""Laws of the per-trader isolation forest."""

from __future__ import annotations

import numpy as np
import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from tradelens import config
from tradelens.operators import forest


def test_average_path_length_values():
    c = forest.average_path_length(np.array([1, 2, 3, 256]))
    assert c[0] == 0.0 and c[1] == 1.0
    assert c[2] == pytest.approx(2 * (np.log(2) + 0.5772156649) - 4 / 3)
    assert c[3] == pytest.approx(10.2448, abs=1e-3)


def test_planted_outlier_ranks_first():
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(size=(300, 4)), [[9.0, 9.0, -9.0, 9.0]]])
    depth, m, feat, thr = forest.grow_forest(x, len(x), (42, 1, "post_trade"))
    s = forest.anomaly_scores(x, depth, m, feat, thr, 300)
    assert int(np.argmax(s)) == 300
    assert m == 256 and depth == 8


def test_same_seed_same_forest():
    x = np.random.default_rng(3).normal(size=(50, 3))
    a = forest.grow_forest(x, 50, (42, 9, "live"))
    b = forest.grow_forest(x, 50, (42, 9, "live"))
    assert a[0] == b[0] and np.array_equal(a[2], b[2]) and np.array_equal(a[3], b[3])


def test_constant_rows_give_equal_scores():
    x = np.ones((20, 3))
    depth, m, feat, thr = forest.grow_forest(x, 20, (42, 1, "live"))
    s = forest.anomaly_scores(x, depth, m, feat, thr, 300)
    assert np.allclose(s, s[0])


def _inputs(spark, n: int, traders: int = 2):
    rng = np.random.default_rng(11)
    rows = []
    for t in range(traders):
        for i in range(n):
            x = rng.normal(size=3).tolist()
            if i == n - 1:
                x = [12.0, -12.0, 12.0]
            rows.append((t + 1, "f.xlsx", i + 2, "live", True, x))
    return spark.createDataFrame(
        rows, "trader_id long, source_file string, source_row long, model string, is_fit boolean, x array<double>"
    )


def test_spark_fit_score_laws(spark):
    inputs = _inputs(spark, 260)
    forests = forest.fit_forests(inputs)
    neg = forest.score_rows(inputs, forests).join(
        inputs.select("trader_id", "source_file", "source_row", "model", "is_fit"),
        ["trader_id", "source_file", "source_row", "model"],
    )
    scores = forest.decide(neg, forest.calibrate_scores(neg)).cache()
    per = scores.groupBy("trader_id").agg(
        F.min("drift_score").alias("lo"),
        F.max("drift_score").alias("hi"),
        F.avg((F.col("drift_flag") == -1).cast("double")).alias("rate"),
        F.max_by("source_row", "drift_score").alias("top_row"),
    ).collect()
    for r in per:
        assert 0.0 <= r.lo and r.hi == pytest.approx(1.0)
        assert abs(r.rate - 0.12) <= 0.03
        assert r.top_row == 261
    again = forest.score_rows(inputs.repartition(7), forests).orderBy("trader_id", "source_row").collect()
    first = forest.score_rows(inputs, forests).orderBy("trader_id", "source_row").collect()
    assert [r.neg_score for r in again] == [r.neg_score for r in first]


def test_every_fit_row_can_be_drawn(spark):
    n = 90_000
    numbers = forest.draw_rows(n, (42, 1, "live"))
    assert numbers.shape == (300, 256) and all(len(set(tree)) == 256 for tree in numbers.tolist())
    assert np.histogram(numbers, bins=30, range=(0, n))[0].min() > 2000
    rows = spark.range(25_000).select(
        (F.col("id") % 2).alias("trader_id"), F.lit("live").alias("model"), F.lit("f").alias("source_file"), F.col("id").alias("source_row")
    )
    per = forest.number_rows(rows).groupBy("trader_id").agg(
        F.min("number").alias("low"), F.max("number").alias("high"), F.count_distinct("number").alias("n")
    )
    assert {(r.low, r.high, r.n) for r in per.collect()} == {(0, 12_499, 12_500)}


def test_packed_trees_lose_nothing():
    x = np.random.default_rng(5).normal(size=(130, 20))
    # Values so close that a split point between them needs double precision.
    x[:, 0] = 1.0 + np.arange(130) * 1e-15
    depth, _, feat, thr = forest.grow_forest(x, len(x), (42, 1, "live"))
    packed = forest.pack_trees(feat, thr)
    again = forest.unpack_trees(packed, depth, config.TREE_COUNT)
    assert np.array_equal(again[0], feat) and np.array_equal(again[1], thr)
    assert len(packed) < 260_000 < feat.size * 12 / 7
