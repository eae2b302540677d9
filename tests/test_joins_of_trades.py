"""Joins whose both sides grow with the journal leave the trades on the executors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.rows import raw_lines

from tradelens.operators import quantiles, sequence
from tradelens.operators.cleaning import type_journal


def _days(spark, folder):
    # Trades made up for the test: three days of two trades. Spark guesses the size of what it reads from files.
    rows = [{"open_time": f"2025-03-0{1 + i // 2} 1{i % 2}:00", "profit": str(3 - i)} for i in range(6)]
    raw_lines(spark, rows).write.parquet(folder)
    return type_journal(spark.read.parquet(folder))


@pytest.mark.parametrize(
    "add",
    [
        sequence.add_trade_sequence,
        lambda df: sequence.add_sequence_across_days(sequence.add_gaps(sequence.add_outcome_duration(df))),
    ],
)
def test_trades_are_not_collected_to_join_their_days(spark, capsys, tmp_path, add):
    df = add(_days(spark, f"{tmp_path}/lines"))
    df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    assert [r[0] for r in df.orderBy("source_row").select("trade_sequence").collect()] == [1, 2, 3, 4, 5, 6]


def test_values_are_not_collected_to_pick_quantiles(spark, capsys):
    df = spark.range(10).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v"))
    out = quantiles.exact_quantiles(df, ["g"], {"v": F.col("v")}, {"median": ("v", 0.5)})
    out.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert {r["g"]: r["median"] for r in out.collect()} == {0: 4.0, 1: 5.0}
