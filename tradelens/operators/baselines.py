"""Quartiles of any period from stored daily summaries, without reading the trades again.

One quantile sketch (Karnin, Lang and Liberty 2016) is kept per trader, day and metric.
Sketches can be merged, so the quartiles of a week, a month or a year come from its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators import sequence

METRICS = ["gap_min", "risk_pct", "duration_min"]
#: Size of a sketch: up to this many values are exact, beyond that ranks are off by about 0.3 percent.
SKETCH_SIZE = 1000
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def daily_summaries(typed: DataFrame) -> DataFrame:
    """One row per trader, open date and metric with values: their number and their sketch."""
    needed = ["trader_id", "source_file", "source_row", "symbol", "open_time", "open_date", "close_time", "profit", "risk_pct"]
    dated = typed.where(F.col("open_date").isNotNull()).select(*needed)
    df = sequence.add_outcome_duration(sequence.add_gaps(dated))
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])
    return (
        df.select("trader_id", "open_date", F.inline(values))
        .where(F.col("value").isNotNull())
        .groupBy("trader_id", "open_date", "metric")
        .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
    )


def period_quartiles(summaries: DataFrame, period: list[str]) -> DataFrame:
    """n and quartiles of the summaries that share the columns of ``period``."""
    merged = summaries.groupBy(*period).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    return merged.select(*period, "n", *quartiles)


def recent_baselines(summaries: DataFrame, active: DataFrame, months: int = 3) -> DataFrame:
    """Quartiles of the ``months`` calendar months before each month in which a trader was active.

    ``active`` names these (trader_id, month). Months without earlier values have n = 0 and
    null quartiles.
    """
    first = F.trunc("open_date", "month")
    later = F.explode(F.array(*[F.add_months(first, k) for k in range(1, months + 1)]))
    baselines = period_quartiles(summaries.withColumn("month", later), ["trader_id", "month", "metric"])
    wanted = active.select("trader_id", "month", F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"))
    return wanted.join(baselines, ["trader_id", "month", "metric"], "left").select(
        "trader_id", "month", "metric", F.coalesce("n", F.lit(0)).cast("long").alias("n"), *QUARTILES
    )
