"""Exact linear quantiles per group without gathering a group's values in one task.

Spark's ``percentile`` aggregate merges every distinct value of a group into
one buffer, so an account holding a large share of all rows would need all of
its values in one task. Here equal values are counted first (partly before
anything is shuffled), so a flag or a counter leaves a few rows however large
the account is. The distinct values are range-partitioned by (group, value); a
value's ranks follow from the counts before it in its partition and in earlier
ones. Only the order statistics that the quantiles need are picked out.

The result for probability p is the linearly interpolated value at position
p * (n - 1) among the group's n non-null values, as ``percentile`` computes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.sources.workspace import cut_lineage, join_growing


def exact_quantiles(
    df: DataFrame,
    group: list[str],
    values: dict[str, Column],
    wanted: dict[str, tuple[str, float]],
) -> DataFrame:
    """One row per group (present in ``df``) with a column per wanted quantile.

    ``values`` names the value expressions; ``wanted`` maps each output column to
    (value name, probability). Nulls are skipped; a group with no value for a
    metric gets null.
    """
    long = df.select(
        *group,
        F.explode(F.array(*[F.struct(F.lit(k).alias("m"), v.cast("double").alias("v")) for k, v in values.items()])).alias(
            "__mv"
        ),
    ).select(*group, F.col("__mv.m").alias("__metric"), F.col("__mv.v").alias("__v"))
    keys = [*group, "__metric"]
    # Ranges are drawn by sampling, so they are settled once and everything below reads the same copy.
    ordered = cut_lineage(
        long.where(F.col("__v").isNotNull())
        .groupBy(*keys, "__v")
        .agg(F.count(F.lit(1)).alias("__cnt"))
        .repartitionByRange(*keys, "__v")
        .withColumn("__pid", F.spark_partition_id())
    )
    by_part = Window.partitionBy(*keys).orderBy("__pid")
    blocks = ordered.groupBy(*keys, "__pid").agg(F.sum("__cnt").alias("__held"))
    blocks = blocks.withColumns(
        {
            "__offset": F.coalesce(F.sum("__held").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "__n": F.sum("__held").over(Window.partitionBy(*keys)),
        }
    )
    targets = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit(metric).alias("metric"), F.lit(float(p)).alias("p"))
            for name, (metric, p) in wanted.items()
        ]
    )
    position = F.col("__t.p") * (F.col("__n") - 1).cast("double")
    needed = (
        blocks.select("*", F.explode(targets).alias("__t"))
        .where(F.col("__t.metric") == F.col("__metric"))
        .withColumns({"__lo": F.floor(position).cast("long"), "__hi": F.ceil(position).cast("long")})
        .select(
            *keys,
            "__pid",
            F.col("__t.name").alias("__name"),
            (position - F.col("__lo")).alias("__frac"),
            F.explode(F.array_distinct(F.array("__lo", "__hi"))).alias("__rank"),
            "__offset",
            "__held",
        )
        .where((F.col("__rank") >= F.col("__offset")) & (F.col("__rank") < F.col("__offset") + F.col("__held")))
        .withColumn("__place", F.col("__rank") - F.col("__offset"))
        .drop("__offset", "__held")
    )
    within = Window.partitionBy(*keys, "__pid").orderBy("__v")
    ranked = ordered.withColumn("__end", F.sum("__cnt").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    picked = join_growing(needed, ranked, [*keys, "__pid"]).where(
        (F.col("__place") < F.col("__end")) & (F.col("__place") >= F.col("__end") - F.col("__cnt"))
    )
    per_name = picked.groupBy(*keys, "__name").agg(
        F.min_by("__v", "__rank").alias("__lo_v"),
        F.max_by("__v", "__rank").alias("__hi_v"),
        F.first("__frac").alias("__frac"),
    )
    value = F.col("__lo_v") + (F.col("__hi_v") - F.col("__lo_v")) * F.col("__frac")
    wide = per_name.groupBy(*group).pivot("__name", list(wanted)).agg(F.first(value))
    all_groups = df.select(*group).distinct()
    return all_groups.join(wide, group, "left").select(*group, *[F.col(n).cast("double").alias(n) for n in wanted])
