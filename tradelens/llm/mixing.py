"""Mix sources to target weights, with a cap on how often a source may repeat.

Every source gets the share of all words that its weight asks for, but at most
``epochs`` times its own words; what capped sources cannot take goes to the others by
weight, until none is above its cap. In the order of cap per weight the capped sources
come first, so the level that the others reach follows from running sums over one row
per source.

A source whose target is 2.3 times its words takes every document twice and a seeded
selection of them a third time. The selection is every document whose seeded position is
below the source's threshold. The threshold is found by summing words over slices of
positions, then over the positions of one slice, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.sources.workspace import cut_lineage

WEIGHTS = (5, 2, 1)
EPOCHS = 3
SEED = 17
_SLICES = 4096
_POSITIONS = _SLICES**3


def word_count() -> Column:
    """Words in the column text; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _position(seed: int) -> Column:
    """A document's place in its source's seeded order, from its id and text."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text"), F.lit(_POSITIONS))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """One row per source: source, source_size and target, in words.

    ``sizes`` has source and size. Sources in code-point order, null last, take the
    weights in turn. Sources without words have target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    later = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    leveled = (
        totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("cap", F.lit(float(epochs)) * F.col("source_size"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(later))
        .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    )
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything) * F.col("weight")
    return leveled.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(shared).alias("target"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to every source: whole, the copies that each document has, and below, the
    position up to which documents have one more."""
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(share)).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size")
    )

    def last_fitting(groups: DataFrame, place: str) -> DataFrame:
        """Places in order, with the words before each."""
        order = Window.partitionBy("source").orderBy(place)
        return groups.withColumn("before", F.sum("size").over(order) - F.col("size"))

    def with_plan(rows: DataFrame, other: DataFrame) -> DataFrame:
        named = other.withColumnRenamed("source", "_source")
        return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    slice_of = F.floor(F.col("position") / (_POSITIONS // _SLICES))
    slices = last_fitting(sizes.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("size")), "slice")
    cut = (
        with_plan(slices, plan.select("source", "extra"))
        .where("before < extra")
        .groupBy("source")
        .agg(F.max(F.struct("slice", "before", "extra")).alias("cut"))
        .select("source", "cut.*")
    )
    inside = with_plan(sizes.withColumn("own", slice_of), cut.withColumnRenamed("before", "earlier")).where("own = slice")
    places = inside.groupBy("source", "slice", "earlier", "extra", "position").agg(F.sum("size").alias("size"))
    taken = last_fitting(places, "position").where("earlier + before + size / 2 <= extra")
    reached = taken.groupBy("source").agg((F.max("position") + 1).alias("reached"))
    starts = cut.select("source", (F.col("slice") * (_POSITIONS // _SLICES)).alias("start"))
    below = starts.join(
        reached.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left"
    ).select("source", F.coalesce("reached", "start").alias("below"))
    named = below.withColumnRenamed("source", "_source")
    return plan.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", F.col("whole").cast("int").alias("whole"), F.coalesce("below", F.lit(0)).alias("below")
    )


def _planned(sized: DataFrame, rows: DataFrame, weights: Sequence[float], epochs: int) -> DataFrame:
    """``rows`` (with source and _position) joined to its source's plan, with _copies."""
    plan = cut_lineage(_thresholds(sized, cut_lineage(source_targets(sized, weights, epochs))))
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_copies", F.col("_whole") + (F.col("_position") < F.col("_below")).cast("int")
    )


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return cut_lineage(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size"), _position(seed).alias("position"))
    )


def mix_plan(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: int = EPOCHS, seed: int = SEED
) -> DataFrame:
    """How many words the mix takes from every document.

    Reads doc_id, text and source of ``docs``; returns one row per row of it: doc_id,
    size (words), source_size, target (words wanted of its source) and taken (size times
    copies). Null texts and texts without words have size 0. A null source is a source.
    Repeated rows are taken alike. The same rows and seed give the same mix.
    """
    sized = _sized(docs, seed)
    rows = _planned(sized, sized.withColumnRenamed("position", "_position"), weights, epochs)
    return rows.select(
        "doc_id",
        "size",
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("size") * F.col("_copies")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: int = EPOCHS, seed: int = SEED
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    rows = _planned(_sized(docs, seed), docs.withColumn("_position", _position(seed)), weights, epochs)
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    return rows.where("_copies > 0").select(*docs.columns, copies).drop("_copy")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1 in turn."""
    return mix_plan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
