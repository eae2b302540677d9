"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.sources.workspace import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has columns a and b of one sortable type. Returns node and component,
    the smallest node reachable. Alternates two steps until nothing changes: every
    node hands its larger neighbours, then its smaller ones, to the smallest node it
    knows. Each step is a grouped minimum joined back to the links, so a node with
    very many links never has them gathered in one row, and the number of steps
    follows the logarithm of the longest chain. Links to itself and repeated links
    do no harm; no links give no rows.
    """
    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        )
        large = large.unionByName(least.where("a <> least").select("a", F.col("least").alias("b"))).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a")
        step = cut_lineage(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(small.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
        )
        # Two different link tables agree in both sums with a chance of 2 ** -64 at most.
        seen = step.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        edges = step
        if seen == state:
            break
        state = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
