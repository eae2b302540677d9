"""Shared working storage of a job: where lineage is cut and where job
outputs go when the caller names no folder.

The location comes from the session: ``spark.checkpoint.dir`` (the cluster's
shared folder). Only when the session names none does the library fall back to
a folder under the session's warehouse directory.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from the warehouse folder when none is named."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        configured = f"{warehouse.rstrip('/')}/_tradelens_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/tradelens/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that several later stages reuse, in the shared checkpoint folder.

    A reliable checkpoint survives the loss of executors and keeps later plans short.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_growing(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the journal, without sending either to every executor.

    Spark guesses a table's size from compressed files and the share of columns that are used.
    For a few columns of many trades the guess is far too small, and the driver would collect all
    of them for a broadcast.
    """
    return left.join(right.hint("merge"), on, how)


@contextmanager
def _with_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings and restore the previous ones afterwards."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def small_batches(spark: SparkSession, rows: int = 1000):
    """Hand at most ``rows`` rows at a time to Python.

    Spark and the Python worker each hold a whole batch. Of long texts, Spark's usual
    10,000 rows take tens of megabytes in every task, outside the heap.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    held = int(spark.conf.get(key))
    return _with_settings(spark, {key: str(min(held, rows) if held > 0 else rows)})


def spread_small_partitions(spark: SparkSession):
    """Let adaptive execution merge shuffle partitions by count, not by bytes, while CPU-heavy Python stages run.

    Grouped model fitting moves few bytes but each group is expensive; merging by
    bytes would put every group in one task. With a tiny minimum partition size
    adaptive execution still merges empty partitions but keeps about one
    partition per core. Previous settings are restored afterwards.
    """
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    }
    return _with_settings(spark, settings)
