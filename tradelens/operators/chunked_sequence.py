"""Sequence features of accounts of any size, from partial results per chunk and day.

A trader's order is cut into chunks of a given number of trades, wherever the cuts fall:
one busy day, or all trades without a date, may span many of them. Everything is worked out
inside chunks first. What a day's later chunks need from its earlier ones (counts, the last
trade, the last trade of a symbol) is a small table with a row per chunk and day, summed up in chunk
order; runs and the five previous trades are carried from chunk to chunk likewise.

The results equal those of ``sequence.add_sequence_features``, which is simpler and keeps a
trader's day in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.parsing import minutes_between
from tradelens.operators import sequence
from tradelens.operators.sequence import DAY
from tradelens.sources.journal import LINE_KEY
from tradelens.sources.workspace import cut_lineage

CHUNK = "__chunk"
CHUNK_ROWS = 500_000


def _in_chunks(df: DataFrame, order: list[Column | str], rows: int) -> DataFrame:
    """Number the chunks of an order. Ranges are drawn by sampling, so the result is written once."""
    parts = math.ceil(df.count() / rows) or 1
    return cut_lineage(df.repartitionByRange(parts, *order).withColumn(CHUNK, F.spark_partition_id()))


def _carried(df: DataFrame, keys: list[str], partial: Column, combine: Callable[[str], Column]) -> DataFrame:
    """``carried``: the combined partial results of earlier chunks, where a group of ``keys`` began in one."""
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*keys, CHUNK).agg(partial.alias("__partial"))
    return cut_lineage(
        parts.select(*keys, CHUNK, combine("__partial").over(earlier).alias("carried")).where("carried is not null")
    )


def _with_carried(
    df: DataFrame, keys: list[str], partial: Column, combine: Callable[[str], Column], inside: Column, name: str
) -> DataFrame:
    """Add ``inside`` (a column that may use ``carried``) as ``name``."""
    df = df.join(_carried(df, keys, partial, combine), [*keys, CHUNK], "left")
    return df.withColumn(name, inside).drop("carried")


def _earlier_count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys, CHUNK).orderBy(*sequence.trade_order())) - 1
    count = (place + F.coalesce("carried", F.lit(0))).cast("int")
    dated = F.when(F.col("open_date").isNotNull(), count)
    return _with_carried(df, keys, F.count(F.lit(1)), F.sum, dated, name)


def _previous(df: DataFrame, keys: list[str], columns: list[str], name: str) -> DataFrame:
    """The previous trade with equal keys, as a struct of ``columns``; null on undated trades."""
    order = Window.partitionBy(*keys, CHUNK).orderBy(*sequence.trade_order())
    trade = F.struct(*columns)
    last = F.max_by(trade, F.struct("open_time", "source_file", "source_row"))
    previous = F.when(F.col("open_date").isNotNull(), F.coalesce(F.lag(trade).over(order), F.col("carried")))
    return _with_carried(df, keys, last, F.last, previous, name)


def _realized_before(df: DataFrame, rows: int) -> DataFrame:
    """Profit of the day's trades that closed strictly before each dated trade opened, by line."""
    known = df.where(F.col("open_date").isNotNull()).select(*LINE_KEY, DAY, "open_time", "close_time", "profit")
    opened = known.select(*LINE_KEY, DAY, F.col("open_time").alias("time"), F.lit(0).alias("kind"), F.lit(0.0).alias("amount"))
    closed = known.where(F.col("close_time").isNotNull()).select(
        *LINE_KEY, DAY, F.col("close_time").alias("time"), F.lit(1).alias("kind"), F.coalesce("profit", F.lit(0.0)).alias("amount")
    )
    keys = ["trader_id", DAY]
    # Opens come before closes of the same instant, so they don't count them.
    events = _in_chunks(opened.unionByName(closed), [*keys, "time", "kind"], rows)
    running = Window.partitionBy(*keys, CHUNK).orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("amount").over(running) + F.coalesce("carried", F.lit(0.0))
    name = "cum_pnl_today_before_trade"
    return _with_carried(events, keys, F.sum("amount"), F.sum, total, name).where("kind = 0").select(*LINE_KEY, name)


def add_sequence_in_chunks(typed: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every sequence feature of a typed journal, with at most about ``chunk_rows`` trades in one task."""
    df = sequence.add_outcome_duration(sequence.with_day_key(typed))
    df = _in_chunks(df, ["trader_id", *sequence.trade_order()], chunk_rows)
    day = ["trader_id", DAY]
    df = _earlier_count(df, day, "trade_count_today_before_trade")
    df = _earlier_count(df, [*day, "session"], "session_trade_count_before_trade")
    df = _previous(df, day, ["open_time", "risk_pct"], "__before")
    df = _previous(df, [*day, "symbol"], ["open_time"], "__before_symbol")
    df = df.withColumns(
        {
            "gap_min": minutes_between(F.col("__before.open_time"), F.col("open_time")),
            "symbol_gap_min": F.when(
                F.col("symbol").isNotNull(), minutes_between(F.col("__before_symbol.open_time"), F.col("open_time"))
            ),
            "risk_change": F.col("risk_pct") - F.col("__before.risk_pct"),
        }
    ).withColumn("first_trade_of_day", F.col("gap_min").isNull())
    df = sequence.add_sequence_across_days(df.drop("__before", "__before_symbol"), CHUNK)
    df = _previous(cut_lineage(df), day, ["win_streak", "loss_streak", "is_loss"], "__before")
    df = df.withColumns(
        {
            name: F.coalesce(F.col(f"__before.{column}"), F.lit(0)).cast("int")
            for name, column in (
                ("prev_win_streak", "win_streak"),
                ("prev_loss_streak", "loss_streak"),
                ("prev_trade_lose", "is_loss"),
            )
        }
    )
    name = "cum_pnl_today_before_trade"
    return (
        df.join(_realized_before(df, chunk_rows), LINE_KEY, "left")
        .withColumn(name, F.coalesce(name, F.lit(0.0)))
        .drop(CHUNK, DAY, "__before")
    )
