"""Sequence features of each trader's journal: order, gaps, day counters,
realised profit before a trade, streaks, rolling means and behavioural pressure.

A trader's trades are ordered by open time (missing last), then source file and
sheet line. A "day" is (trader_id, open_date); undated trades form one last day.

The journal is hash-partitioned by (trader_id, day), so even an account with a
large share of all rows is spread over its days. Everything scoped to a day is
a window on that partitioning. What crosses days (position in the trader's
order, win and loss runs, the five previous trades) comes from a small
per-day summary scanned per trader and joined back, and the per-trader
thresholds are grouped aggregates joined back at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens import config
from tradelens.functions.parsing import flag, minutes_between
from tradelens.operators.quantiles import exact_quantiles
from tradelens.sources.workspace import cut_lineage, join_growing

# The columns this module adds, by what they tell about a trade.
ADDED = {
    "timing": [
        "trade_sequence", "duration_min", "gap_min", "symbol_gap_min", "first_trade_of_day",
        "trade_count_today_before_trade", "session_trade_count_before_trade", "rolling_avg_interval_5",
        "short_interval_flag", "high_frequency_before_flag",
    ],
    "risk": ["risk_change", "rolling_avg_risk_5", "risk_vs_rolling_avg"],
    "behaviour": [
        "result", "cum_pnl_today_before_trade", "negative_day_flag", "win_streak", "loss_streak", "prev_win_streak",
        "prev_loss_streak", "prev_loss_streak_scaled", "prev_trade_lose", "rolling_winrate_5", "behavioral_pressure_score",
    ],
}

# Day key: the open date, with undated trades on a day after every real one.
DAY = "__day"
UNDATED_DAY = dt.date(9999, 12, 31)


def with_day_key(df: DataFrame) -> DataFrame:
    """Add the day key used to partition per-day windows (kept if already present)."""
    if DAY in df.columns:
        return df
    return df.withColumn(DAY, F.coalesce(F.col("open_date"), F.lit(UNDATED_DAY)))


def trade_order() -> list:
    """A trader's trade order: open time ascending with missing last, then file and sheet line."""
    return [F.col("open_time").asc_nulls_last(), F.col("source_file").asc(), F.col("source_row").asc()]


def day_window(*extra: str) -> Window:
    """Per trader-day (needs the day key), in trade order."""
    return Window.partitionBy("trader_id", DAY, *extra).orderBy(*trade_order())


def _dated(value: Column, default=None) -> Column:
    """The value on dated rows; the default (null unless given) on rows without an open date."""
    fallback = F.lit(default) if default is not None else F.lit(None)
    return F.when(F.col("open_date").isNotNull(), value).otherwise(fallback)


def add_trade_sequence(df: DataFrame) -> DataFrame:
    """trade_sequence: 1-based rank in the trader's order, from ranks within days and the sizes of earlier days."""
    df = cut_lineage(with_day_key(df))
    earlier = Window.partitionBy("trader_id").orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy("trader_id", DAY).agg(F.count(F.lit(1)).alias("__n"))
    days = days.select("trader_id", DAY, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    rank = F.row_number().over(day_window()) + F.col("__before")
    return join_growing(df, days, ["trader_id", DAY]).withColumn("trade_sequence", rank.cast("int")).drop("__before")


def add_outcome_duration(df: DataFrame) -> DataFrame:
    """duration_min (recomputed from the times), is_win, is_loss and result."""
    profit = F.col("profit")
    return df.withColumns(
        {
            "duration_min": minutes_between(F.col("open_time"), F.col("close_time")),
            "is_win": flag(profit > 0),
            "is_loss": flag(profit < 0),
            "result": F.when(profit > 0, F.lit("Win")).when(profit < 0, F.lit("Lose")).otherwise(F.lit("Draw")),
        }
    )


def add_gaps(df: DataFrame) -> DataFrame:
    """gap_min and symbol_gap_min (minutes since the previous open that day) and first_trade_of_day."""
    df = with_day_key(df)
    wd = day_window()
    ws = day_window("symbol")
    return df.withColumns(
        {
            "gap_min": _dated(minutes_between(F.lag("open_time").over(wd), F.col("open_time"))),
            "symbol_gap_min": F.when(
                F.col("symbol").isNotNull() & F.col("open_date").isNotNull(),
                minutes_between(F.lag("open_time").over(ws), F.col("open_time")),
            ),
        }
    ).withColumn("first_trade_of_day", F.col("gap_min").isNull())


def add_day_counts(df: DataFrame) -> DataFrame:
    """Trades opened earlier that day, overall and within the same session."""
    df = with_day_key(df)
    return df.withColumns(
        {
            "trade_count_today_before_trade": _dated(F.row_number().over(day_window()) - 1).cast("int"),
            "session_trade_count_before_trade": _dated(
                F.row_number().over(day_window("session")) - 1
            ).cast("int"),
        }
    )


def add_realized_pnl_before(df: DataFrame) -> DataFrame:
    """cum_pnl_today_before_trade: profit of the day's trades that closed strictly before this open.

    An as-of aggregate without a self-join: each trade emits an "open" event and,
    when it has a close time, a "close" event carrying its profit (null as 0).
    A running sum over the trader-day by time, with opens ordered before closes
    at equal instants, gives at each open the profit closed strictly earlier.
    Events are exploded from the row itself, so the journal is read once.
    """
    df = with_day_key(df)
    dated = F.col("open_date").isNotNull() & F.col("open_time").isNotNull()
    open_event = F.struct(F.col("open_time").alias("t"), F.lit(0).alias("kind"), F.lit(0.0).alias("amount"))
    close_event = F.when(
        F.col("close_time").isNotNull() & dated,
        F.struct(
            F.col("close_time").alias("t"),
            F.lit(1).alias("kind"),
            F.coalesce(F.col("profit"), F.lit(0.0)).alias("amount"),
        ),
    )
    events = df.withColumn("__event", F.explode(F.filter(F.array(open_event, close_event), lambda e: e.isNotNull())))
    w = (
        Window.partitionBy("trader_id", DAY)
        .orderBy(F.col("__event.t"), F.col("__event.kind"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Equal open instants share a running sum, which is right since opens add nothing.
    cum = F.sum(F.col("__event.amount")).over(w)
    out = events.withColumn("cum_pnl_today_before_trade", F.when(dated, cum).otherwise(F.lit(0.0)))
    return out.where(F.col("__event.kind") == 0).drop("__event")


def add_risk_change(df: DataFrame) -> DataFrame:
    """risk_change: risk minus the previous trade's that day."""
    df = with_day_key(df)
    return df.withColumn("risk_change", _dated(F.col("risk_pct") - F.lag("risk_pct").over(day_window())))


def add_pressure_thresholds(df: DataFrame) -> DataFrame:
    """Per trader: gap_q25, day_count_q75 and max_prev_loss_streak.

    Exact quantiles computed without gathering a trader's values in one task. They are
    written before they are joined back, so that Spark can split a very large account's
    rows in the join.
    """
    quantiles = exact_quantiles(
        df,
        ["trader_id"],
        {"gap": F.col("gap_min"), "count": F.col("trade_count_today_before_trade")},
        {"gap_q25": ("gap", 0.25), "day_count_q75": ("count", 0.75)},
    )
    longest = df.groupBy("trader_id").agg(F.max("prev_loss_streak").alias("max_prev_loss_streak"))
    return df.join(cut_lineage(quantiles.join(longest, "trader_id")), "trader_id", "left")


def judge_pressure(df: DataFrame) -> DataFrame:
    """Short-gap, busy-day, scaled loss-streak and negative-day components and their weighted sum.

    Needs the trader's pressure thresholds as columns; a missing one leaves its flag at 0.
    """
    w_short, w_busy, w_streak, w_neg = config.PRESSURE_WEIGHTS
    df = df.withColumns(
        {
            "short_interval_flag": flag(F.col("gap_min") <= F.col("gap_q25")),
            "high_frequency_before_flag": flag(F.col("trade_count_today_before_trade") >= F.col("day_count_q75")),
            "prev_loss_streak_scaled": F.col("prev_loss_streak").cast("double")
            / F.greatest(F.coalesce(F.col("max_prev_loss_streak"), F.lit(0)), F.lit(1)).cast("double"),
            "negative_day_flag": flag(F.col("cum_pnl_today_before_trade") < 0),
        }
    )
    score = (
        F.lit(w_short) * F.col("short_interval_flag")
        + F.lit(w_busy) * F.col("high_frequency_before_flag")
        + F.lit(w_streak) * F.col("prev_loss_streak_scaled")
        + F.lit(w_neg) * F.col("negative_day_flag")
    )
    return df.withColumn("behavioral_pressure_score", score)


def add_pressure(df: DataFrame) -> DataFrame:
    """The pressure components and score of every trade against its trader's whole history."""
    return judge_pressure(add_pressure_thresholds(df)).drop("gap_q25", "day_count_q75", "max_prev_loss_streak")


_CARRY = ["__pos", "is_win", "gap_min", "risk_pct"]


def _carry_item() -> Column:
    return F.struct(
        F.col("__pos").cast("int").alias("pos"),
        F.col("is_win").cast("int").alias("is_win"),
        F.col("gap_min").cast("double").alias("gap_min"),
        F.col("risk_pct").cast("double").alias("risk_pct"),
    )


def _last_five(items: Column) -> Column:
    return F.slice(items, F.greatest(F.size(items) - 4, F.lit(1)), 5)


def _mean_of(items: Column, field: str) -> Column:
    values = F.filter(F.transform(items, lambda e: e[field].cast("double")), lambda v: v.isNotNull())
    n = F.size(values)
    return F.when(n > 0, F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / n)


def add_sequence_across_days(df: DataFrame, block: str = DAY, previous_risk: str | None = None) -> DataFrame:
    """trade_sequence, win/loss runs and the five-previous-trade means, without a per-trader window.

    ``block`` names the column that cuts a trader's order into consecutive parts: days, or
    smaller ones. Within each part: position, runs of equal results and up to five
    previous trades. A per-day summary (size, first and last result, leading and
    trailing run lengths, last five trades) is scanned per trader in day order
    to get each day's offset in the trader's order, the run carried in from
    earlier days and the trades carried into its five-trade frame; the summary
    is joined back on (trader_id, part). ``previous_risk`` names a column for the risk_pct
    of the trade just before, on whatever day it was; without a name there is none.
    """
    df = with_day_key(df)
    whole_day = Window.partitionBy("trader_id", block)
    wd = whole_day.orderBy(*trade_order())
    df = df.withColumns({"__pos": F.row_number().over(wd), "__n_day": F.count(F.lit(1)).over(whole_day)})
    prev = F.lag("result").over(wd)
    df = df.withColumn("__start", F.when(prev.isNull() | (prev != F.col("result")), F.col("__pos")))
    df = df.withColumn(
        "__run_start", F.max("__start").over(wd.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    df = df.withColumns(
        {
            "__run_pos": F.col("__pos") - F.col("__run_start") + 1,
            "__prev_in_day": F.collect_list(_carry_item()).over(wd.rowsBetween(-5, -1)),
        }
    )
    # The per-day summary and the rows both come from here: materialise once so
    # the journal is not read and typed again for each branch.
    df = cut_lineage(df)

    days = df.groupBy("trader_id", block).agg(
        F.count(F.lit(1)).alias("__d_n"),
        F.min_by("result", "__pos").alias("__d_first"),
        F.max_by("result", "__pos").alias("__d_last"),
        F.count_if(F.col("__run_start") == 1).alias("__d_lead"),
        F.max_by("__run_pos", "__pos").alias("__d_tail"),
        F.array_sort(F.collect_list(F.when(F.col("__pos") > F.col("__n_day") - 5, _carry_item()))).alias("__d_tail5"),
    )
    by_day = Window.partitionBy("trader_id").orderBy(block)
    days = days.withColumns(
        {
            "__d_offset": F.coalesce(
                F.sum("__d_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "__d_prev_last": F.lag("__d_last").over(by_day),
        }
    )
    # Where the run that ends a day starts, in the trader's order: inside the day
    # unless the whole day is one run continuing the previous day's last run.
    candidate = F.when(
        F.col("__d_lead") != F.col("__d_n"), F.col("__d_offset") + F.col("__d_n") - F.col("__d_tail") + 1
    ).when(F.col("__d_prev_last").isNull() | (F.col("__d_prev_last") != F.col("__d_first")), F.col("__d_offset") + 1)
    days = days.withColumn("__d_cand", candidate).withColumn(
        "__d_tail_start", F.max("__d_cand").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    days = days.withColumns(
        {
            "__d_carry_start": F.lag("__d_tail_start").over(by_day),
            "__d_carry5": _last_five(F.flatten(F.collect_list("__d_tail5").over(by_day.rowsBetween(-5, -1)))),
        }
    ).select("trader_id", block, "__d_offset", "__d_prev_last", "__d_first", "__d_carry_start", "__d_carry5")

    df = join_growing(df, days, ["trader_id", block])
    seq = (F.col("__d_offset") + F.col("__pos")).cast("int")
    continues = (
        (F.col("__run_start") == 1) & F.col("__d_prev_last").isNotNull() & (F.col("__d_prev_last") == F.col("__d_first"))
    )
    run = F.when(continues, seq - F.col("__d_carry_start") + 1).otherwise(F.col("__run_pos")).cast("int")
    frame = _last_five(F.concat(F.coalesce(F.col("__d_carry5"), F.array()), F.col("__prev_in_day")))
    df = df.withColumns(
        {
            "trade_sequence": seq,
            "win_streak": F.when(F.col("result") == "Win", run).otherwise(F.lit(0)),
            "loss_streak": F.when(F.col("result") == "Lose", run).otherwise(F.lit(0)),
            "__frame": frame,
        }
    )
    df = df.withColumns(
        {
            "rolling_winrate_5": _mean_of(F.col("__frame"), "is_win"),
            "rolling_avg_interval_5": _mean_of(F.col("__frame"), "gap_min"),
            "rolling_avg_risk_5": _mean_of(F.col("__frame"), "risk_pct"),
        }
    ).withColumn("risk_vs_rolling_avg", F.try_divide(F.col("risk_pct"), F.col("rolling_avg_risk_5")))
    if previous_risk:
        df = df.withColumn(previous_risk, F.try_element_at("__frame", F.lit(-1))["risk_pct"])
    return df.drop(
        "__pos", "__n_day", "__start", "__run_start", "__run_pos", "__prev_in_day", "__frame",
        "__d_offset", "__d_prev_last", "__d_first", "__d_carry_start", "__d_carry5",
    )


def add_previous_trade(df: DataFrame) -> DataFrame:
    """The previous trade's runs that day and whether it lost (0 on a day's first trade and undated rows)."""
    df = with_day_key(df)
    wd = day_window()
    return df.withColumns(
        {
            "prev_win_streak": _dated(F.lag("win_streak", 1, 0).over(wd), 0).cast("int"),
            "prev_loss_streak": _dated(F.lag("loss_streak", 1, 0).over(wd), 0).cast("int"),
            "prev_trade_lose": _dated(F.lag("is_loss", 1, 0).over(wd), 0).cast("int"),
        }
    )


def add_sequence_features(typed: DataFrame) -> DataFrame:
    """Every per-day and cross-day sequence feature, on one (trader_id, day) partitioning."""
    df = with_day_key(typed).repartition("trader_id", DAY)
    df = add_outcome_duration(df)
    df = add_gaps(df)
    df = add_day_counts(df)
    df = add_realized_pnl_before(df)
    df = add_risk_change(df)
    df = add_sequence_across_days(df)
    return add_previous_trade(df)


def add_chronological_features(typed: DataFrame) -> DataFrame:
    """All sequence, streak, rolling and pressure features of a typed journal."""
    return add_pressure(add_sequence_features(typed)).drop(DAY)
