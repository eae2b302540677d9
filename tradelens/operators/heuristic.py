"""The rule-based scoring path, for traders that cannot be modelled.

It has its own cleaning (plain numbers, no comma repair, no session bands, no
text rules), same-symbol sequence features, a retrospective pressure score,
self-assessment quality scores, a model-free anomaly score and warnings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens import config
from tradelens.functions.parsing import flag, parse_decimal
from tradelens.operators import cleaning, post_trade, sequence
from tradelens.operators.quantiles import exact_quantiles
from tradelens.sources.workspace import cut_lineage

KEY = ["trader_id", "source_file", "source_row"]

# The columns this module adds, by what they tell about a trade.
ADDED = {
    "score": ["heuristic_score", "heuristic_label", "discipline_score", "execution_score", "risk_management_score"],
    "timing": ["trades_today", "high_frequency_flag", "short_gap_flag"],
    "risk": ["risk_distance", "reward_distance", "realized_distance", "rr_planned", "rr_realized"],
    "behaviour": ["loss_streak_scaled", "pressure", "review_length"],
}

PREPARED_COLUMNS = (
    KEY
    + ["source_row_id", "open_time", "close_time"]
    + config.HEURISTIC_NUMBERS
    + config.LABELS
)


def clean(raw: DataFrame) -> DataFrame:
    """This path's cleaning of deduplicated raw lines, row by row.

    Extra columns (symbol, side, session, reviews, open_date) are kept for the
    later steps of the path.
    """
    df = cleaning.parse_times(raw)
    df = cleaning.coerce_labels(df, yes_no=True)
    return df.withColumns({c: parse_decimal(F.col(c), comma_as_point=False) for c in config.HEURISTIC_NUMBERS})


def add_row_id(df: DataFrame) -> DataFrame:
    """``source_row_id``: ``row_`` and the trade_sequence."""
    return df.withColumn("source_row_id", F.concat(F.lit("row_"), F.col("trade_sequence").cast("string")))


def prepare(raw: DataFrame) -> DataFrame:
    """Cleaned lines with their place in the trader's order as trade_sequence and source_row_id."""
    return add_row_id(sequence.add_trade_sequence(clean(raw))).drop(sequence.DAY)


def add_risk_reward_geometry(df: DataFrame) -> DataFrame:
    """Distances from entry to stop, target and exit, with planned and realised reward-to-risk."""
    entry = F.col("entry_price")
    df = df.withColumns(
        {
            "risk_distance": F.abs(entry - F.col("stop_price")),
            "reward_distance": F.abs(F.col("target_price") - entry),
            "realized_distance": F.abs(F.col("exit_price") - entry),
        }
    )
    positive = F.col("risk_distance") > 0
    return df.withColumns(
        {
            "rr_planned": F.when(positive, F.col("reward_distance") / F.col("risk_distance")),
            "rr_realized": F.when(positive, F.col("realized_distance") / F.col("risk_distance")),
        }
    )


def add_review_length(df: DataFrame) -> DataFrame:
    """Characters in both reviews, untrimmed; missing counts 0."""
    length = F.length(F.coalesce(F.col("short_review"), F.lit(""))) + F.length(
        F.coalesce(F.col("long_review"), F.lit(""))
    )
    return df.withColumn("review_length", length.cast("int"))


def add_symbol_sequence_features(df: DataFrame) -> DataFrame:
    """Same-symbol gaps, risk change without a daily reset, day counter, realised profit, order and streaks.

    Windows span a trader's day at most; what crosses days comes from day summaries.
    """
    df = sequence.with_day_key(df).repartition("trader_id", sequence.DAY)
    df = sequence.add_outcome_duration(df)
    df = sequence.add_day_counts(sequence.add_gaps(df))
    df = sequence.add_realized_pnl_before(df)
    # The rolling mean of this path is over same-symbol gaps.
    df = df.withColumn("gap_min", F.col("symbol_gap_min"))
    df = sequence.add_sequence_across_days(df, previous_risk="__previous_risk")
    df = df.withColumns(
        {
            "first_trade_of_day": F.col("symbol_gap_min").isNull(),
            "risk_change": F.col("risk_pct") - F.col("__previous_risk"),
        }
    )
    return sequence.add_previous_trade(df).drop(
        "gap_min", "session_trade_count_before_trade", "rolling_winrate_5", "rolling_avg_risk_5", "risk_vs_rolling_avg",
        "__previous_risk",
    )


def add_trades_today(df: DataFrame) -> DataFrame:
    """Trades on the same calendar day; null without an open time."""
    same_day = F.count(F.lit(1)).over(Window.partitionBy("trader_id", sequence.DAY))
    return sequence.with_day_key(df).withColumn("trades_today", F.when(F.col("open_time").isNotNull(), same_day))


def add_frequency_flags(df: DataFrame) -> DataFrame:
    """Flags against the trader's own quartiles over trades: short_gap_flag for a symbol_gap_min up
    to the first, high_frequency_flag for trades_today from the third. A flag is added if its measure is there.

    The quartiles are exact, found without gathering a trader's trades in one task.
    """
    flags = {
        "short_gap_flag": ("symbol_gap_min", 0.25, F.col("symbol_gap_min") <= F.col("__short_gap_flag")),
        "high_frequency_flag": ("trades_today", 0.75, F.col("trades_today") >= F.col("__high_frequency_flag")),
    }
    flags = {name: rule for name, rule in flags.items() if rule[0] in df.columns}
    df = cut_lineage(df)
    quartiles = exact_quantiles(
        df,
        ["trader_id"],
        {measure: F.col(measure) for measure, _, _ in flags.values()},
        {f"__{name}": (measure, p) for name, (measure, p, _) in flags.items()},
    )
    df = df.join(cut_lineage(quartiles), "trader_id", "left")
    return df.withColumns({name: flag(holds) for name, (_, _, holds) in flags.items()}).drop(*[f"__{name}" for name in flags])


def add_retrospective_pressure(df: DataFrame) -> DataFrame:
    """Pressure from the same-symbol short gap, busy day, scaled current loss streak and negative day.

    Needs the sequence features and frequency flags of this path.
    """
    longest = df.groupBy("trader_id").agg(F.max("loss_streak").alias("__max_loss_streak"))
    df = df.join(cut_lineage(longest), "trader_id", "left").withColumn(
        "loss_streak_scaled",
        F.col("loss_streak").cast("double")
        / F.greatest(F.coalesce(F.col("__max_loss_streak"), F.lit(0)), F.lit(1)).cast("double"),
    )
    w_short, w_busy, w_streak, w_neg = config.PRESSURE_WEIGHTS
    pressure = (
        F.lit(w_short) * F.col("short_gap_flag")
        + F.lit(w_busy) * F.col("high_frequency_flag")
        + F.lit(w_streak) * F.col("loss_streak_scaled")
        + F.lit(w_neg) * flag(F.col("cum_pnl_today_before_trade") < 0)
    )
    return df.withColumn("pressure", pressure).drop("__max_loss_streak")


def _one_minus(name: str) -> Column:
    return F.lit(1.0) - F.col(name).cast("double")


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _mean_of_known(*terms) -> Column:
    known = F.filter(F.array(*terms), lambda x: x.isNotNull())
    n = F.size(known)
    return F.when(n > 0, F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x) / n)


def add_quality_scores(df: DataFrame) -> DataFrame:
    """Discipline, execution and risk-management scores: means of the known self-assessment terms.

    Needs this path's premature-exit and oversized-risk flags.
    """
    c = F.col
    inv = _one_minus
    return df.withColumns(
        {
            "discipline_score": _mean_of_known(c("stuck_to_plan"), inv("off_plan_trade"), inv("missed_planned_trade")),
            "execution_score": _mean_of_known(
                c("entry_ok"),
                inv("entered_too_soon"),
                inv("entered_too_late"),
                inv("exited_too_soon"),
                inv("exited_too_late"),
                inv("premature_exit_flag"),
            ),
            "risk_management_score": _mean_of_known(
                c("stop_ok"),
                c("target_ok"),
                inv("poor_risk_reward"),
                inv("incorrect_stop"),
                inv("wrong_position_size"),
                inv("oversized_risk_flag"),
            ),
        }
    )


def add_heuristic_score(df: DataFrame) -> DataFrame:
    """Model-free score from six proxies (missing inputs read as 0), clipped to 0..1, and its label.

    Needs duration_min recomputed from the times, risk_reward_geometry and review_length.
    """
    z = _zero_if_null
    score = (
        F.lit(0.20) * flag(z("duration_min") < 2)
        + F.lit(0.20) * flag(z("rr_realized") < 0.5)
        + F.lit(0.15) * flag(z("profit") < 0)
        + F.lit(0.10) * flag(z("review_length") == 0)
        + F.lit(0.15) * flag(z("lots") <= 0)
        + F.lit(0.20) * flag(z("risk_distance") == 0)
    )
    clipped = F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))
    df = df.withColumn("heuristic_score", clipped)
    s = F.col("heuristic_score")
    return df.withColumn(
        "heuristic_label",
        F.when(s <= config.HEURISTIC_NORMAL_MAX, F.lit("Normal"))
        .when(s <= config.HEURISTIC_WARNING_MAX, F.lit("Warning"))
        .otherwise(F.lit("High Risk")),
    )


def proxy_warnings(df: DataFrame) -> DataFrame:
    """One row per trade and warning, in order; a trade with none gets the default message.

    Needs duration_min, rr_realized, profit, review_length and risk_distance.
    """
    w = config.PROXY_WARNINGS
    c = F.col
    messages = F.filter(
        F.array(
            F.when(c("duration_min") < 2, F.lit(w["short_duration"])),
            F.when(c("rr_realized") < 0.5, F.lit(w["low_rr"])),
            F.when(c("profit") < 0, F.lit(w["loss"])),
            F.when(c("review_length") == 0, F.lit(w["no_review"])),
            F.when(c("risk_distance") == 0, F.lit(w["zero_risk"])),
        ),
        lambda m: m.isNotNull(),
    )
    messages = F.when(F.size(messages) > 0, messages).otherwise(F.array(F.lit(w["none"])))
    return df.select(*KEY, F.posexplode(messages).alias("position", "warning")).withColumn(
        "position", F.col("position").cast("int")
    )


def heuristic_features(raw: DataFrame) -> DataFrame:
    """Every column of the rule-based path from deduplicated raw lines."""
    df = add_review_length(add_risk_reward_geometry(clean(raw)))
    df = add_trades_today(add_symbol_sequence_features(df))
    df = add_retrospective_pressure(add_frequency_flags(df))
    df = post_trade.add_move_capture(df)
    df = post_trade.add_risk_and_exit_flags(df)
    df = add_quality_scores(add_row_id(df))
    return add_heuristic_score(df).drop(sequence.DAY)
