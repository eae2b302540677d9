"""Completed-trade features: price moves, exit proximity, risk-size and exit flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.parsing import flag
from tradelens.operators.quantiles import exact_quantiles
from tradelens.sources.workspace import cut_lineage


# The columns this module adds, by what they tell about a trade.
ADDED = {
    "risk": ["oversized_risk_flag", "undersized_risk_flag", "poor_rr_flag", "risk_jump_flag"],
    "behaviour": [
        "planned_move", "captured_move", "captured_ratio", "tp_distance_abs", "sl_distance_abs", "close_to_tp", "close_to_sl",
        "distance_to_tp_ratio", "manual_close_flag", "premature_exit_flag", "rapid_reentry_flag",
    ],
}


def add_move_capture(df: DataFrame) -> DataFrame:
    """Planned and captured moves, exit distances to target and stop, manual-close flag.

    Moves are unsigned, and the stop tolerance uses the target distance.
    """
    entry, exit_, target, stop = (F.col(c) for c in ("entry_price", "exit_price", "target_price", "stop_price"))
    df = df.withColumns(
        {
            "planned_move": F.abs(target - entry),
            "captured_move": F.abs(exit_ - entry),
            "tp_distance_abs": F.abs(target - exit_),
            "sl_distance_abs": F.abs(stop - exit_),
        }
    )
    planned = F.col("planned_move")
    tolerance = F.lit(0.05) * planned
    df = df.withColumns(
        {
            "captured_ratio": F.when(planned != 0, F.col("captured_move") / planned),
            "close_to_tp": F.coalesce(F.col("tp_distance_abs") <= tolerance, F.lit(False)),
            "close_to_sl": F.coalesce(F.col("sl_distance_abs") <= tolerance, F.lit(False)),
            "distance_to_tp_ratio": F.when(planned != 0, F.col("tp_distance_abs") / planned),
        }
    )
    return df.withColumn("manual_close_flag", flag(~F.col("close_to_tp") & ~F.col("close_to_sl")))


def add_risk_quartiles(df: DataFrame) -> DataFrame:
    """Per trader q25 and q75 of risk_pct and q33 of duration_min (exact, linear), joined back on trader_id."""
    quartiles = exact_quantiles(
        df,
        ["trader_id"],
        {"risk": F.col("risk_pct"), "duration": F.col("duration_min")},
        {"risk_q25": ("risk", 0.25), "risk_q75": ("risk", 0.75), "duration_q33": ("duration", 0.33)},
    )
    return df.join(cut_lineage(quartiles), "trader_id", "left")


def judge_risk_and_exit(df: DataFrame) -> DataFrame:
    """oversized / undersized risk flags and the premature-exit flag.

    Needs move capture, duration and the trader's thresholds risk_q25, risk_q75 and
    duration_q33 as columns; a missing threshold leaves its flag at 0.
    """
    return df.withColumns(
        {
            "oversized_risk_flag": flag(F.col("risk_pct") > F.col("risk_q75")),
            "undersized_risk_flag": flag(F.col("risk_pct") < F.col("risk_q25")),
            "premature_exit_flag": flag(
                (F.col("manual_close_flag") == 1)
                & (F.col("captured_ratio") < 0.33)
                & (F.col("duration_min") <= F.col("duration_q33"))
                & (F.col("profit") > 0)
            ),
        }
    )


def add_risk_and_exit_flags(df: DataFrame) -> DataFrame:
    """The risk and exit flags of every trade against its trader's whole history."""
    return judge_risk_and_exit(add_risk_quartiles(df)).drop("risk_q25", "risk_q75", "duration_q33")


def add_post_trade_flags(df: DataFrame) -> DataFrame:
    """Low realised R, sudden risk increase, rapid re-entry (needs pressure and gap features)."""
    return df.withColumns(
        {
            "poor_rr_flag": flag(F.col("r_multiple") < 1.5),
            "risk_jump_flag": flag(F.col("risk_change") > 0.15),
            "rapid_reentry_flag": flag((F.col("short_interval_flag") == 1) & ~F.col("first_trade_of_day")),
        }
    )


def add_post_trade_features(df: DataFrame) -> DataFrame:
    """All completed-trade features on top of the chronological features."""
    df = add_move_capture(df)
    df = add_risk_and_exit_flags(df)
    return add_post_trade_flags(df)
