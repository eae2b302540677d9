"""Alerts, behaviour patterns, reasons and advice for each scored trade.

All are native column expressions over a feature table that carries drift
scores and flags for the post-trade and live models. Weighted terms are added
in a fixed order so that thresholds compare the same doubles every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens import config
from tradelens.functions.parsing import flag

# The columns this module adds, by what they tell about a trade.
ADDED = {
    "score": [
        "post_trade_alert_level", "live_alert_level", "revenge_like_score", "impulsive_like_score", "fear_like_score",
        "greed_like_score", "stable_like_score", "dominant_pattern", "analysis_reason", "recommendation",
    ]
}

PATTERNS = ["revenge-like", "impulsive-like", "fear-like", "greed-like"]


def _f(name: str) -> Column:
    """A 0/1 flag column with null read as 0, as a double."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _is_one(name: str) -> Column:
    return F.col(name) == 1


def alert_level(score: Column, drift_flag: Column, pressure: Column) -> Column:
    """High Risk, Caution or Normal from a drift score, its flag and the pressure score."""
    return (
        F.when((score >= config.HIGH_RISK_SCORE) | (pressure >= config.HIGH_RISK_PRESSURE), F.lit("High Risk"))
        .when((score >= config.CAUTION_SCORE) | (drift_flag == -1), F.lit("Caution"))
        .otherwise(F.lit("Normal"))
    )


def add_alert_levels(df: DataFrame) -> DataFrame:
    """post_trade_alert_level and live_alert_level."""
    pressure = F.col("behavioral_pressure_score")
    return df.withColumns(
        {
            f"{m}_alert_level": alert_level(F.col(f"{m}_drift_score"), F.col(f"{m}_drift_flag"), pressure)
            for m in ("post_trade", "live")
        }
    )


def add_pattern_scores(df: DataFrame) -> DataFrame:
    """Revenge, impulsive, fear, greed and stable pattern scores."""
    revenge = (
        F.lit(0.35) * _f("prev_trade_lose")
        + F.lit(0.25) * _f("short_interval_flag")
        + F.lit(0.20) * _f("prev_loss_streak_scaled")
        + F.lit(0.20) * _f("risk_jump_flag")
    )
    impulsive = (
        F.lit(0.30) * _f("short_interval_flag")
        + F.lit(0.25) * _f("high_frequency_before_flag")
        + F.lit(0.20) * _f("premature_exit_flag")
        + F.lit(0.15) * flag(F.col("trade_count_today_before_trade") >= 3)
        + F.lit(0.10) * _f("risk_jump_flag")
    )
    fear = (
        F.lit(0.35) * _f("undersized_risk_flag")
        + F.lit(0.30) * _f("premature_exit_flag")
        + F.lit(0.20) * flag(F.col("distance_to_tp_ratio") > 0.5)
        + F.lit(0.15) * _f("prev_trade_lose")
    )
    greed = (
        F.lit(0.30) * flag(F.col("prev_win_streak") >= 2)
        + F.lit(0.25) * _f("risk_jump_flag")
        + F.lit(0.20) * _f("oversized_risk_flag")
        + F.lit(0.15) * _f("high_frequency_before_flag")
        + F.lit(0.10) * flag(F.col("cum_pnl_today_before_trade") > 0)
    )
    df = df.withColumns(
        {
            "revenge_like_score": revenge,
            "impulsive_like_score": impulsive,
            "fear_like_score": fear,
            "greed_like_score": greed,
        }
    )
    stable = (
        F.lit(0.35) * (F.lit(1.0) - F.col("post_trade_drift_score"))
        + F.lit(0.30) * (F.lit(1.0) - _f("behavioral_pressure_score"))
        + F.lit(0.20) * (F.lit(1.0) - F.col("revenge_like_score"))
        + F.lit(0.15) * (F.lit(1.0) - F.col("impulsive_like_score"))
    )
    return df.withColumn("stable_like_score", stable)


def largest_risk_pattern() -> Column:
    """The pattern with the largest of the four risk scores, ties in the order of PATTERNS."""
    scores = [F.col(f"{name.replace('-', '_')}_score") for name in PATTERNS]
    top = F.greatest(*scores)
    return F.coalesce(*[F.when(score == top, F.lit(name)) for score, name in zip(scores, PATTERNS)])


def add_dominant_pattern(df: DataFrame) -> DataFrame:
    """stable-like for calm, unalerted trades; otherwise the largest risk pattern."""
    top = F.greatest(*[F.col(f"{name.replace('-', '_')}_score") for name in PATTERNS])
    calm = (
        (F.col("post_trade_alert_level") == "Normal")
        & (F.col("live_alert_level") == "Normal")
        & (F.col("stable_like_score") >= top)
    )
    return df.withColumn(
        "dominant_pattern",
        F.when(F.coalesce(calm, F.lit(False)), F.lit("stable-like")).otherwise(largest_risk_pattern()),
    )


def add_analysis_reason(df: DataFrame) -> DataFrame:
    """Every applicable reason joined with '; ', or the no-signal text."""
    r = config.REASON_TEXTS
    one = _is_one
    parts = [
        F.when(one("short_interval_flag"), F.lit(r["short_interval"])),
        F.when(one("high_frequency_before_flag"), F.lit(r["high_frequency_before"])),
        F.when(one("risk_jump_flag"), F.lit(r["risk_jump"])),
        F.when(one("premature_exit_flag"), F.lit(r["premature_exit"])),
        F.when(one("poor_rr_flag"), F.lit(r["poor_rr"])),
        F.when(one("oversized_risk_flag"), F.lit(r["oversized"])),
        F.when(one("undersized_risk_flag"), F.lit(r["undersized"])),
        F.when(one("negative_day_flag"), F.lit(r["negative_day"])),
        F.when((F.col("prev_win_streak") >= 2) & one("risk_jump_flag"), F.lit(r["win_streak_risk"])),
        F.when(F.col("post_trade_drift_flag") == -1, F.lit(r["post_trade_signal"])),
        F.when(F.col("live_drift_flag") == -1, F.lit(r["live_signal"])),
    ]
    joined = F.concat_ws("; ", *parts)
    return df.withColumn("analysis_reason", F.when(joined == "", F.lit(r["none"])).otherwise(joined))


def add_recommendation(df: DataFrame) -> DataFrame:
    """One piece of advice from the live alert, the pattern and recent results (first rule that holds)."""
    a = config.ADVICE_TEXTS
    live = F.col("live_alert_level")
    high = live == "High Risk"
    advice = (
        F.when(high & (F.col("negative_day_flag") == 1) & (F.col("prev_loss_streak") >= 2), F.lit(a["stop_for_today"]))
        .when(high & (F.col("dominant_pattern") == "greed-like"), F.lit(a["no_risk_after_wins"]))
        .when(high, F.lit(a["pause"]))
        .when(live == "Caution", F.lit(a["planned_only"]))
        .when((F.col("prev_win_streak") >= 3) & (F.col("behavioral_pressure_score") < 0.35), F.lit(a["stable"]))
        .otherwise(F.lit(a["normal"]))
    )
    return df.withColumn("recommendation", advice)


def add_decisions(df: DataFrame) -> DataFrame:
    """Alerts, patterns, dominant pattern, reasons and advice."""
    df = add_alert_levels(df)
    df = add_pattern_scores(df)
    df = add_dominant_pattern(df)
    df = add_analysis_reason(df)
    return add_recommendation(df)
