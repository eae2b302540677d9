"""Model inputs, quality figures, pattern scores, advice and warnings against plain restatements."""

from __future__ import annotations

import numpy as np
import pytest

from tests.rows import raw_lines
from tradelens import config
from tradelens.operators import decisions, heuristic, preprocess, sequence
from tradelens.sources.workspace import cut_lineage

KEY = ["trader_id", "source_file", "source_row"]


def test_category_encoding(spark):
    """A missing value takes the most frequent one, the smaller of a tie; a column without values is dropped."""
    rows = [(1, "f", 1, "B", "Buy", None), (1, "f", 2, "A", None, None), (1, "f", 3, None, "Buy", None), (2, "f", 1, "Z", "Sell", "NYKZ")]
    df = spark.createDataFrame(rows, "trader_id long, source_file string, source_row long, symbol string, side string, session string")
    found = {(r.trader_id, r.source_row): (r.categories, r.one_hot) for r in preprocess.category_encoding(df).collect()}
    names = ["symbol=A", "symbol=B", "side=Buy"]
    assert found == {
        (1, 1): (names, [0.0, 1.0, 1.0]), (1, 2): (names, [1.0, 0.0, 1.0]), (1, 3): (names, [1.0, 0.0, 1.0]),
        (2, 1): (["symbol=Z", "side=Sell", "session=NYKZ"], [1.0, 1.0, 1.0]),
    }


SIGNALS = [
    "behavioral_pressure_score", "post_trade_drift_score", "live_drift_score", "post_trade_drift_flag", "live_drift_flag",
    "prev_trade_lose", "short_interval_flag", "prev_loss_streak_scaled", "risk_jump_flag", "high_frequency_before_flag",
    "premature_exit_flag", "trade_count_today_before_trade", "undersized_risk_flag", "distance_to_tp_ratio", "prev_win_streak",
    "prev_loss_streak", "oversized_risk_flag", "cum_pnl_today_before_trade", "poor_rr_flag", "negative_day_flag",
]


def _decide(spark, trades):
    rows = [(k, *[float(trade.get(name, 0)) for name in SIGNALS]) for k, trade in enumerate(trades)]
    df = spark.createDataFrame(rows, "k int, " + ", ".join(f"{name} double" for name in SIGNALS))
    return decisions.add_decisions(df).orderBy("k").collect()


def test_pattern_scores_by_hand(spark):
    (trade,) = _decide(spark, [{
        "prev_trade_lose": 1, "short_interval_flag": 1, "prev_loss_streak_scaled": 0.5, "high_frequency_before_flag": 1,
        "premature_exit_flag": 1, "trade_count_today_before_trade": 3, "undersized_risk_flag": 1, "distance_to_tp_ratio": 0.6,
        "prev_win_streak": 2, "cum_pnl_today_before_trade": 5, "post_trade_drift_score": 0.4, "behavioral_pressure_score": 0.5,
    }])
    scores = [trade[f"{name}_like_score"] for name in ("revenge", "impulsive", "fear", "greed", "stable")]
    assert scores == pytest.approx([0.70, 0.90, 1.00, 0.55, 0.435])
    assert trade.dominant_pattern == "fear-like"
    reasons = ["short_interval", "high_frequency_before", "premature_exit", "undersized"]
    assert trade.analysis_reason == "; ".join(config.REASON_TEXTS[name] for name in reasons)


def test_every_piece_of_advice(spark):
    high = {"live_drift_score": 0.9}
    trades = {
        "stop_for_today": high | {"negative_day_flag": 1, "prev_loss_streak": 2},
        "no_risk_after_wins": high | {"prev_win_streak": 2, "risk_jump_flag": 1, "oversized_risk_flag": 1},
        "pause": high | {"negative_day_flag": 1, "prev_loss_streak": 1},
        "planned_only": {"live_drift_score": 0.65},
        "stable": {"prev_win_streak": 3, "behavioral_pressure_score": 0.1},
        "normal": {"prev_win_streak": 2},
    }
    found = [r.recommendation for r in _decide(spark, list(trades.values()))]
    assert found == [config.ADVICE_TEXTS[name] for name in trades]


def test_proxy_warnings(spark):
    good = {"open_time": "2025-01-02 09:00:00", "close_time": "2025-01-02 10:00:00", "entry_price": "10", "stop_price": "9", "exit_price": "12", "profit": "5", "short_review": "ok"}
    bad = good | {"close_time": "2025-01-02 09:01:00", "exit_price": "10.1", "profit": "-1", "short_review": None}
    lines = raw_lines(spark, [good, bad, good | {"stop_price": "10"}])
    df = heuristic.add_review_length(heuristic.add_risk_reward_geometry(sequence.add_outcome_duration(heuristic.clean(lines))))
    found = {}
    for r in heuristic.proxy_warnings(df).orderBy("source_row", "position").collect():
        found.setdefault(r.source_row, []).append(r.warning)
    names = {2: ["none"], 3: ["short_duration", "low_rr", "loss", "no_review"], 4: ["zero_risk"]}
    assert found == {row: [config.PROXY_WARNINGS[n] for n in expected] for row, expected in names.items()}
