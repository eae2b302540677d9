"""The eight-trade journal worked by hand, and laws of the sequence features."""

from __future__ import annotations

import pytest

from tests.rows import raw_lines
from tradelens.operators.cleaning import type_journal
from tradelens.operators.sequence import add_chronological_features

EIGHT = [
    ("EURUSD", "2025-10-31 09:00", "2025-10-31 09:30", "-50", "0.50"),
    ("EURUSD", "2025-10-31 09:30", "2025-10-31 11:00", "-25", "0.75"),
    ("XAUUSD", "2025-10-31 09:40", "2025-10-31 09:45", "-10", "1.00"),
    ("EURUSD", "2025-10-31 12:00", "2025-10-31 12:20", "100", "1.00"),
    ("XAUUSD", "2025-11-03 09:00", "2025-11-03 09:10", "40", "0.25"),
    ("XAUUSD", "2025-11-03 10:00", "2025-11-03 10:50", "20", "0.50"),
    ("EURUSD", "2025-11-03 10:05", "2025-11-03 10:06", "0", None),
    ("EURUSD", "2025-11-03 16:00", "2025-11-03 17:00", "-30", "1.50"),
]

# Expected per trade: session, gap, symbol gap, day count, realised profit before,
# win streak, loss streak, prev win, prev loss, risk change, rolling win rate,
# rolling interval, short-interval flag, busy-day flag, pressure.
EXPECTED = [
    ("LOCKZ", None, None, 0, 0.0, 0, 1, 0, 0, None, None, None, 0, 0, 0.0),
    ("LOCKZ", 30.0, 30.0, 1, 0.0, 0, 2, 0, 1, 0.25, 0.0, None, 0, 0, 0.0833),
    ("LOCKZ", 10.0, None, 2, -50.0, 0, 3, 0, 2, 0.25, 0.0, 30.0, 1, 0, 0.6667),
    ("London Launch", 140.0, 150.0, 3, -85.0, 1, 0, 0, 3, 0.0, 0.0, 20.0, 0, 1, 0.70),
    ("Other", None, None, 0, 0.0, 2, 0, 0, 0, None, 0.25, 60.0, 0, 0, 0.0),
    ("LOCKZ", 60.0, 60.0, 1, 40.0, 3, 0, 2, 0, 0.25, 0.4, 60.0, 0, 0, 0.0),
    ("LOCKZ", 5.0, None, 2, 40.0, 0, 0, 3, 0, None, 0.6, 60.0, 1, 0, 0.30),
    ("NYKZ", 355.0, 355.0, 3, 60.0, 0, 1, 0, 0, None, 0.6, 53.75, 0, 1, 0.25),
]

COLUMNS = [
    "session",
    "gap_min",
    "symbol_gap_min",
    "trade_count_today_before_trade",
    "cum_pnl_today_before_trade",
    "win_streak",
    "loss_streak",
    "prev_win_streak",
    "prev_loss_streak",
    "risk_change",
    "rolling_winrate_5",
    "rolling_avg_interval_5",
    "short_interval_flag",
    "high_frequency_before_flag",
    "behavioral_pressure_score",
]


def _eight(spark):
    rows = [
        {"symbol": s, "open_time": o, "close_time": c, "profit": p, "risk_pct": r, "side": "Buy"}
        for s, o, c, p, r in EIGHT
    ]
    return raw_lines(spark, rows)


def test_eight_trades_by_hand(spark):
    out = add_chronological_features(type_journal(_eight(spark))).orderBy("trade_sequence").collect()
    assert [r.trade_sequence for r in out] == list(range(1, 9))
    for row, expected in zip(out, EXPECTED):
        for col, want in zip(COLUMNS, expected):
            got = row[col]
            if want is None or got is None:
                assert got == want, (row.trade_sequence, col, got, want)
            elif isinstance(want, float):
                assert got == pytest.approx(want, abs=1e-4), (row.trade_sequence, col, got, want)
            else:
                assert got == want, (row.trade_sequence, col, got, want)


def test_results_ignore_row_order_and_partitioning(spark):
    raw = _eight(spark)
    a = add_chronological_features(type_journal(raw)).orderBy("source_row").collect()
    b = add_chronological_features(type_journal(raw.repartition(5).orderBy("profit"))).orderBy("source_row").collect()
    assert a == b


def test_adding_a_trader_changes_no_other_trader(spark):
    one = raw_lines(spark, [{"open_time": "2025-01-02 10:00", "profit": "5"}], trader_id=2, source_file="other.xlsx")
    alone = add_chronological_features(type_journal(_eight(spark))).orderBy("source_row").collect()
    both = (
        add_chronological_features(type_journal(_eight(spark).unionByName(one)))
        .where("trader_id = 1")
        .orderBy("source_row")
        .collect()
    )
    assert alone == both


def test_undated_trades_come_last_with_zero_counters(spark):
    rows = [{"open_time": "TBD", "profit": "-5"}, {"open_time": "2025-01-02 10:00", "profit": "5"}]
    out = add_chronological_features(type_journal(raw_lines(spark, rows))).orderBy("trade_sequence").collect()
    undated = out[-1]
    assert undated.source_row == 2
    assert undated.gap_min is None and undated.trade_count_today_before_trade is None
    assert undated.cum_pnl_today_before_trade == 0.0
    assert undated.prev_win_streak == 0 and undated.prev_trade_lose == 0
