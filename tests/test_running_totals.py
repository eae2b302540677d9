"""Ranks, running totals and what builds on them against plain recounts."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tests.rows import raw_lines
from tradelens.operators import exposure
from tradelens.operators.cleaning import type_journal


def test_positions_open_at_the_same_instants(spark):
    """A close at the instant of an opening still counts; trades that end before they begin never do."""
    times = [("09:00", "10:00", "1"), ("10:00", "10:00", "2"), ("10:00", "12:00", None), ("11:00", "10:30", "4"), ("12:00", None, "8"), (None, "12:00", "9")]
    lines = [
        {"symbol": "EURUSD", "open_time": o and f"2025-01-02 {o}:00", "close_time": c and f"2025-01-02 {c}:00", "risk_pct": r}
        for o, c, r in times
    ]
    rows = exposure.open_exposure(type_journal(raw_lines(spark, lines))).orderBy("source_row").collect()
    assert [r.open_positions for r in rows] == [0, 1, 1, 1, 1, 0]
    assert [r.open_same_symbol for r in rows] == [0, 1, 1, 1, 1, 0]
    assert [r.open_risk_pct for r in rows] == [0, 1, 1, 0, 0, 0]
