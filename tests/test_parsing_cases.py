"""Edge cases of cell parsing, sessions, reviews and text rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import raw_lines
from tradelens.functions import parsing as P
from tradelens.functions.text import normalize_text
from tradelens.operators import labels
from tradelens.operators.cleaning import type_journal


def _values(spark, column_expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(column_expr(F.col("v"))).collect()]


def test_strict_labels(spark):
    got = _values(spark, lambda c: P.coerce_label(c, yes_no=False), ["TRUE", "False", "2", "Yes", "true", " 1.0 ", "-1"])
    assert got == [1.0, 0.0, 2.0, None, None, 1.0, -1.0]


def test_yes_no_labels(spark):
    got = _values(spark, P.coerce_label, ["Yes", "no", "YES", " Yes ", "y", "Evet", "?", "", None])
    assert got == [1.0, 0.0, 1.0, None, None, None, None, None, None]


def test_money_cells(spark):
    got = _values(spark, P.parse_decimal, ["1,5", "1,234", "1.234,5", "5%", "", "42,512.5", "inf", "nan", "-", "$120", "1e3"])
    assert got == [1.5, 1.234, None, None, None, None, None, None, None, None, 1000.0]


def test_time_cells(spark):
    got = _values(
        spark,
        P.parse_timestamp,
        [
            "2025-10-03 11:03",
            "2025-10-03T11:03:43.25",
            "2025.10.03 11:03:43",
            "03.10.2025 11:03",
            "2025-10-03",
            "31.02.2026 10:00",
            "TBD",
            "",
        ],
    )
    assert got[:5] == [
        dt.datetime(2025, 10, 3, 11, 3),
        dt.datetime(2025, 10, 3, 11, 3, 43, 250000),
        dt.datetime(2025, 10, 3, 11, 3, 43),
        dt.datetime(2025, 10, 3, 11, 3),
        dt.datetime(2025, 10, 3),
    ]
    assert got[5:] == [None, None, None]


def test_sessions_around_the_clock_change(spark):
    rows = [
        {"open_time": "2025-11-01 12:00"},
        {"open_time": "2025-11-02 12:00"},
        {"open_time": "2025-11-02 22:00", "session": "Asia"},
        {"open_time": "2025-11-02 22:00", "session": "Interval - 2"},
        {"open_time": "2025-11-02 22:00"},
        {"open_time": "junk", "session": " nykz"},
    ]
    out = type_journal(raw_lines(spark, rows)).orderBy("source_row").collect()
    assert [r.session for r in out] == ["London Launch", "LOCKZ", "Asia", "London Launch", "Other", " nykz"]


def test_reviews_and_provenance(spark):
    rows = [
        {"short_review": "  a ", "long_review": "\tb  ", "stuck_to_plan": "Yes", "stuck_to_plan_source": None},
        {"short_review": None, "long_review": None, "entry_ok": None, "entry_ok_source": " Manual "},
    ]
    out = type_journal(raw_lines(spark, rows)).orderBy("source_row").collect()
    assert out[0].combined_review == "a b"
    assert out[0].stuck_to_plan_source == "manual"
    assert out[1].combined_review == "" and out[1].short_review == ""
    assert out[1].entry_ok_source == "manual" and out[1].target_ok_source == ""


def test_text_normalisation():
    # Made-up review fragments in Turkish and full-width letters.
    assert normalize_text("ÇOK  GEÇ kapat") == "cok gec kapat"
    assert normalize_text("İşleme") == "isleme"
    assert normalize_text("ＦＯＭＯ") == "fomo"
    assert normalize_text(None) == ""
    once = normalize_text("  Hiçbir\tyapı\nyokken  ")
    assert normalize_text(once) == once


def test_rules_fill_only_missing_labels(spark):
    # Made-up reviews that hit, double-hit and narrowly miss the rules.
    rows = [
        {"short_review": "ÇOK  GEÇ kapat"},
        {"short_review": "Panikle kapattım"},
        {"short_review": "FOMO", "entered_too_soon": "0"},
        {"short_review": "FOMO"},
    ]
    out = labels.fill_from_rules(type_journal(raw_lines(spark, rows))).orderBy("source_row").collect()
    assert out[0].entered_too_late == 1.0 and out[0].exited_too_late == 1.0
    assert out[0].exited_too_late_source == "rule"
    assert out[1].exited_too_soon is None
    assert out[2].entered_too_soon == 0.0 and out[2].entered_too_soon_source == "manual"
    assert out[3].entered_too_soon == 1.0 and out[3].entered_too_soon_source == "rule"
