"""Monthly shifts and label agreement against plain calculations, unreadable cells by hand."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.rows import raw_lines
from tradelens import config
from tradelens.operators.cleaning import type_journal, unreadable_cells
from tradelens.functions.parsing import unicode_strip
from tradelens.sources.journal import LINE_KEY, load_journal


def test_unreadable_cells_by_hand(spark):
    lines = [{"entry_price": "2,767.4", "open_time": "31.02.2026 10:00", "entry_ok": " Yes ", "profit": "1,5", "lots": " \t", "exit_price": ""}]
    found = {(r.column_name, r.raw_text) for r in unreadable_cells(raw_lines(spark, lines)).collect()}
    assert found == {("entry_price", "2,767.4"), ("open_time", "31.02.2026 10:00"), ("entry_ok", " Yes ")}


def test_every_filled_cell_is_typed_or_listed(spark, small_dir):
    raw = load_journal(spark, small_dir)
    columns = ["open_time", "close_time", *config.MONEY_COLUMNS, *config.LABELS]
    filled = raw.agg(*[F.count_if(unicode_strip(F.col(c)) != "").alias(c) for c in columns]).first()
    typed = type_journal(raw).agg(*[F.count(c).alias(c) for c in columns]).first()
    listed = {r.column_name: r["count"] for r in unreadable_cells(raw).groupBy("column_name").count().collect()}
    assert {c: filled[c] for c in columns} == {c: typed[c] + listed.get(c, 0) for c in columns}
    assert unreadable_cells(raw).select(*LINE_KEY, "column_name").distinct().count() == sum(listed.values()) > 0
