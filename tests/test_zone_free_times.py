"""Times are wall-clock times: the session's time zone changes no result."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tradelens.functions.parsing import minutes_between, parse_decimal, time_text
from tradelens.sources.store import iso_time, stored_time


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_clock_change_does_not_move_times(spark, zone):
    # Clocks in Berlin went from 02:00 to 03:00 on this day.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = (
            spark.createDataFrame([("2026-03-29 01:00:00", "2026-03-29 02:30:00")], "a string, b string")
            .select(stored_time(F.col("a")).alias("a"), stored_time(F.col("b")).alias("b"))
            .select(
                minutes_between(F.col("a"), F.col("b")).alias("minutes"),
                time_text(F.col("b")).alias("text"),
                "b",
                iso_time(F.lit("2026-03-29T02:30:00.250000")).alias("iso"),
            )
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.minutes == 90.0
    assert row.text == "2026-03-29 02:30:00"
    assert row.b == datetime.datetime(2026, 3, 29, 2, 30)
    assert row.iso == datetime.datetime(2026, 3, 29, 2, 30, 0, 250000)


def test_tabs_around_numbers_are_dropped(spark):
    row = spark.range(1).select(parse_decimal(F.lit("\t1,5 ")).alias("x")).first()
    assert row.x == 1.5
