"""Upload header repair and alignment, and scored-store writes, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from tradelens import config

UPLOADED = dt.datetime(2025, 10, 1, 9, 0, 0)


def _headers(spark, headers):
    # A made-up upload of one file for the test.
    return spark.createDataFrame(
        [("up.xlsx", 7, UPLOADED, headers)],
        "source_file string, trader_id long, uploaded_at timestamp_ntz, headers array<string>",
    )


def test_template_columns_line_up():
    assert len(config.TEMPLATE_HEADERS) == len(config.JOURNAL_COLUMNS) == 31
