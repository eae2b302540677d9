"""Builders of small raw journal frames for tests."""

from __future__ import annotations

import datetime as dt

from tradelens.sources.journal import RAW_JOURNAL_SCHEMA

ARRIVAL = dt.datetime(2025, 12, 1, 12, 0, 0)


def raw_lines(spark, rows: list[dict], trader_id: int = 1, source_file: str = "book.xlsx"):
    """Raw journal lines with every unspecified cell null; sheet lines numbered from 2."""
    records = []
    for i, row in enumerate(rows):
        rec = {f.name: None for f in RAW_JOURNAL_SCHEMA.fields}
        rec.update({"trader_id": trader_id, "source_file": source_file, "source_row": i + 2, "ingested_at": ARRIVAL})
        rec.update(row)
        records.append(tuple(rec[f.name] for f in RAW_JOURNAL_SCHEMA.fields))
    return spark.createDataFrame(records, RAW_JOURNAL_SCHEMA)
