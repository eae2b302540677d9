"""Features put together from chunks equal those of whole trader-days, wherever the cuts fall."""

from __future__ import annotations

import random

import pytest

from tests.rows import raw_lines
from tradelens.operators.chunked_sequence import add_sequence_in_chunks
from tradelens.operators.cleaning import type_journal
from tradelens.operators.sequence import add_sequence_features
from tradelens.plans.journal_reports import SEQUENCE_COLUMNS


def _journal(spark):
    """One account with a very busy day and many undated trades, and a small one."""
    draw = random.Random(6)
    busy = []
    for _ in range(170):
        day = draw.choice(["2025-06-02", "2025-06-02", "2025-06-03", "2025-06-09", "TBD"])
        minute = f"{draw.randrange(9, 15):02}:{draw.randrange(0, 60, 5):02}"
        busy.append(
            {
                "open_time": f"{day} {minute}",
                "close_time": draw.choice([None, f"{day} {draw.randrange(9, 17):02}:{draw.randrange(0, 60, 5):02}"]),
                "symbol": draw.choice(["EURUSD", "XAUUSD", None]),
                "profit": draw.choice(["5", "-5", "-7.5", "0", None]),
                "risk_pct": draw.choice(["0.5", "1", None]),
            }
        )
    return type_journal(raw_lines(spark, busy).unionByName(raw_lines(spark, busy[:9], 2, "other.xlsx")))


@pytest.mark.parametrize("chunk_rows", [11, 100_000])
def test_equals_whole_days_for_any_chunk_size(spark, chunk_rows):
    typed = _journal(spark)
    key = ["trader_id", "source_file", "source_row"]
    found = add_sequence_in_chunks(typed, chunk_rows).select(*key, *SEQUENCE_COLUMNS).orderBy(*key).collect()
    expected = add_sequence_features(typed).select(*key, *SEQUENCE_COLUMNS).orderBy(*key).collect()
    assert len(found) == len(expected) == 179
    for a, b in zip(found, expected):
        assert tuple(a) == pytest.approx(tuple(b), abs=1e-9), (a, b)
