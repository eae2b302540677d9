"""Which columns the steps of the feature table store and move."""

from __future__ import annotations

from tests.rows import raw_lines

from tradelens import config
from tradelens.operators import sequence
from tradelens.operators.cleaning import type_journal
from tradelens.plans import journal_reports


def _trades(spark):
    # Trades and reviews made up for the test.
    rows = [
        {"open_time": f"2025-03-0{1 + i // 3} 1{i % 3}:00", "close_time": f"2025-03-0{1 + i // 3} 1{i % 3}:30",
         "profit": str(5 - 3 * (i % 3)), "risk_pct": str(1 + i % 2), "symbol": "EURUSD", "long_review": "fomo",
         "entry_price": "1", "exit_price": "2", "target_price": "3", "stop_price": "0.5"}
        for i in range(7)
    ]
    return raw_lines(spark, rows)


def _watch(monkeypatch) -> set[str]:
    seen, cut = set(), sequence.cut_lineage

    def watched(df):
        seen.update(df.columns)
        return cut(df)

    monkeypatch.setattr(sequence, "cut_lineage", watched)
    return seen


def test_sequence_reports_do_not_store_reviews_and_labels(spark, monkeypatch):
    seen = _watch(monkeypatch)
    monkeypatch.setattr(journal_reports, "typed_journal_of", lambda spark, folder: type_journal(_trades(spark)))
    assert journal_reports.streaks(spark, "").count() == 7
    assert "profit" in seen and not seen & {"long_review", "combined_review", *config.LABELS, *config.LABEL_SOURCES}
