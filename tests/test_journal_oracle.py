"""Journal typing and sequence features agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tradelens.plans import journal_reports as J
from tradelens.plans import journal_sql as S

KEY = ["trader_id", "source_file", "source_row"]

CASES = [
    ("typed_journal", S.TYPED_JOURNAL_SQL, KEY),
    ("timestamp_parse", S.TIMESTAMP_PARSE_SQL, KEY),
    ("numeric_parse", S.NUMERIC_PARSE_SQL, KEY),
    ("label_coerce", S.LABEL_COERCE_SQL, KEY),
    ("label_coerce_yes_no", S.LABEL_COERCE_YES_NO_SQL, KEY),
    ("label_provenance", S.LABEL_PROVENANCE_SQL, KEY),
    ("session_assign", S.SESSION_ASSIGN_SQL, KEY),
    ("review_combine", S.REVIEW_COMBINE_SQL, KEY),
    ("review_length", S.REVIEW_LENGTH_SQL, KEY),
    ("chronological_features", S.CHRONOLOGICAL_FEATURES_SQL, KEY),
    ("top_pressure_trades", S.TOP_PRESSURE_TRADES_SQL, ["trader_id", "rank"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium_dir, name, sql, key):
    assert_same(getattr(J, name)(spark, medium_dir), sql, medium_dir, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql, key):
    """Nulls, repeated deliveries and repeated keys give the same answers."""
    assert_same(getattr(J, name)(spark, odd_dir), sql, odd_dir, key)
