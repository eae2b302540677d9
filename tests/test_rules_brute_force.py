"""Text rules and label reports checked against a plain-Python restatement over the journal."""

from __future__ import annotations

import re
from collections import Counter

from tradelens import config
from tradelens.functions.text import normalize_text
from tradelens.plans import journal_reports as J


def test_rule_match_equals_python_regex(spark, small_dir):
    got = {(r.source_file, r.source_row): r for r in J.rule_match(spark, small_dir).collect()}
    texts = J.typed_journal(spark, small_dir).select("source_file", "source_row", "combined_review").collect()
    compiled = {label: [re.compile(p) for p in pats] for label, pats in config.TEXT_RULES.items()}
    assert len(texts) == len(got)
    for t in texts:
        norm = normalize_text(t.combined_review)
        row = got[(t.source_file, t.source_row)]
        for label, patterns in compiled.items():
            want = 1.0 if any(p.search(norm) for p in patterns) else None
            assert row[f"{label}_rule"] == want, (label, norm)


def test_rule_summary_and_coverage_add_up(spark, small_dir):
    summary = J.rule_summary(spark, small_dir).collect()
    for r in summary:
        assert r.missing_checked == r.rule_positive_fills + r.still_missing
    assert Counter(r.trader_id for r in summary) == Counter({t: 7 for t in {r.trader_id for r in summary}})
    filled = J.rule_fill(spark, small_dir).collect()
    lines = Counter(r.trader_id for r in filled)
    for c in J.label_coverage(spark, small_dir).collect():
        known = sum(1 for r in filled if r.trader_id == c.trader_id and r[c.label] is not None)
        assert c.known == known and c.known + c.missing == lines[c.trader_id]
        assert abs(c.coverage - known / lines[c.trader_id]) < 1e-12


def test_label_features_count_and_mean(spark, small_dir):
    for r in J.label_features(spark, small_dir).collect():
        values = [r[f"label_{c}"] for c in config.LABELS if r[f"label_{c}"] is not None]
        assert r.behavior_label_available_count == len(values)
        if values:
            assert abs(r.behavior_label_mean - sum(values) / len(values)) < 1e-12
        else:
            assert r.behavior_label_mean is None
