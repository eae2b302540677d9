"""Reference SQL (DuckDB dialect) for frozen thresholds, monthly shifts, chunked sequence
features and unreadable cells."""

from __future__ import annotations

from tradelens import config
from tradelens.plans.frozen import FROZEN_AT
from tradelens.plans.journal_reports import SEQUENCE_COLUMNS
from tradelens.plans.journal_sql import _KEY, _strip, CHRONOLOGICAL_CTE, POST_TRADE_CTE, TYPED_CTE

SEQUENCE_FEATURES_SQL = (
    f"WITH {CHRONOLOGICAL_CTE}\nSELECT {_KEY}, trade_sequence::INTEGER AS trade_sequence, "
    f"{', '.join(SEQUENCE_COLUMNS[1:])} FROM pressure"
)

_CHECKED = ["open_time", "close_time", *config.MONEY_COLUMNS, *config.LABELS]

UNREADABLE_CELLS_SQL = f"WITH {TYPED_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT l.trader_id, l.source_file, l.source_row, '{c}' AS column_name, l.{c} AS raw_text "
    f"FROM lines l JOIN typed t USING ({_KEY}) WHERE {_strip(f'l.{c}')} <> '' AND t.{c} IS NULL"
    for c in _CHECKED
)

TRADER_THRESHOLDS_SQL = (
    "WITH "
    + POST_TRADE_CTE.replace(
        "FROM journal_rows", f"FROM (SELECT * FROM journal_rows WHERE ingested_at <= TIMESTAMP '{FROZEN_AT}')"
    )
    + f"""
SELECT trader_id, TIMESTAMP '{FROZEN_AT}' AS frozen_at, count(*) AS trades,
  quantile_cont(gap_min, 0.25) AS gap_q25, quantile_cont(trade_count_today_before_trade, 0.75) AS day_count_q75,
  max(prev_loss_streak) AS max_prev_loss_streak, quantile_cont(risk_pct, 0.25) AS risk_q25,
  quantile_cont(risk_pct, 0.75) AS risk_q75, quantile_cont(duration_min, 0.33) AS duration_q33
FROM post GROUP BY trader_id HAVING count(*) >= 2"""
)

MONTHLY_BEHAVIOUR_SHIFT_SQL = f"""WITH {CHRONOLOGICAL_CTE},
dated AS (
  SELECT trader_id, CAST(date_trunc('month', open_date) AS DATE) AS month, * EXCLUDE (trader_id)
  FROM pressure WHERE open_date IS NOT NULL
),
cells AS (
  {' UNION ALL '.join(f"SELECT trader_id, month, '{c}' AS feature, {c}::DOUBLE AS v FROM dated" for c in config.LIVE_FEATURES)}
),
months AS (
  SELECT trader_id, month, feature, count(v) AS month_count, avg(v) AS month_mean FROM cells GROUP BY ALL
),
earlier AS (
  SELECT m.trader_id, m.month, m.feature, count(v) AS before_count, avg(v) AS before_mean, stddev_pop(v) AS before_sd,
    max(v) - min(v) AS span
  FROM months m LEFT JOIN cells c ON c.trader_id = m.trader_id AND c.feature = m.feature AND c.month < m.month
  GROUP BY ALL
)
SELECT trader_id, month, feature, month_count, month_mean, before_count, before_mean, before_sd,
  CASE WHEN span >= 1e-9 THEN (month_mean - before_mean) / before_sd END AS shift
FROM months JOIN earlier USING (trader_id, month, feature)"""

OPEN_EXPOSURE_SQL = f"""WITH {TYPED_CTE}
SELECT a.trader_id, a.source_file, a.source_row,
  CAST(count(b.trader_id) AS INTEGER) AS open_positions,
  CAST(count(CASE WHEN a.symbol = b.symbol THEN 1 END) AS INTEGER) AS open_same_symbol,
  coalesce(sum(b.risk_pct), 0.0) AS open_risk_pct
FROM typed a LEFT JOIN typed b
  ON a.trader_id = b.trader_id AND b.open_time < a.open_time AND b.close_time >= a.open_time
GROUP BY ALL"""
