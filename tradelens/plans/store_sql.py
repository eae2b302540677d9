"""Reference SQL (DuckDB dialect) for the scored-store and dashboard queries,
over tables registered as views under their own names."""

from __future__ import annotations

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMBER_FIELDS = [
    "behavioral_pressure_score",
    "gap_min",
    "prev_loss_streak",
    "loss_streak",
    "negative_day_flag",
    "rapid_reentry_flag",
    "risk_jump_flag",
]


def _field(key: str) -> str:
    return f"json_extract_string(raw_json, '$.\"{key}\"')"


def _number(key: str) -> str:
    text = f"trim({_field(key)})"
    return f"(CASE WHEN regexp_full_match({text}, '{_DECIMAL[1:-1]}') THEN TRY_CAST({text} AS DOUBLE) END)"


def _time(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


LOADED_CTE = f"""loaded AS (
  SELECT id, trader_id, trade_id, model_version, anomaly_score, anomaly_label,
    coalesce(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(created_at, '%Y-%m-%dT%H:%M:%S')) AS created_at,
    {_time('open_time')} AS open_ts, {_time('close_time')} AS close_ts,
    {', '.join(f'{_number(k)} AS {k}' for k in _NUMBER_FIELDS)},
    symbol, side, session, profit, open_time AS open_text, close_time AS close_text, raw_json
  FROM scored_store
  WHERE raw_json IS NOT NULL AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trader_id, trade_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
    FROM loaded
  ) WHERE rn = 1
)"""

LATEST_SCORED_TRADES_SQL = f"""WITH {LOADED_CTE}
SELECT id, trader_id, trade_id, created_at, anomaly_score, anomaly_label, model_version FROM latest"""

OVERVIEW_CTE = f"""{LOADED_CTE},
per_day AS (
  SELECT trader_id, avg(n) AS avg_trades_per_day FROM (
    SELECT trader_id, CAST(open_ts AS DATE) AS d, count(*) AS n FROM latest WHERE open_ts IS NOT NULL GROUP BY ALL
  ) GROUP BY trader_id
),
kpis AS (
  SELECT l.trader_id,
    avg(anomaly_score) AS avg_anomaly_score,
    avg(CASE WHEN anomaly_label = 'High Risk' THEN 1.0 ELSE 0.0 END) AS high_risk_rate,
    avg(behavioral_pressure_score) AS avg_behavioral_pressure,
    any_value(p.avg_trades_per_day) AS avg_trades_per_day,
    avg(coalesce(rapid_reentry_flag, 0.0)) AS rapid_reentry_rate,
    avg(coalesce(risk_jump_flag, 0.0)) AS risk_jump_rate,
    avg(coalesce(negative_day_flag, 0.0)) AS negative_day_rate,
    CAST(max(loss_streak) AS BIGINT) AS max_loss_streak
  FROM latest l LEFT JOIN per_day p USING (trader_id)
  GROUP BY l.trader_id
)"""

OVERVIEW_KPIS_SQL = f"WITH {OVERVIEW_CTE}\nSELECT * FROM kpis"


def _decimal_text(col: str, places: int) -> str:
    text = f"CAST(CAST(round({col}, {places}) AS DECIMAL(38,{places})) AS VARCHAR)"
    trimmed = f"regexp_replace({text}, '0+$', '')"
    return f"(CASE WHEN {trimmed} LIKE '%.' THEN {trimmed} || '0' ELSE {trimmed} END)"


def _percent_text(col: str) -> str:
    return f"(CAST(CAST(round({col} * 100, 1) AS DECIMAL(38,1)) AS VARCHAR) || '%')"


_REPORT_TEXTS = [
    ("avg_anomaly_score", _decimal_text("avg_anomaly_score", 3)),
    ("high_risk_rate", _percent_text("high_risk_rate")),
    ("avg_behavioral_pressure", _decimal_text("avg_behavioral_pressure", 3)),
    ("avg_trades_per_day", _decimal_text("avg_trades_per_day", 2)),
    ("rapid_reentry_rate", _percent_text("rapid_reentry_rate")),
    ("risk_jump_rate", _percent_text("risk_jump_rate")),
    ("negative_day_rate", _percent_text("negative_day_rate")),
    ("max_loss_streak", "CAST(max_loss_streak AS VARCHAR)"),
]

REPORT_VALUES_SQL = f"WITH {OVERVIEW_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT trader_id, '{m}' AS metric, CASE WHEN {m} IS NULL THEN 'N/A' ELSE {t} END AS text FROM kpis"
    for m, t in _REPORT_TEXTS
)

TOP_ANOMALOUS_TRADES_SQL = f"""WITH {LOADED_CTE},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY trader_id ORDER BY anomaly_score DESC NULLS LAST, id) AS INTEGER) AS rank FROM latest)
SELECT trader_id, rank, id, trade_id, anomaly_score, anomaly_label FROM ranked WHERE rank <= 5"""

TOP_PROFITABLE_TRADES_SQL = f"""WITH {LOADED_CTE},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY trader_id ORDER BY profit DESC NULLS LAST, id) AS INTEGER) AS rank FROM latest)
SELECT trader_id, rank, id, trade_id, profit FROM ranked WHERE rank <= 5"""

SCORE_HISTOGRAM_SQL = f"""WITH {LOADED_CTE},
binned AS (SELECT trader_id, CAST(least(floor(anomaly_score * 20.0) + 1, 20) AS INTEGER) AS bin FROM latest WHERE anomaly_score IS NOT NULL)
SELECT trader_id, bin, CAST(bin - 1 AS DOUBLE) * 0.05 AS bin_start, CAST(bin AS DOUBLE) * 0.05 AS bin_end, count(*) AS trades
FROM binned GROUP BY trader_id, bin"""

SESSION_SCORE_DISTRIBUTION_SQL = f"""WITH {LOADED_CTE},
q AS (
  SELECT trader_id, session, count(*) AS trades, min(anomaly_score) AS min,
    quantile_cont(anomaly_score, 0.25) AS q1, quantile_cont(anomaly_score, 0.5) AS median,
    quantile_cont(anomaly_score, 0.75) AS q3, max(anomaly_score) AS max
  FROM latest GROUP BY trader_id, session
)
SELECT q.trader_id, q.session, q.trades, q.min, q.q1, q.median, q.q3, q.max,
  min(CASE WHEN l.anomaly_score >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.anomaly_score END) AS lower_whisker,
  max(CASE WHEN l.anomaly_score <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.anomaly_score END) AS upper_whisker,
  count(CASE WHEN l.anomaly_score < q.q1 - 1.5 * (q.q3 - q.q1) OR l.anomaly_score > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS outliers
FROM q JOIN latest l ON l.trader_id = q.trader_id AND l.session = q.session
GROUP BY ALL"""

PROFIT_VS_SCORE_SQL = f"""WITH {LOADED_CTE}
SELECT trader_id, trade_id, id, profit, anomaly_score, anomaly_label, symbol, side FROM latest"""

TRADES_PER_DAY_SQL = f"""WITH {LOADED_CTE}
SELECT trader_id, CAST(open_ts AS DATE) AS open_date, count(*) AS trades FROM latest WHERE open_ts IS NOT NULL GROUP BY ALL"""

_LISTING_FIELDS = [
    "behavioral_pressure_score",
    "gap_min",
    "rapid_reentry_flag",
    "risk_jump_flag",
    "negative_day_flag",
    "post_trade_drift_score",
    "live_drift_score",
    "dominant_pattern",
    "heuristic_score",
    "review_length",
    "rr_realized",
]

TRADE_LISTING_SQL = f"""WITH {LOADED_CTE}
SELECT trader_id, trade_id, symbol, side, open_text AS open_time, close_text AS close_time, profit, session,
  anomaly_score, anomaly_label, {', '.join(f'{_field(k)} AS {k}' for k in _LISTING_FIELDS)}
FROM latest"""

TRADE_LOOKUP_SQL = f"""WITH {LOADED_CTE},
cands AS (
  SELECT trader_id, trade_id, id,
    row_number() OVER (PARTITION BY trader_id ORDER BY TRY_CAST(regexp_extract(trade_id, '^row_([0-9]+)$', 1) AS BIGINT) NULLS LAST, id) - 1 AS pos
  FROM latest
),
exact AS (
  SELECT r.request_id, arg_min(c.id, c.pos) AS id, arg_min(c.trade_id, c.pos) AS trade_id
  FROM lookup_requests r JOIN cands c ON c.trader_id = CAST(r.trader_id AS VARCHAR) AND c.trade_id = r.requested_id
  GROUP BY r.request_id
),
by_pos AS (
  SELECT r.request_id, c.id, c.trade_id
  FROM lookup_requests r JOIN cands c ON c.trader_id = CAST(r.trader_id AS VARCHAR)
   AND regexp_full_match(r.requested_id, '[0-9]+') AND c.pos = TRY_CAST(r.requested_id AS BIGINT)
)
SELECT r.request_id, r.trader_id, r.requested_id,
  coalesce(e.id, p.id) IS NOT NULL AS matched,
  coalesce(e.id, p.id) AS id,
  CASE WHEN e.id IS NOT NULL THEN e.trade_id ELSE p.trade_id END AS trade_id
FROM lookup_requests r LEFT JOIN exact e USING (request_id) LEFT JOIN by_pos p USING (request_id)"""
