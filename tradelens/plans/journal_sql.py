"""Reference SQL (DuckDB dialect) for the journal queries, over tables
registered as views under their own names. Tests run these against the same
tables and compare the results with the Spark queries."""

from __future__ import annotations

from tradelens import config

_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$"
_YMD = r"^([0-9]{4})\.([0-9]{2})\.([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_DMY = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_LABEL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_SPACE = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}\x{001C}-\x{001F}]"


def _ts(col: str) -> str:
    t = f"trim({col})"
    iso = (
        f"try_strptime(regexp_extract({t}, '{_ISO}', 1) || '-' || regexp_extract({t}, '{_ISO}', 2) || '-' || "
        f"regexp_extract({t}, '{_ISO}', 3) || ' ' || regexp_extract({t}, '{_ISO}', 4) || ':' || "
        f"regexp_extract({t}, '{_ISO}', 5) || ':' || coalesce(nullif(regexp_extract({t}, '{_ISO}', 7), ''), '00'), "
        f"'%Y-%m-%d %H:%M:%S') + to_microseconds(coalesce(rpad(substr(nullif(regexp_extract({t}, '{_ISO}', 9), ''), 1, 6), 6, '0')::BIGINT, 0))"
    )
    ymd = f"try_strptime({t}, '%Y.%m.%d %H:%M:%S')"
    dmy = f"try_strptime({t}, '%d.%m.%Y %H:%M')"
    bare = f"try_strptime({t}, '%Y-%m-%d')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_ISO[1:-1]}') THEN {iso} "
        f"WHEN regexp_full_match({t}, '{_YMD[1:-1]}') THEN {ymd} "
        f"WHEN regexp_full_match({t}, '{_DMY[1:-1]}') THEN {dmy} "
        f"WHEN regexp_full_match({t}, '{_DATE[1:-1]}') THEN {bare} END)"
    )


def _num(col: str, comma: bool = True) -> str:
    t = f"replace(trim({col}), ',', '.')" if comma else f"trim({col})"
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL[1:-1]}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _quoted(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _label(col: str, yes_no: bool = True) -> str:
    ones = config.TRUE_TOKENS + (config.YES_TOKENS if yes_no else [])
    zeros = config.FALSE_TOKENS + (config.NO_TOKENS if yes_no else [])
    return (
        f"(CASE WHEN {col} IN ({_quoted(ones)}) THEN 1.0 WHEN {col} IN ({_quoted(zeros)}) THEN 0.0 "
        f"WHEN regexp_full_match(trim({col}), '{_LABEL_NUMBER[1:-1]}') THEN TRY_CAST(trim({col}) AS DOUBLE) END)"
    )


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _session(open_time: str, supplied: str) -> str:
    parts = []
    for start, end, name in config.SESSION_BANDS:
        parts.append(
            f"WHEN CAST({open_time} AS DATE) >= DATE '{config.SESSION_CUTOVER}' AND hour({open_time}) >= {start} "
            f"AND hour({open_time}) < {end} THEN '{name}' "
            f"WHEN CAST({open_time} AS DATE) < DATE '{config.SESSION_CUTOVER}' AND hour({open_time}) >= {start - 1} "
            f"AND hour({open_time}) < {end - 1} THEN '{name}'"
        )
    renames = " ".join(f"WHEN {supplied} = '{a}' THEN '{b}'" for a, b in config.SESSION_RENAMES.items())
    return (
        f"(CASE {' '.join(parts)} {renames} WHEN {supplied} IS NULL THEN '{config.SESSION_MISSING}' "
        f"ELSE {supplied} END)"
    )


def _source(label: str) -> str:
    given = f"lower(trim(coalesce({label}_source, '')))"
    return f"(CASE WHEN {given} = '' AND {_label(label)} IS NOT NULL THEN 'manual' ELSE {given} END)"


LINES_CTE = """lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trader_id, source_file, source_row) AS rn FROM journal_rows
  ) WHERE rn = 1
)"""

TYPED_CTE = (
    LINES_CTE
    + """,
typed0 AS (
  SELECT trader_id, source_file, source_row, symbol, side,
    """
    + f"{_ts('open_time')} AS open_time, {_ts('close_time')} AS close_time,\n    "
    + ",\n    ".join(f"{_num(c)} AS {c}" for c in config.MONEY_COLUMNS)
    + ",\n    session AS supplied_session, coalesce(short_review, '') AS short_review, "
    + "coalesce(long_review, '') AS long_review,\n    "
    + ",\n    ".join(f"{_label(c)} AS {c}" for c in config.LABELS)
    + ",\n    "
    + ",\n    ".join(f"{_source(c)} AS {c}_source" for c in config.LABELS)
    + """
  FROM lines
),
typed AS (
  SELECT trader_id, source_file, source_row, symbol, side,
    open_time, CAST(open_time AS DATE) AS open_date, close_time, CAST(close_time AS DATE) AS close_date,
    """
    + ", ".join(config.MONEY_COLUMNS)
    + f""",
    {_session('open_time', 'supplied_session')} AS session,
    short_review, long_review,
    {_strip(f"{_strip('short_review')} || ' ' || {_strip('long_review')}")} AS combined_review,
    """
    + ", ".join(config.LABELS)
    + ",\n    "
    + ", ".join(config.LABEL_SOURCES)
    + """
  FROM typed0
)"""
)

TYPED_JOURNAL_SQL = f"WITH {TYPED_CTE}\nSELECT * FROM typed"

_ORDER = "open_time ASC NULLS LAST, source_file, source_row"

CHRONOLOGICAL_CTE = (
    TYPED_CTE
    + f""",
base AS (
  SELECT *,
    row_number() OVER (PARTITION BY trader_id ORDER BY {_ORDER}) AS trade_sequence,
    CASE WHEN open_date IS NOT NULL THEN
      date_diff('microsecond', lag(open_time) OVER (PARTITION BY trader_id, open_date ORDER BY {_ORDER}), open_time) / 60000000.0
    END AS gap_min,
    CASE WHEN open_date IS NOT NULL AND symbol IS NOT NULL THEN
      date_diff('microsecond', lag(open_time) OVER (PARTITION BY trader_id, open_date, symbol ORDER BY {_ORDER}), open_time) / 60000000.0
    END AS symbol_gap_min,
    CASE WHEN open_date IS NOT NULL THEN
      CAST(row_number() OVER (PARTITION BY trader_id, open_date ORDER BY {_ORDER}) - 1 AS INTEGER) END
      AS trade_count_today_before_trade,
    CASE WHEN open_date IS NOT NULL THEN
      CAST(row_number() OVER (PARTITION BY trader_id, open_date, session ORDER BY {_ORDER}) - 1 AS INTEGER) END
      AS session_trade_count_before_trade,
    date_diff('microsecond', open_time, close_time) / 60000000.0 AS duration_min,
    CASE WHEN profit > 0 THEN 1 ELSE 0 END AS is_win,
    CASE WHEN profit < 0 THEN 1 ELSE 0 END AS is_loss,
    CASE WHEN profit > 0 THEN 'Win' WHEN profit < 0 THEN 'Lose' ELSE 'Draw' END AS result,
    CASE WHEN open_date IS NOT NULL THEN
      risk_pct - lag(risk_pct) OVER (PARTITION BY trader_id, open_date ORDER BY {_ORDER}) END AS risk_change
  FROM typed
),
pnl AS (
  SELECT a.trader_id, a.source_file, a.source_row, coalesce(sum(coalesce(b.profit, 0.0)), 0.0) AS cum_pnl_today_before_trade
  FROM base a LEFT JOIN base b
    ON a.trader_id = b.trader_id AND a.open_date = b.open_date
   AND b.close_time IS NOT NULL AND b.close_time < a.open_time
  GROUP BY ALL
),
runs AS (
  SELECT *, trade_sequence - max(CASE WHEN prev_result IS NULL OR prev_result <> result THEN trade_sequence END)
      OVER (PARTITION BY trader_id ORDER BY trade_sequence ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1 AS run_pos
  FROM (SELECT *, lag(result) OVER (PARTITION BY trader_id ORDER BY trade_sequence) AS prev_result FROM base)
),
streaky AS (
  SELECT r.* EXCLUDE (run_pos, prev_result), p.cum_pnl_today_before_trade,
    CAST(CASE WHEN result = 'Win' THEN run_pos ELSE 0 END AS INTEGER) AS win_streak,
    CAST(CASE WHEN result = 'Lose' THEN run_pos ELSE 0 END AS INTEGER) AS loss_streak
  FROM runs r JOIN pnl p USING (trader_id, source_file, source_row)
),
seq AS (
  SELECT *,
    CAST(CASE WHEN open_date IS NULL THEN 0 ELSE
      lag(win_streak, 1, 0) OVER (PARTITION BY trader_id, open_date ORDER BY {_ORDER}) END AS INTEGER) AS prev_win_streak,
    CAST(CASE WHEN open_date IS NULL THEN 0 ELSE
      lag(loss_streak, 1, 0) OVER (PARTITION BY trader_id, open_date ORDER BY {_ORDER}) END AS INTEGER) AS prev_loss_streak,
    CAST(CASE WHEN open_date IS NULL THEN 0 ELSE
      lag(is_loss, 1, 0) OVER (PARTITION BY trader_id, open_date ORDER BY {_ORDER}) END AS INTEGER) AS prev_trade_lose,
    avg(is_win::DOUBLE) OVER w5 AS rolling_winrate_5,
    avg(gap_min) OVER w5 AS rolling_avg_interval_5,
    avg(risk_pct) OVER w5 AS rolling_avg_risk_5,
    gap_min IS NULL AS first_trade_of_day
  FROM streaky
  WINDOW w5 AS (PARTITION BY trader_id ORDER BY trade_sequence ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
thresholds AS (
  SELECT trader_id, quantile_cont(gap_min, 0.25) AS gap_q25,
    quantile_cont(trade_count_today_before_trade, 0.75) AS count_q75,
    max(prev_loss_streak) AS max_prev_loss
  FROM seq GROUP BY trader_id
),
chrono AS (
  SELECT s.*, CASE WHEN rolling_avg_risk_5 <> 0 THEN risk_pct / rolling_avg_risk_5 END AS risk_vs_rolling_avg,
    CASE WHEN gap_min <= t.gap_q25 THEN 1 ELSE 0 END AS short_interval_flag,
    CASE WHEN trade_count_today_before_trade >= t.count_q75 THEN 1 ELSE 0 END AS high_frequency_before_flag,
    prev_loss_streak::DOUBLE / greatest(coalesce(t.max_prev_loss, 0), 1)::DOUBLE AS prev_loss_streak_scaled,
    CASE WHEN cum_pnl_today_before_trade < 0 THEN 1 ELSE 0 END AS negative_day_flag
  FROM seq s JOIN thresholds t USING (trader_id)
),
pressure AS (
  SELECT *, 0.30::DOUBLE * short_interval_flag + 0.25::DOUBLE * high_frequency_before_flag
    + 0.25::DOUBLE * prev_loss_streak_scaled + 0.20::DOUBLE * negative_day_flag AS behavioral_pressure_score
  FROM chrono
)"""
)

_KEY = "trader_id, source_file, source_row"


def _select(cols: str, cte: str = CHRONOLOGICAL_CTE, source: str = "pressure") -> str:
    return f"WITH {cte}\nSELECT {_KEY}, {cols} FROM {source}"


TIMESTAMP_PARSE_SQL = _select("open_time, open_date, close_time, close_date", TYPED_CTE, "typed")
NUMERIC_PARSE_SQL = _select(", ".join(config.MONEY_COLUMNS), TYPED_CTE, "typed")
LABEL_COERCE_SQL = (
    f"WITH {LINES_CTE}\nSELECT {_KEY}, "
    + ", ".join(f"{_label(c, False)} AS {c}" for c in config.LABELS)
    + " FROM lines"
)
LABEL_COERCE_YES_NO_SQL = _select(", ".join(config.LABELS), TYPED_CTE, "typed")
LABEL_PROVENANCE_SQL = _select(", ".join(config.LABEL_SOURCES), TYPED_CTE, "typed")
SESSION_ASSIGN_SQL = _select("session", TYPED_CTE, "typed")
REVIEW_COMBINE_SQL = _select("short_review, long_review, combined_review", TYPED_CTE, "typed")
REVIEW_LENGTH_SQL = (
    f"WITH {LINES_CTE}\nSELECT {_KEY}, CAST(length(coalesce(short_review, '')) + "
    "length(coalesce(long_review, '')) AS INTEGER) AS review_length FROM lines"
)

CHRONOLOGICAL_FEATURES_SQL = _select(
    "trade_sequence::INTEGER AS trade_sequence, gap_min, symbol_gap_min, first_trade_of_day, "
    "trade_count_today_before_trade, session_trade_count_before_trade, cum_pnl_today_before_trade, result, "
    "win_streak, loss_streak, prev_win_streak, prev_loss_streak, prev_trade_lose, risk_change, "
    "rolling_winrate_5, rolling_avg_interval_5, rolling_avg_risk_5, risk_vs_rolling_avg, duration_min, "
    "is_win, is_loss, short_interval_flag, high_frequency_before_flag, prev_loss_streak_scaled, "
    "negative_day_flag, behavioral_pressure_score"
)
TRADE_SEQUENCE_SQL = _select("trade_sequence::INTEGER AS trade_sequence")
TRADE_GAPS_SQL = _select("gap_min, symbol_gap_min, first_trade_of_day")
DAY_SESSION_COUNTS_SQL = _select("trade_count_today_before_trade, session_trade_count_before_trade")
REALIZED_PNL_BEFORE_SQL = _select("cum_pnl_today_before_trade")
STREAKS_SQL = _select("result, win_streak, loss_streak, prev_win_streak, prev_loss_streak, prev_trade_lose")
RISK_CHANGE_SQL = _select("risk_change")
ROLLING_MEANS_SQL = _select("rolling_winrate_5, rolling_avg_interval_5, rolling_avg_risk_5, risk_vs_rolling_avg")
TRADE_OUTCOME_DURATION_SQL = _select("duration_min, is_win, is_loss, result")
PRESSURE_SCORE_SQL = _select(
    "short_interval_flag, high_frequency_before_flag, prev_loss_streak_scaled, negative_day_flag, "
    "behavioral_pressure_score"
)
TOP_PRESSURE_TRADES_SQL = (
    f"WITH {CHRONOLOGICAL_CTE},\nranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY trader_id "
    "ORDER BY behavioral_pressure_score DESC, trade_sequence) AS INTEGER) AS rank FROM pressure)\n"
    "SELECT trader_id, rank, source_file, source_row, trade_sequence::INTEGER AS trade_sequence, "
    "behavioral_pressure_score FROM ranked WHERE rank <= 5"
)

POST_TRADE_CTE = (
    CHRONOLOGICAL_CTE
    + """,
moves AS (
  SELECT *, abs(target_price - entry_price) AS planned_move, abs(exit_price - entry_price) AS captured_move,
    abs(target_price - exit_price) AS tp_distance_abs, abs(stop_price - exit_price) AS sl_distance_abs
  FROM pressure
),
moves2 AS (
  SELECT *, CASE WHEN planned_move <> 0 THEN captured_move / planned_move END AS captured_ratio,
    coalesce(tp_distance_abs <= 0.05 * planned_move, false) AS close_to_tp,
    coalesce(sl_distance_abs <= 0.05 * planned_move, false) AS close_to_sl,
    CASE WHEN planned_move <> 0 THEN tp_distance_abs / planned_move END AS distance_to_tp_ratio
  FROM moves
),
moves3 AS (
  SELECT *, CASE WHEN NOT close_to_tp AND NOT close_to_sl THEN 1 ELSE 0 END AS manual_close_flag FROM moves2
),
risk_q AS (
  SELECT trader_id, quantile_cont(risk_pct, 0.25) AS rq25, quantile_cont(risk_pct, 0.75) AS rq75,
    quantile_cont(duration_min, 0.33) AS dq33
  FROM moves3 GROUP BY trader_id
),
post AS (
  SELECT m.*,
    CASE WHEN risk_pct > rq75 THEN 1 ELSE 0 END AS oversized_risk_flag,
    CASE WHEN risk_pct < rq25 THEN 1 ELSE 0 END AS undersized_risk_flag,
    CASE WHEN manual_close_flag = 1 AND captured_ratio < 0.33 AND duration_min <= dq33 AND profit > 0
      THEN 1 ELSE 0 END AS premature_exit_flag,
    CASE WHEN r_multiple < 1.5 THEN 1 ELSE 0 END AS poor_rr_flag,
    CASE WHEN risk_change > 0.15 THEN 1 ELSE 0 END AS risk_jump_flag,
    CASE WHEN short_interval_flag = 1 AND NOT first_trade_of_day THEN 1 ELSE 0 END AS rapid_reentry_flag
  FROM moves3 m JOIN risk_q USING (trader_id)
)"""
)

MOVE_CAPTURE_SQL = _select(
    "planned_move, captured_move, captured_ratio, tp_distance_abs, sl_distance_abs, close_to_tp, close_to_sl, "
    "manual_close_flag, distance_to_tp_ratio",
    POST_TRADE_CTE,
    "post",
)
RISK_SIZE_FLAGS_SQL = _select("oversized_risk_flag, undersized_risk_flag", POST_TRADE_CTE, "post")
PREMATURE_EXIT_FLAG_SQL = _select("premature_exit_flag", POST_TRADE_CTE, "post")
POST_TRADE_FLAGS_SQL = _select("poor_rr_flag, risk_jump_flag, rapid_reentry_flag", POST_TRADE_CTE, "post")
CHRONOLOGICAL_SPLIT_SQL = (
    f"WITH {CHRONOLOGICAL_CTE}\nSELECT {_KEY}, trade_sequence::INTEGER AS trade_sequence, "
    "CASE WHEN trade_sequence <= floor(CAST(count(*) OVER (PARTITION BY trader_id) AS DOUBLE) * 0.7) "
    "THEN 'train' ELSE 'test' END AS split FROM pressure"
)
DUPLICATE_TRADE_KEYS_SQL = (
    f"WITH {TYPED_CTE}\nSELECT trader_id, CAST(count(*) - count(DISTINCT (symbol, side, open_time, close_time, profit)) "
    "AS BIGINT) AS duplicate_trade_keys FROM typed GROUP BY trader_id"
)

_HEUR_NUMBERS = ", ".join(
    f"{_num(c, comma=False)} AS {c}" for c in config.HEURISTIC_NUMBERS
)

HEURISTIC_CTE = (
    TYPED_CTE
    + f""",
h0 AS (
  SELECT t.trader_id, t.source_file, t.source_row, t.symbol, t.open_time, t.open_date, t.close_time,
    {', '.join(f't.{c}' for c in config.LABELS)},
    l.short_review AS raw_short_review, l.long_review AS raw_long_review,
    {_HEUR_NUMBERS.replace('trim(', 'trim(l.')}
  FROM typed t JOIN lines l USING (trader_id, source_file, source_row)
),
h1 AS (
  SELECT *,
    'row_' || CAST(row_number() OVER (PARTITION BY trader_id ORDER BY {_ORDER}) AS VARCHAR) AS source_row_id,
    row_number() OVER (PARTITION BY trader_id ORDER BY {_ORDER}) AS seq,
    abs(entry_price - stop_price) AS risk_distance, abs(target_price - entry_price) AS reward_distance,
    abs(exit_price - entry_price) AS realized_distance,
    date_diff('microsecond', open_time, close_time) / 60000000.0 AS duration_rec,
    CAST(length(coalesce(raw_short_review, '')) + length(coalesce(raw_long_review, '')) AS INTEGER) AS review_length,
    CASE WHEN open_date IS NOT NULL AND symbol IS NOT NULL THEN
      date_diff('microsecond', lag(open_time) OVER (PARTITION BY trader_id, open_date, symbol ORDER BY {_ORDER}), open_time) / 60000000.0
    END AS symbol_gap_min,
    risk_pct - lag(risk_pct) OVER (PARTITION BY trader_id ORDER BY {_ORDER}) AS risk_change,
    CASE WHEN open_date IS NOT NULL THEN
      CAST(row_number() OVER (PARTITION BY trader_id, open_date ORDER BY {_ORDER}) - 1 AS INTEGER) END
      AS trade_count_today_before_trade,
    CASE WHEN open_time IS NOT NULL THEN count(*) OVER (PARTITION BY trader_id, open_date) END AS trades_today,
    CASE WHEN profit > 0 THEN 'Win' WHEN profit < 0 THEN 'Lose' ELSE 'Draw' END AS result
  FROM h0
),
h2 AS (
  SELECT *,
    CASE WHEN risk_distance > 0 THEN reward_distance / risk_distance END AS rr_planned,
    CASE WHEN risk_distance > 0 THEN realized_distance / risk_distance END AS rr_realized,
    avg(symbol_gap_min) OVER (PARTITION BY trader_id ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
      AS rolling_avg_interval_5,
    seq - max(CASE WHEN prev_result IS NULL OR prev_result <> result THEN seq END)
      OVER (PARTITION BY trader_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1 AS run_pos
  FROM (SELECT *, lag(result) OVER (PARTITION BY trader_id ORDER BY seq) AS prev_result FROM h1)
),
h_pnl AS (
  SELECT a.trader_id, a.source_file, a.source_row,
    coalesce(sum(coalesce(b.profit, 0.0)), 0.0) AS cum_pnl_today_before_trade
  FROM h2 a LEFT JOIN h2 b
    ON a.trader_id = b.trader_id AND a.open_date = b.open_date AND b.close_time IS NOT NULL AND b.close_time < a.open_time
  GROUP BY ALL
),
h_q AS (
  SELECT trader_id, quantile_cont(symbol_gap_min, 0.25) AS sg_q25, quantile_cont(trades_today, 0.75) AS tt_q75,
    quantile_cont(risk_pct, 0.75) AS rq75, quantile_cont(duration_rec, 0.33) AS dq33,
    max(CASE WHEN result = 'Lose' THEN run_pos ELSE 0 END) AS max_loss
  FROM h2 GROUP BY trader_id
),
heur AS (
  SELECT h2.*, p.cum_pnl_today_before_trade,
    symbol_gap_min IS NULL AS first_trade_of_day,
    CASE WHEN symbol_gap_min <= q.sg_q25 THEN 1 ELSE 0 END AS short_gap_flag,
    CASE WHEN trades_today >= q.tt_q75 THEN 1 ELSE 0 END AS high_frequency_flag,
    CAST(CASE WHEN result = 'Lose' THEN run_pos ELSE 0 END AS INTEGER) AS loss_streak,
    CAST(CASE WHEN result = 'Lose' THEN run_pos ELSE 0 END AS DOUBLE) / greatest(coalesce(q.max_loss, 0), 1)::DOUBLE
      AS loss_streak_scaled,
    CASE WHEN risk_pct > q.rq75 THEN 1 ELSE 0 END AS oversized_risk_flag,
    CASE WHEN (NOT coalesce(abs(target_price - exit_price) <= 0.05 * abs(target_price - entry_price), false))
           AND (NOT coalesce(abs(stop_price - exit_price) <= 0.05 * abs(target_price - entry_price), false))
           AND (CASE WHEN abs(target_price - entry_price) <> 0
                THEN abs(exit_price - entry_price) / abs(target_price - entry_price) END) < 0.33
           AND duration_rec <= q.dq33 AND profit > 0 THEN 1 ELSE 0 END AS premature_exit_flag
  FROM h2 JOIN h_pnl p USING (trader_id, source_file, source_row) JOIN h_q q USING (trader_id)
)"""
)


def _mean_known(terms: list[str]) -> str:
    known = " + ".join(f"CASE WHEN ({t}) IS NULL THEN 0 ELSE 1 END" for t in terms)
    total = " + ".join(f"coalesce({t}, 0.0)" for t in terms)
    return f"(CASE WHEN ({known}) > 0 THEN ({total}) / ({known}) END)"


HEURISTIC_PREPARE_SQL = (
    f"WITH {HEURISTIC_CTE}\nSELECT {_KEY}, source_row_id, open_time, close_time, "
    + ", ".join(config.HEURISTIC_NUMBERS)
    + ", "
    + ", ".join(config.LABELS)
    + " FROM h1"
)
RISK_REWARD_GEOMETRY_SQL = _select(
    "risk_distance, reward_distance, realized_distance, rr_planned, rr_realized", HEURISTIC_CTE, "heur"
)
SYMBOL_SEQUENCE_FEATURES_SQL = _select(
    "symbol_gap_min, first_trade_of_day, rolling_avg_interval_5, short_gap_flag, risk_change, "
    "trade_count_today_before_trade, cum_pnl_today_before_trade",
    HEURISTIC_CTE,
    "heur",
)
DAILY_FREQUENCY_SQL = _select("trades_today, high_frequency_flag", HEURISTIC_CTE, "heur")
RETROSPECTIVE_PRESSURE_SQL = _select(
    "loss_streak, loss_streak_scaled, 0.30::DOUBLE * short_gap_flag + 0.25::DOUBLE * high_frequency_flag "
    "+ 0.25::DOUBLE * loss_streak_scaled + 0.20::DOUBLE * (CASE WHEN cum_pnl_today_before_trade < 0 THEN 1 ELSE 0 END) "
    "AS pressure",
    HEURISTIC_CTE,
    "heur",
)
QUALITY_SCORES_SQL = _select(
    _mean_known(["stuck_to_plan", "1 - off_plan_trade", "1 - missed_planned_trade"])
    + " AS discipline_score, "
    + _mean_known(
        [
            "entry_ok",
            "1 - entered_too_soon",
            "1 - entered_too_late",
            "1 - exited_too_soon",
            "1 - exited_too_late",
            "1 - premature_exit_flag",
        ]
    )
    + " AS execution_score, "
    + _mean_known(
        [
            "stop_ok",
            "target_ok",
            "1 - poor_risk_reward",
            "1 - incorrect_stop",
            "1 - wrong_position_size",
            "1 - oversized_risk_flag",
        ]
    )
    + " AS risk_management_score",
    HEURISTIC_CTE,
    "heur",
)
_HEUR_SCORE = (
    "least(greatest("
    "0.20::DOUBLE * (CASE WHEN coalesce(duration_rec, 0.0) < 2 THEN 1 ELSE 0 END) "
    "+ 0.20::DOUBLE * (CASE WHEN coalesce(rr_realized, 0.0) < 0.5 THEN 1 ELSE 0 END) "
    "+ 0.15::DOUBLE * (CASE WHEN coalesce(profit, 0.0) < 0 THEN 1 ELSE 0 END) "
    "+ 0.10::DOUBLE * (CASE WHEN coalesce(review_length, 0) = 0 THEN 1 ELSE 0 END) "
    "+ 0.15::DOUBLE * (CASE WHEN coalesce(lots, 0.0) <= 0 THEN 1 ELSE 0 END) "
    "+ 0.20::DOUBLE * (CASE WHEN coalesce(risk_distance, 0.0) = 0 THEN 1 ELSE 0 END), 0.0), 1.0)"
)
HEURISTIC_SCORE_SQL = (
    f"WITH {HEURISTIC_CTE},\nscored AS (SELECT *, {_HEUR_SCORE} AS heuristic_score FROM heur)\n"
    f"SELECT {_KEY}, heuristic_score, CASE WHEN heuristic_score <= 0.35 THEN 'Normal' "
    "WHEN heuristic_score <= 0.65 THEN 'Warning' ELSE 'High Risk' END AS heuristic_label FROM scored"
)
