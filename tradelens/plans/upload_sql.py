"""Reference SQL (DuckDB dialect) for the upload header queries, over tables
registered as views under their own names."""

from __future__ import annotations

import re

from tradelens import config

_SPACE = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}\x{001C}-\x{001F}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _reduced_map() -> str:
    counts: dict[str, list[str]] = {}
    for h in config.TEMPLATE_HEADERS:
        counts.setdefault(re.sub(r"[^a-z0-9]", "", h.lower()), []).append(h)
    pairs = [(k, v[0]) for k, v in counts.items() if len(v) == 1]
    return " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in pairs)


_TEMPLATE_LIST = ", ".join(_quote(h) for h in config.TEMPLATE_HEADERS)

HEADERS_CTE = f"""cells AS (
  SELECT source_file, CAST(i - 1 AS INTEGER) AS position, headers[i] AS raw
  FROM (SELECT source_file, headers, unnest(range(1, len(headers) + 1)) AS i FROM upload_headers)
),
based AS (
  SELECT *, CASE WHEN {_strip("coalesce(raw, '')")} = '' THEN 'Unnamed' ELSE {_strip("coalesce(raw, '')")} END AS base
  FROM cells
),
deduped AS (
  SELECT source_file, position, raw,
    CASE WHEN nth = 1 THEN base ELSE base || ' (' || CAST(nth AS VARCHAR) || ')' END AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, base ORDER BY position) AS nth FROM based)
),
candidates AS (
  SELECT *, CASE WHEN name IN ({_TEMPLATE_LIST}) THEN name
    ELSE (CASE regexp_replace(lower(name), '[^a-z0-9]', '', 'g') {_reduced_map()} END) END AS candidate
  FROM deduped
),
aligned AS (
  SELECT source_file, position, raw, name,
    CASE WHEN nth = 1 THEN candidate END AS target,
    CASE WHEN nth = 1 THEN candidate WHEN nth > 1 THEN candidate || ' (' || CAST(nth AS VARCHAR) || ')' ELSE name END
      AS final_name
  FROM (
    SELECT *, CASE WHEN candidate IS NOT NULL THEN
      row_number() OVER (PARTITION BY source_file, candidate ORDER BY position) END AS nth
    FROM candidates
  )
)"""

HEADER_DEDUP_SQL = f"WITH {HEADERS_CTE}\nSELECT source_file, position, raw, name FROM deduped"

SCHEMA_ALIGN_SQL = f"WITH {HEADERS_CTE}\nSELECT source_file, position, name, target FROM aligned"

_COLUMNS = ",\n  ".join(
    f"CASE WHEN p.positions[{_quote(h)}] IS NOT NULL THEN c.cells[p.positions[{_quote(h)}] + 1] END AS {col}"
    for h, col in zip(config.TEMPLATE_HEADERS, config.JOURNAL_COLUMNS)
)

UPLOAD_ALIGNMENT_SQL = f"""WITH {HEADERS_CTE},
positions AS (
  SELECT source_file, map_from_entries(list(struct_pack(k := target, v := position))) AS positions
  FROM aligned WHERE target IS NOT NULL GROUP BY source_file
),
lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, source_row) AS rn FROM upload_cells
  ) WHERE rn = 1
)
SELECT h.trader_id, c.source_file, c.source_row, CAST(h.uploaded_at AS TIMESTAMP) AS ingested_at,
  {_COLUMNS}
FROM lines c JOIN upload_headers h USING (source_file) LEFT JOIN positions p USING (source_file)"""
