"""DuckDB reference queries for the jobs in ``loading``."""

from chartstats.plans.shared_sql import (
    CURRENT_ENTRIES_CTE,
    HAS_NUMERIC_MEASURES,
    LINES_CTE,
    MEASURE_LIST,
    CAST_UNQUOTED_MEASURES,
    RECORDS_CTE,
    format_per_measure,
    number,
    trim,
)
from chartstats.schema import FIELD_POSITIONS, FIELD_TYPES, PROFILE_POSITIONS

_TYPE_PATTERNS = {
    "INT": "[+-]?[0-9]+",
    "BIGINT": "[+-]?[0-9]+",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "BOOLEAN": "(?i)true|false",
}


def _cast_field(name: str, spelling: str | None = None) -> str:
    field = f"fields[{FIELD_POSITIONS[name] + 1}]"
    sql_type = FIELD_TYPES[name]
    if name in PROFILE_POSITIONS:
        return name
    if sql_type == "STRING":
        return f"nullif({field}, '') AS {name}"
    if sql_type == "DOUBLE":
        return f"{number(field)} AS {name}"
    matches_pattern = (
        f"regexp_full_match({trim(field)}, '{spelling or _TYPE_PATTERNS[sql_type]}')"
    )
    is_year_zero = f"starts_with({trim(field)}, '0000-')"
    cast_expr = f"try_cast({trim(field)} AS {sql_type})"
    return f"if({matches_pattern} AND NOT {is_year_zero}, {cast_expr}, NULL) AS {name}"


SCAN_CSV_RECORDS_SQL = f"""
WITH {RECORDS_CTE} SELECT file_id, record_no, line_no, n_lines, is_closed, fields FROM records
"""

LOAD_CHART_TABLE_SQL = f"""
WITH {RECORDS_CTE},
measured AS (SELECT *, {trim("fields[7]")} AS country, {CAST_UNQUOTED_MEASURES} FROM records)
SELECT file_id, record_no, {", ".join(map(_cast_field, FIELD_TYPES))} FROM measured WHERE {HAS_NUMERIC_MEASURES}
"""

_INCOMING_ROWS_CTE = f"""{LINES_CTE},
offered AS (
    SELECT file_id, byte_offset, {_cast_field("chart_code")}, {_cast_field("chart_date")},
           {_cast_field("daily_rank", "[0-9]{1,9}")}, fields[1] AS track_id, country,
           {_cast_field("plays", "[0-9]{1,18}")}, {MEASURE_LIST}
    FROM good)"""

UPSERT_EXPORTS_SQL = f"""
WITH {_INCOMING_ROWS_CTE}, {CURRENT_ENTRIES_CTE},
versions AS (FROM offered UNION ALL BY NAME FROM current_rows)
SELECT chart_code, chart_date, daily_rank,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN count(entry_id) OVER slot > 0 THEN 'updated'
            ELSE 'inserted' END AS action,
       track_id, country, plays, {MEASURE_LIST}
FROM versions
WHERE chart_code IS NOT NULL AND chart_date IS NOT NULL AND daily_rank IS NOT NULL
WINDOW slot AS (PARTITION BY chart_code, chart_date, daily_rank)
QUALIFY row_number() OVER (slot ORDER BY file_id DESC NULLS LAST, byte_offset DESC) = 1
"""

PREVIEW_UPSERT_SQL = f"""
WITH {_INCOMING_ROWS_CTE}, {CURRENT_ENTRIES_CTE},
compared AS (
    SELECT chart_code, chart_date, entry_id, o.track_id = c.track_id AS same_track,
           o.country IS NOT DISTINCT FROM {trim("c.country")}
           AND o.plays IS NOT DISTINCT FROM c.plays
           AND {format_per_measure("o.{m} IS NOT DISTINCT FROM c.{m}", " AND ")} AS same_values
    FROM offered o LEFT JOIN current_rows c USING (chart_code, chart_date, daily_rank)
    WHERE chart_code IS NOT NULL AND chart_date IS NOT NULL AND daily_rank IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY chart_code, chart_date, daily_rank ORDER BY file_id DESC, byte_offset DESC
    ) = 1)
SELECT chart_code, min(chart_date) AS first_date, max(chart_date) AS last_date,
       count(*) - count(entry_id) AS n_new,
       count(*) FILTER (same_track AND same_values) AS n_same,
       count(entry_id) FILTER (same_track IS NOT TRUE) AS n_other_track,
       count(*) FILTER (same_track AND NOT same_values) AS n_restated
FROM compared GROUP BY chart_code
"""
