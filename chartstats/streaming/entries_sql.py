"""DuckDB SQL for the expected results of the ``entries`` streams after all input is processed."""

from chartstats.plans.shared_sql import (
    CURRENT_ENTRIES_CTE,
    ENTRIES_CTE,
    MEASURE_LIST,
    format_per_measure,
)

STREAM_DAILY_PROFILE_SQL = f"""
WITH {ENTRIES_CTE},
once AS (
    SELECT DISTINCT ON (entry_id) *, timezone('UTC', loaded_at)::DATE - chart_date > 7 AS is_late
    FROM used WHERE chart_date IS NOT NULL)
SELECT country, chart_date, count(*) FILTER (NOT is_late) AS n, count(*) FILTER (is_late) AS n_late,
       {format_per_measure("avg({m}) FILTER (NOT is_late) AS avg_{m}")}
FROM once GROUP BY ALL
"""

STREAM_CURRENT_ENTRIES_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}
SELECT chart_code, chart_date, daily_rank, entry_id, track_id, country, plays, {MEASURE_LIST},
       loaded_at
FROM current_rows
"""
