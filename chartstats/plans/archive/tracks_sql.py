"""DuckDB reference queries for the jobs in ``tracks``."""

from chartstats.plans.shared_sql import ENTRIES_CTE, MEASURE_LIST

TOP_TRACKS_PER_COUNTRY_SQL = f"""
WITH {ENTRIES_CTE},
tracks AS (
    SELECT country, track_id, arg_max(title, entry_id) FILTER (title IS NOT NULL) AS title,
           count(*) AS n, count(DISTINCT chart_date)::INT AS n_days, min(daily_rank) AS best_rank,
           count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
    FROM used GROUP BY country, track_id)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY n DESC, track_id)::INT AS place,
       * EXCLUDE (country)
FROM tracks WHERE track_id IS NOT NULL QUALIFY place <= 10
"""

TRACK_CHART_RUNS_SQL = """
WITH marked AS (
    SELECT *, chart_date
              - dense_rank() OVER (PARTITION BY chart_code, track_id ORDER BY chart_date)::INT
           AS run
    FROM chart_entries
    WHERE chart_code IS NOT NULL AND track_id IS NOT NULL AND chart_date IS NOT NULL)
SELECT chart_code, track_id,
       row_number() OVER (PARTITION BY chart_code, track_id ORDER BY min(chart_date))::INT
       AS run_no,
       min(chart_date) AS first_date, max(chart_date) AS last_date,
       count(DISTINCT chart_date)::INT AS n_days, min(daily_rank) AS best_rank
FROM marked GROUP BY chart_code, track_id, run
"""

TRACK_MEASURE_HISTORY_SQL = f"""
WITH {ENTRIES_CTE},
states AS (
    SELECT *, [{MEASURE_LIST}] AS state FROM measured
    WHERE track_id IS NOT NULL AND chart_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, chart_date ORDER BY entry_id DESC) = 1),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY track_id ORDER BY chart_date))
SELECT track_id, row_number() OVER track::INT AS version_no, chart_date AS valid_from,
       lead(chart_date) OVER track AS valid_to, {MEASURE_LIST}
FROM changes WINDOW track AS (PARTITION BY track_id ORDER BY chart_date)
"""

PROFILE_CHANGE_SOURCES_SQL = f"""
WITH {ENTRIES_CTE},
sides AS (
    SELECT country, measure, track_id, chart_date, value::DECIMAL(38, 18) AS value,
           unnest([0, 1]) AS ago
    FROM used_values WHERE track_id IS NOT NULL AND chart_date IS NOT NULL),
marked AS (
    SELECT *, (date_trunc('month', chart_date) + to_months(ago))::DATE AS month_start,
           min(ago) OVER track + max(ago) OVER track AS fate,
           count(*) OVER (PARTITION BY country, month_start, measure, ago) AS n_side,
           avg(value) FILTER (ago = 1) OVER month AS previous_mean,
           avg(value) FILTER (ago = 0) OVER month AS mean
    FROM sides
    WINDOW month AS (PARTITION BY country, month_start, measure),
           track AS (PARTITION BY country, month_start, measure, track_id)),
pulls AS (
    SELECT country, month_start, measure, previous_mean, mean, fate,
           (1 - 2 * ago) * count(*) / n_side * (avg(value) - previous_mean) AS pull
    FROM marked WHERE previous_mean IS NOT NULL AND mean IS NOT NULL
    GROUP BY country, month_start, measure, previous_mean, mean, fate, ago, n_side)
SELECT country, month_start, measure, previous_mean, mean,
       sum(if(fate = 0, pull, 0)) AS from_entered, sum(if(fate = 2, pull, 0)) AS from_left,
       sum(if(fate = 1, pull, 0)) AS from_stayed
FROM pulls GROUP BY ALL
"""
