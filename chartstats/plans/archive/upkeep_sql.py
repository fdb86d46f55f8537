"""DuckDB reference queries for the jobs in ``upkeep``."""

from string import ascii_lowercase, ascii_uppercase

from chartstats.plans.shared_sql import (
    CURRENT_ENTRIES_CTE,
    ENTRIES_CTE,
    HAS_FINITE_MEASURES,
    MEANS,
    MEASURE_LIST,
    shard,
    trim,
)

COUNTRY_KEY_AUDIT_SQL = f"""
WITH spellings AS (
    SELECT country AS raw_country, {trim("country")} AS trimmed, count(*) AS n_rows
    FROM chart_entries GROUP BY ALL)
SELECT raw_country, n_rows,
       CASE WHEN raw_country IS NULL THEN 'missing'
            WHEN trimmed = '' THEN 'worldwide'
            WHEN country = raw_country THEN 'exact'
            WHEN country = trimmed THEN 'padded'
            WHEN country IS NOT NULL THEN 'case'
            ELSE 'unknown' END AS verdict,
       country, market_name
FROM spellings
LEFT JOIN markets ON country = translate(trimmed, '{ascii_lowercase}', '{ascii_uppercase}')
"""

CURRENT_ENTRIES_PROFILE_SQL = f"""
WITH {CURRENT_ENTRIES_CTE},
trimmed AS (SELECT * REPLACE ({trim("country")} AS country) FROM current_rows)
SELECT country, count(*) AS n, count(*) FILTER (is_restated) AS n_restated, {MEANS}
FROM trimmed WHERE country <> '' AND {HAS_FINITE_MEASURES} GROUP BY country
"""

SHARD_SORTED_ENTRIES_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY country NULLS FIRST, chart_date NULLS FIRST, entry_id) - 1
           AS pos
    FROM chart_entries)
SELECT pos, {shard()} AS shard, entry_id, country, chart_date FROM numbered
"""

FILL_MISSING_MEASURES_SQL = f"""
WITH {ENTRIES_CTE},
cells AS (FROM entries UNPIVOT INCLUDE NULLS (value FOR measure IN ({MEASURE_LIST}))),
by_track AS (
    SELECT track_id, measure, value AS usual FROM cells WHERE isfinite(value)
    GROUP BY track_id, measure, value
    QUALIFY row_number() OVER (PARTITION BY track_id, measure ORDER BY count(*) DESC, value) = 1),
by_country AS (
    SELECT country, measure, avg(value) AS mean FROM cells WHERE isfinite(value) GROUP BY ALL)
SELECT DISTINCT entry_id, measure, coalesce(usual, mean) AS filled_value,
       CASE WHEN usual IS NOT NULL THEN 'track' WHEN mean IS NOT NULL THEN 'country' ELSE 'none'
       END AS filled_from
FROM cells
LEFT JOIN by_track USING (track_id, measure) LEFT JOIN by_country USING (country, measure)
WHERE value IS NULL OR NOT isfinite(value)
"""
