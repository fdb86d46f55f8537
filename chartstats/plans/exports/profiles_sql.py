"""DuckDB reference queries for the jobs in ``profiles``.

The report's ``line`` column is omitted because a mean's last digits depend on summation order.
"""

from chartstats.plans.shared_sql import (
    HAS_NUMERIC_MEASURES,
    LINES_CTE,
    MEANS,
    MEASURE_LIST,
    CAST_RAW_MEASURES,
    RECORDS_CTE,
)

_ACCEPTED_RECORDS_CTE = f"""{RECORDS_CTE},
    typed AS (SELECT fields[7] AS country, {CAST_RAW_MEASURES} FROM records),
    by_record AS (FROM typed WHERE country <> '' AND lower(country) <> 'country' AND {HAS_NUMERIC_MEASURES})
"""
_ACCEPTED_LINES_CTE = (
    f"{LINES_CTE}, by_line AS (FROM unlike_first WHERE {HAS_NUMERIC_MEASURES})"
)

COUNTRY_PROFILE_SQL = f"""
WITH {_ACCEPTED_RECORDS_CTE} SELECT country, {MEANS} FROM by_record GROUP BY country
"""

COUNTRY_PROFILE_ALL_KEYS_SQL = f"""
WITH {_ACCEPTED_LINES_CTE} SELECT country, {MEANS} FROM by_line GROUP BY country
"""

PROFILE_VARIANT_DIFF_SQL = f"""
WITH {_ACCEPTED_RECORDS_CTE}, {_ACCEPTED_LINES_CTE},
sides AS (
    SELECT 'record' AS side, country, {MEASURE_LIST} FROM by_record
    UNION ALL SELECT 'line', country, {MEASURE_LIST} FROM by_line)
SELECT country, measure,
       count(*) FILTER (side = 'record') AS n_record,
       avg(value) FILTER (side = 'record') AS mean_record,
       count(*) FILTER (side = 'line') AS n_line,
       avg(value) FILTER (side = 'line') AS mean_line
FROM (UNPIVOT sides ON {MEASURE_LIST} INTO NAME measure VALUE value)
GROUP BY ALL
"""
