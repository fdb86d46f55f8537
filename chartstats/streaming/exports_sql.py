"""DuckDB SQL for the expected results of the ``exports`` streams after all input is processed."""

from chartstats.plans.shared_sql import (
    HAS_NUMERIC_MEASURES,
    IS_HEADER,
    LINES_CTE,
    MEANS,
)

STREAM_COUNTRY_PROFILE_SQL = f"""
WITH {LINES_CTE} SELECT country, count(*) AS n, {MEANS} FROM good GROUP BY country
"""

STREAM_FEED_HEALTH_SQL = f"""
WITH {LINES_CTE}
SELECT feed, timezone('UTC', arrived_at)::DATE AS arrival_date,
       count(*) FILTER ({HAS_NUMERIC_MEASURES}) AS n_good,
       count(*) FILTER ({IS_HEADER} AND NOT ({HAS_NUMERIC_MEASURES})) AS n_header,
       count(*) - n_good - n_header AS n_bad, n_bad / count(*) AS bad_share
FROM lines LEFT JOIN export_files USING (file_id) GROUP BY feed, arrival_date
"""
