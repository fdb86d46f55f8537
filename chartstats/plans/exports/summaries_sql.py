"""DuckDB reference queries for the jobs in ``summaries``."""

from chartstats.plans.shared_sql import LINES_CTE, MEANS, SUMS

GROUP_SUM_COUNT_SQL = f"""
WITH {LINES_CTE} SELECT file_id, country, count(*) AS n, {SUMS} FROM good GROUP BY ALL
"""

MERGE_SUM_COUNT_SQL = f"""
WITH {LINES_CTE}
SELECT country, count(DISTINCT file_id) AS n_files, count(*) AS n, {SUMS}, {MEANS}
FROM good GROUP BY country
"""

INCREMENTAL_COUNTRY_PROFILE_SQL = f"""
WITH {LINES_CTE},
counting AS (
    FROM export_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1)
SELECT country, count(DISTINCT file_id) AS n_files, count(*) AS n, {MEANS}
FROM good JOIN counting USING (file_id) GROUP BY country
"""
