"""DuckDB reference queries for the jobs in ``overlap``."""

from chartstats.plans.shared_sql import LINES_CTE, trim

_DISTINCT_LINES_CTE = (
    f"{LINES_CTE}, held AS (SELECT DISTINCT file_id, {trim('line')} AS text FROM good)"
)

EXPORT_OVERLAP_SQL = f"""
WITH {_DISTINCT_LINES_CTE},
traced AS (SELECT file_id, min(file_id) OVER (PARTITION BY text) AS origin_file_id FROM held)
SELECT file_id, origin_file_id, count(*) AS n_texts,
       count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS share
FROM traced GROUP BY file_id, origin_file_id
"""

OVERLAPPING_EXPORT_GROUPS_SQL = f"""
WITH RECURSIVE {_DISTINCT_LINES_CTE},
links AS MATERIALIZED (
    SELECT DISTINCT a.file_id AS a, b.file_id AS b FROM held a JOIN held b USING (text)),
reached (file_id, other) AS (
    SELECT DISTINCT file_id, file_id FROM export_lines
    UNION SELECT file_id, b FROM reached JOIN links ON a = other),
grouped AS (SELECT file_id, min(other) AS group_id FROM reached GROUP BY file_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS n_files FROM grouped
"""

EXPORT_VERSION_DIFF_SQL = """
WITH pairs AS (
    SELECT file_id, file_name,
           lag(file_id) OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) AS previous
    FROM export_files QUALIFY previous IS NOT NULL),
bags AS (SELECT file_id, line, count(*) AS n FROM export_lines GROUP BY ALL),
common AS (
    SELECT pairs.file_id, sum(least(newer.n, older.n))::BIGINT AS n
    FROM pairs JOIN bags newer USING (file_id)
    JOIN bags older ON older.file_id = previous AND older.line = newer.line
    GROUP BY ALL),
texts AS (SELECT file_id, list(line ORDER BY byte_offset) AS lines FROM export_lines GROUP BY ALL)
SELECT pairs.file_id, previous AS previous_file_id, file_name, coalesce(common.n, 0) AS n_common,
       coalesce(len(newer.lines), 0) - n_common AS n_added,
       coalesce(len(older.lines), 0) - n_common AS n_removed,
       newer.lines IS NOT DISTINCT FROM older.lines AS is_identical
FROM pairs LEFT JOIN common USING (file_id) LEFT JOIN texts newer USING (file_id)
LEFT JOIN texts older ON older.file_id = previous
"""
