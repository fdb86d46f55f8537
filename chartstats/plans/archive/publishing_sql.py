"""DuckDB reference query for ``publishing.chart_movements``."""

from chartstats.plans.shared_sql import CURRENT_ENTRIES_CTE

CHART_MOVEMENTS_SQL = f"""
WITH {CURRENT_ENTRIES_CTE},
lists AS (
    SELECT chart_code, chart_date,
           lag(chart_date) OVER (PARTITION BY chart_code ORDER BY chart_date) AS previous_date
    FROM current_rows GROUP BY chart_code, chart_date),
ranks AS (
    SELECT chart_code, chart_date, track_id, min(daily_rank) AS chart_rank
    FROM current_rows WHERE track_id IS NOT NULL GROUP BY ALL),
previous AS (
    SELECT l.chart_code, l.chart_date, track_id, chart_rank AS previous_rank
    FROM lists l JOIN ranks r ON r.chart_code = l.chart_code AND r.chart_date = l.previous_date)
SELECT chart_code, chart_date, track_id, chart_rank, previous_date, previous_rank,
       CASE WHEN chart_rank IS NULL THEN 'out'
            WHEN chart_rank < previous_rank THEN 'up'
            WHEN chart_rank > previous_rank THEN 'down'
            WHEN chart_rank = previous_rank THEN 'same'
            WHEN count(chart_rank) OVER so_far > 1 THEN 'back'
            ELSE 'new' END AS movement,
       min(chart_rank) OVER so_far AS peak_rank, (count(chart_rank) OVER so_far)::INT AS n_lists
FROM (FROM ranks FULL JOIN previous USING (chart_code, chart_date, track_id))
JOIN lists USING (chart_code, chart_date)
WINDOW so_far AS (PARTITION BY chart_code, track_id ORDER BY chart_date)
"""
