"""DuckDB reference queries for the jobs in ``timelines``."""

from chartstats.plans.shared_sql import ENTRIES_CTE

COUNTRY_MEASURE_TREND_SQL = f"""
WITH {ENTRIES_CTE},
points AS (
    SELECT *, chart_date - min(chart_date) OVER (PARTITION BY country) AS x FROM daily)
SELECT country, measure, count(*)::INT AS n_days, regr_slope(day_mean, x) AS slope_per_day,
       regr_intercept(day_mean, x) AS fitted_first,
       fitted_first + slope_per_day * max(x) AS fitted_last
FROM points GROUP BY country, measure HAVING n_days >= 2
"""

PROFILE_SHIFT_DAYS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT country, today.chart_date, measure, today.day_mean, avg(past.day_mean) AS baseline,
       count(*)::INT AS n_history
FROM daily today JOIN daily past USING (country, measure)
WHERE today.chart_date - past.chart_date BETWEEN 1 AND 28
GROUP BY country, today.chart_date, measure, today.day_mean
HAVING n_history >= 14
   AND abs(today.day_mean - baseline) > 3 * stddev_samp(past.day_mean)
   AND abs(today.day_mean - baseline) > 0.01 * abs(baseline)
"""

CHART_COVERAGE_GAPS_SQL = """
WITH sizes AS (
    SELECT chart_code, chart_date, count(DISTINCT daily_rank)::INT AS size FROM chart_entries
    WHERE chart_code IS NOT NULL AND chart_date IS NOT NULL AND daily_rank IS NOT NULL
    GROUP BY ALL),
calendar AS (
    SELECT chart_code, max(size) AS depth,
           unnest(generate_series(min(chart_date), max(chart_date), INTERVAL 1 DAY))::DATE
           AS chart_date
    FROM sizes GROUP BY chart_code),
gaps AS (
    SELECT *, if(size IS NULL, 'missing', 'short') AS kind,
           chart_date - row_number() OVER (PARTITION BY chart_code, kind ORDER BY chart_date)::INT
           AS run
    FROM calendar LEFT JOIN sizes USING (chart_code, chart_date) WHERE coalesce(size, 0) < depth)
SELECT chart_code, min(chart_date) AS first_date, max(chart_date) AS last_date, kind,
       count(*)::INT AS n_days, depth, sum(depth - coalesce(size, 0))::BIGINT AS n_absent
FROM gaps GROUP BY chart_code, kind, depth, run
"""
