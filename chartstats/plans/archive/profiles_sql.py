"""DuckDB reference queries for the jobs in ``profiles``."""

from chartstats.plans.shared_sql import ENTRIES_CTE, MEANS, format_per_measure, trim

# Omits ``line``: the last digits of a formatted mean depend on floating-point summation order.
FORMAT_KEY_VALUES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT measure AS title, row_number() OVER (PARTITION BY measure ORDER BY country)::INT AS line_no,
       country, avg(value) AS mean
FROM used_values GROUP BY measure, country
UNION ALL
SELECT unnest([{format_per_measure("'{m}'")}]), 0, NULL, NULL
"""

PROFILE_ROLLUP_SQL = f"""
WITH {ENTRIES_CTE},
placed AS (
    SELECT * REPLACE (coalesce(world_region, 'unknown') AS world_region),
           date_trunc('month', chart_date)::DATE AS month_start
    FROM used LEFT JOIN markets USING (country) WHERE chart_date IS NOT NULL)
SELECT CASE grouping(world_region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'all'
       END AS geo_level,
       world_region, country, month_start, count(*) AS n, {MEANS}
FROM placed GROUP BY ROLLUP (world_region, country), ROLLUP (month_start) HAVING n > 0
"""

ROLLING_COUNTRY_PROFILE_SQL = f"""
WITH {ENTRIES_CTE}, days AS (SELECT DISTINCT country, chart_date FROM used)
SELECT days.country, days.chart_date, count(DISTINCT used.chart_date)::INT AS n_days,
       count(*) AS n, {MEANS}
FROM days JOIN used ON used.country = days.country
    AND used.chart_date BETWEEN days.chart_date - 27 AND days.chart_date
GROUP BY ALL
"""

PLAY_WEIGHTED_PROFILE_SQL = f"""
WITH {ENTRIES_CTE}
SELECT country, count(*) AS n, sum(plays)::BIGINT AS total_plays,
       pow(sum(plays), 2) / sum(pow(plays, 2)) AS effective_n,
       {format_per_measure("sum(plays * {m}) / sum(plays) AS avg_{m}")}
FROM used WHERE plays > 0 GROUP BY country
"""

DISTINCT_TRACK_PROFILE_SQL = f"""
WITH {ENTRIES_CTE},
tracks AS (
    SELECT *, count(*) OVER track AS n FROM used WHERE track_id IS NOT NULL
    WINDOW track AS (PARTITION BY country, track_id)
    QUALIFY row_number() OVER (track ORDER BY entry_id DESC) = 1)
SELECT country, count(*) AS n_tracks, sum(n)::BIGINT AS n_rows, {MEANS} FROM tracks GROUP BY country
"""

ARTIST_PROFILE_SQL = f"""
WITH {ENTRIES_CTE},
credited AS (
    SELECT *, unnest(list_distinct(
        list_transform(string_split(artists, ','), lambda name: {trim("name")}))) AS artist
    FROM measured)
SELECT artist, count(*) AS n, count(DISTINCT track_id) AS n_tracks,
       count(DISTINCT nullif(country, '')) AS n_countries, {MEANS}
FROM credited WHERE artist <> '' GROUP BY artist
"""
