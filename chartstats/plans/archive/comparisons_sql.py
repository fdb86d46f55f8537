"""DuckDB SQL equivalents of the jobs in ``comparisons``."""

from chartstats.plans.shared_sql import ENTRIES_CTE, format_per_measure

COUNTRY_METRIC_RANKING_SQL = f"""
WITH {ENTRIES_CTE},
means AS (SELECT measure, country, avg(value) AS mean FROM market_values GROUP BY ALL),
overall AS (SELECT measure, avg(value) AS overall FROM market_values GROUP BY ALL)
SELECT measure, country, mean,
       rank() OVER (PARTITION BY measure ORDER BY round(mean, 6) DESC)::INT AS place,
       mean / nullif(overall, 0) AS relative_mean
FROM means JOIN overall USING (measure)
"""

COUNTRY_VARIANCE_SHARE_SQL = f"""
WITH {ENTRIES_CTE},
centred AS (
    SELECT *, avg(value) OVER (PARTITION BY measure, country) AS own,
           avg(value) OVER (PARTITION BY measure) AS overall
    FROM market_values)
SELECT measure, count(*) AS n, count(DISTINCT country)::INT AS n_countries,
       sum(pow(own - overall, 2)) AS between_ss, sum(pow(value - own, 2)) AS within_ss,
       if(min(value) < max(value), between_ss / (between_ss + within_ss), NULL) AS country_share
FROM centred GROUP BY measure
"""

COUNTRY_VS_WORLDWIDE_SQL = f"""
WITH {ENTRIES_CTE},
hits AS (SELECT DISTINCT chart_date, track_id, true AS is_hit FROM measured WHERE country = ''),
days AS (
    SELECT country, chart_date, count(*) AS n, count(is_hit) AS n_hits, {format_per_measure("avg({m}) AS {m}")}
    FROM measured LEFT JOIN hits USING (chart_date, track_id) GROUP BY ALL)
SELECT own.country, count(*)::INT AS n_days, sum(own.n_hits) / sum(own.n) AS worldwide_share,
       {format_per_measure("avg(own.{m}) / nullif(avg(world.{m}), 0) AS {m}_ratio")}
FROM days own JOIN days world USING (chart_date)
WHERE own.country <> '' AND world.country = '' GROUP BY own.country
"""

COUNTRY_TRACK_OVERLAP_SQL = f"""
WITH {ENTRIES_CTE},
charted AS (
    SELECT country, track_id, count(*) OVER (PARTITION BY country) AS n
    FROM entries WHERE country <> '' AND track_id IS NOT NULL GROUP BY country, track_id)
SELECT a.country AS country_a, b.country AS country_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM charted a JOIN charted b USING (track_id) WHERE a.country < b.country
GROUP BY a.country, b.country, a.n, b.n
"""
