"""DuckDB SQL equivalents of the jobs in ``distributions``."""

from itertools import combinations

from chartstats.plans.shared_sql import ENTRIES_CTE
from chartstats.schema import MEASURES

COUNTRY_MEASURE_DISTRIBUTION_SQL = f"""
WITH {ENTRIES_CTE}
SELECT country, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std_dev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM used_values GROUP BY ALL
"""

MEASURE_HISTOGRAMS_SQL = f"""
WITH {ENTRIES_CTE},
widths (measure, width) AS (
    VALUES ('duration', 15000::DOUBLE), ('energy', 0.0625), ('loudness', 1),
           ('speechiness', 0.03125), ('tempo', 5)),
bins AS (
    SELECT country, measure, least(greatest(floor(value / width), -1000), 1000)::INT AS bin_no,
           width, count(*) AS n
    FROM used_values JOIN widths USING (measure) GROUP BY ALL)
SELECT country, measure, bin_no, bin_no * width AS bin_start, n,
       n / sum(n) OVER (PARTITION BY country, measure) AS share
FROM bins
"""

MEASURE_CORRELATIONS_SQL = f"WITH {ENTRIES_CTE}" + "UNION ALL".join(f"""
    SELECT country, '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n,
           if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL)
           AS correlation
    FROM used SEMI JOIN markets USING (country) GROUP BY country
    """ for a, b in combinations(sorted(MEASURES), 2))

MEASURE_OUTLIERS_SQL = f"""
WITH {ENTRIES_CTE},
quartiles AS (
    SELECT country, measure, list(value ORDER BY value)[(count(*) + 3) // 4] AS q1,
           list(value ORDER BY value)[(3 * count(*) + 3) // 4] AS q3
    FROM used_values GROUP BY ALL)
SELECT DISTINCT entry_id, measure, country, value AS observed,
       q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM used_values JOIN quartiles USING (country, measure)
WHERE value < low_fence OR value > high_fence
"""
