"""DuckDB reference query for the job in ``chained``."""

from chartstats.plans.shared_sql import LINES_CTE, MEANS, MERGED_CTE, shard

SHARD_THEN_PROFILE_SQL = f"""
WITH {LINES_CTE}, {MERGED_CTE}
SELECT {shard()} AS shard, country, count(*) AS n_good, {MEANS}
FROM good JOIN merged USING (file_id, byte_offset) GROUP BY ALL
UNION ALL
SELECT 0, country, count(*), {MEANS} FROM good GROUP BY country
"""
