"""DuckDB reference query for the job in ``manifest``, assuming intact shards."""

from chartstats.plans.shared_sql import MERGED_CTE, shard

SHARD_MANIFEST_SQL = f"""
WITH {MERGED_CTE}
SELECT {shard()} AS shard, count(*) AS n_lines, sum(strlen(line) + 1)::BIGINT AS n_bytes,
       0::BIGINT AS n_missing, 0::BIGINT AS n_unexpected, 0::BIGINT AS n_misplaced
FROM merged GROUP BY shard
"""
