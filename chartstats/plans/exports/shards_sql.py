"""DuckDB reference queries for the jobs in ``shards``."""

from chartstats.plans.shared_sql import (
    IS_HEADER,
    LINES_CTE,
    MERGED_CTE,
    RECORDS_CTE,
    WHITE_SPACE,
    shard,
    trim,
)

_DATA_RECORDS_CTE = f"""{RECORDS_CTE},
    data AS (FROM records WHERE is_closed AND {trim("record")} <> '' AND NOT {IS_HEADER})"""


def trimmed_shards_sql(kept: str) -> str:
    """Build a query that shards the merged lines matching ``kept`` and trims each shard's ends."""
    return f"""
    WITH {MERGED_CTE},
    cut AS (SELECT *, {shard()} AS shard FROM merged WHERE {kept}),
    edges AS (
        SELECT shard, min(pos) AS low, max(pos) AS high
        FROM cut WHERE {trim("line")} <> '' GROUP BY shard)
    SELECT shard, pos,
           rtrim(ltrim(line, if(pos = low, {WHITE_SPACE}, '')), if(pos = high, {WHITE_SPACE}, ''))
           AS line
    FROM cut JOIN edges USING (shard) WHERE pos BETWEEN low AND high"""


MERGE_AND_SHARD_SQL = trimmed_shards_sql(kept="pos < n - n % 4")

MERGE_AND_SHARD_LOSSLESS_SQL = (
    f"WITH {MERGED_CTE} SELECT {shard()} AS shard, pos, line FROM merged"
)

SHARD_BY_BYTES_SQL = """
WITH sized AS (
    SELECT *, strlen(line) + 1 AS size,
           sum(size) OVER (ORDER BY file_id, byte_offset) - size AS start,
           (4 * start // sum(size) OVER () + 1)::INT AS shard
    FROM export_lines)
SELECT file_id, byte_offset, shard,
       (start - min(start) OVER (PARTITION BY shard))::BIGINT AS shard_offset
FROM sized
"""

SHARD_BY_COUNTRY_SQL = f"""
WITH {LINES_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY file_id, byte_offset) - 1 AS pos,
           count(*) OVER (PARTITION BY country) AS n
    FROM good)
SELECT country, pos, {shard()} AS shard, file_id, byte_offset FROM numbered
"""

SHARD_RECORDS_WITH_HEADER_SQL = f"""
WITH {_DATA_RECORDS_CTE},
numbered AS (
    SELECT record, row_number() OVER (ORDER BY file_id, byte_offset) - 1 AS pos,
           count(*) OVER () AS n
    FROM data),
cut AS (SELECT *, {shard()} AS shard FROM numbered),
header AS (SELECT record FROM records WHERE {IS_HEADER} ORDER BY file_id, byte_offset LIMIT 1)
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY pos) AS seq, record FROM cut
UNION ALL
SELECT DISTINCT shard, 0, (FROM header) FROM cut WHERE EXISTS (FROM header)
"""

MERGE_EXPORTS_DISTINCT_SQL = f"""
WITH {_DATA_RECORDS_CTE},
firsts AS (
    SELECT record, file_id, byte_offset, count(*) OVER (PARTITION BY record) AS n_copies
    FROM data QUALIFY row_number() OVER (PARTITION BY record ORDER BY file_id, byte_offset) = 1)
SELECT row_number() OVER (ORDER BY file_id, byte_offset) - 1 AS pos, * FROM firsts
"""
