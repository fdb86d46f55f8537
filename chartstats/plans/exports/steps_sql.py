"""DuckDB reference queries for the jobs in ``steps``."""

from chartstats.plans.exports.shards_sql import trimmed_shards_sql
from chartstats.plans.shared_sql import (
    LINES_CTE,
    MEANS,
    MERGED_CTE,
    CAST_RAW_MEASURES,
    format_per_measure,
    shard,
    trim,
)

_LINE_KEY_AND_COUNTRY = "file_id, byte_offset, fields[7] AS country"
_QUOTE_STRIPPED_MEASURES = format_per_measure(
    """replace(fields[{i}], '"', '') AS {m}"""
)

PARSE_CSV_LINES_SQL = (
    f"WITH {LINES_CTE} SELECT file_id, byte_offset, fields FROM parsed"
)

PROJECT_POSITIONS_SQL = f"""
WITH {LINES_CTE} SELECT {_LINE_KEY_AND_COUNTRY}, {format_per_measure("fields[{i}] AS {m}")} FROM parsed
"""

DROP_HEADER_LINES_SQL = (
    f"WITH {LINES_CTE} SELECT file_id, byte_offset, line FROM unlike_first"
)

DROP_HEADER_KEYS_SQL = (
    f"{PROJECT_POSITIONS_SQL} WHERE lower(country) IS DISTINCT FROM 'country'"
)

DROP_EMPTY_KEYS_SQL = f"{PROJECT_POSITIONS_SQL} WHERE country <> ''"

TRIM_COLUMNS_SQL = f"""
WITH {LINES_CTE}
SELECT file_id, byte_offset, {trim("fields[7]")} AS country, {format_per_measure(trim("fields[{i}]") + " AS {m}")}
FROM parsed
"""

STRIP_QUOTES_SQL = f"WITH {LINES_CTE} SELECT {_LINE_KEY_AND_COUNTRY}, {_QUOTE_STRIPPED_MEASURES} FROM parsed"

CAST_MEASURES_SQL = (
    f"WITH {LINES_CTE} SELECT {_LINE_KEY_AND_COUNTRY}, {CAST_RAW_MEASURES} FROM parsed"
)

GROUP_MEANS_SQL = f"WITH {LINES_CTE} SELECT country, {MEANS} FROM good GROUP BY country"

SORT_BY_KEY_SQL = f"{GROUP_MEANS_SQL} ORDER BY country"

CONCAT_ORDERED_SQL = (
    f"WITH {MERGED_CTE} SELECT file_id, byte_offset, line, pos FROM merged"
)

ASSIGN_SHARDS_SQL = f"""
WITH {MERGED_CTE} SELECT file_id, byte_offset, pos, {shard()} AS shard FROM merged
"""

TRIM_SHARD_EDGES_SQL = trimmed_shards_sql(kept="true")

WRITE_SHARDS_SQL = f"WITH {MERGED_CTE} SELECT line, {shard()} AS shard FROM merged"
