"""DuckDB reference queries for the jobs in ``uploads``."""

from chartstats.plans.shared_sql import (
    HAS_NUMERIC_MEASURES,
    MEANS,
    format_per_measure,
    number,
    build_records_cte,
    trim,
)

SPLIT_LINES_SQL = """
WITH split AS (
    SELECT upload_id, string_split(rtrim(body, chr(10)), chr(10)) AS lines
    FROM upload_texts WHERE body = '' OR rtrim(body, chr(10)) <> '')
SELECT upload_id, generate_subscripts(lines, 1) - 1 AS pos, unnest(lines) AS line FROM split
"""

_MEASURES_BY_HEADER = format_per_measure(
    number("fields[list_position(names, '{m}')]") + " AS {m}"
)
_COUNTRY_BY_HEADER = trim("fields[list_position(names, 'country')]")

UPLOAD_PROFILE_BY_HEADER_SQL = f"""
WITH upload_lines (file_id, byte_offset, line) AS ({SPLIT_LINES_SQL}),
{build_records_cte("upload_lines")},
headers AS (
    SELECT file_id, list_transform(fields, lambda name: lower({trim("name")})) AS names
    FROM records WHERE record_no = 0),
picked AS (
    SELECT file_id, {_COUNTRY_BY_HEADER} AS country, {_MEASURES_BY_HEADER}
    FROM records JOIN headers USING (file_id) WHERE record_no > 0)
SELECT country, count(DISTINCT file_id) AS n_uploads, count(*) AS n, {MEANS}
FROM picked WHERE country <> '' AND {HAS_NUMERIC_MEASURES} GROUP BY country
"""
