"""DuckDB reference queries for the jobs in ``quality``."""

from chartstats.plans.shared_sql import (
    HAS_NUMERIC_MEASURES,
    IS_HEADER,
    LINES_CTE,
    RECORDS_CTE,
    LINE_WITHOUT_CR,
    format_per_measure,
    number,
    trim,
)

VALIDATE_NUMERIC_SQL = f"""
WITH {LINES_CTE}
SELECT file_id, byte_offset,
       {format_per_measure(number("fields[{i}]") + " IS NOT NULL AS {m}_ok")},
       {format_per_measure("{m} IS NOT NULL AS {m}_ok_unquoted")}
FROM lines
"""

FLAG_MALFORMED_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT file_id, byte_offset, {LINE_WITHOUT_CR} = '' OR fields IS NULL AS is_malformed,
       if(is_malformed, NULL, len(fields))::INT AS field_count
FROM parsed
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {LINES_CTE},
places AS (
    SELECT file_id, byte_offset,
           row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS line_no
    FROM export_lines)
SELECT file_id, line_no, byte_offset,
       CASE WHEN {trim("line")} = '' THEN 'blank'
            WHEN fields IS NULL THEN 'unbalanced'
            WHEN len(fields) < 24 THEN 'short'
            ELSE 'not_numeric' END AS reason,
       CASE WHEN reason <> 'not_numeric' THEN NULL
            {format_per_measure("WHEN {m} IS NULL THEN {i} - 1", " ")} END AS bad_field,
       line
FROM unlike_first JOIN places USING (file_id, byte_offset)
WHERE NOT ({HAS_NUMERIC_MEASURES})
"""

EXPORT_FILE_AUDIT_SQL = f"""
WITH {LINES_CTE},
classed AS (
    SELECT *, CASE WHEN {trim("line")} = '' THEN 'blank'
                   WHEN fields IS NULL THEN 'unbalanced'
                   WHEN {IS_HEADER} THEN 'header'
                   WHEN len(fields) < 24 THEN 'short'
                   WHEN {HAS_NUMERIC_MEASURES} THEN 'good'
                   ELSE 'not_numeric' END AS class
    FROM lines)
SELECT file_id, file_name, count(line) AS n_lines,
       coalesce(sum(strlen(line) + 1), 0)::BIGINT AS n_bytes,
       count(*) FILTER (ends_with(line, chr(13))) AS n_crlf,
       count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'unbalanced') AS n_unbalanced,
       count(*) FILTER (class = 'header') AS n_header,
       count(*) FILTER (class = 'short') AS n_short,
       count(*) FILTER (class = 'not_numeric') AS n_not_numeric,
       count(*) FILTER (class = 'good') AS n_good,
       coalesce(arg_min(class, byte_offset) = 'header', false) AS starts_with_header
FROM classed FULL JOIN export_files USING (file_id)
GROUP BY ALL
"""

FIELD_CENSUS_SQL = f"""
WITH {RECORDS_CTE},
cells AS (
    SELECT (generate_subscripts(fields, 1) - 1)::INT AS field_no, unnest(fields) AS value
    FROM records WHERE NOT {IS_HEADER}),
read AS (SELECT *, {number("value")} AS x FROM cells)
SELECT field_no, count(*) AS n_present, count(*) FILTER ({trim("value")} = '') AS n_blank,
       count(x) AS n_numeric, count(DISTINCT value) AS n_distinct,
       max(length(value))::INT AS max_length,
       min(x) FILTER (isfinite(x)) AS min_number, max(x) FILTER (isfinite(x)) AS max_number
FROM read GROUP BY field_no
"""

EXPORT_DIALECTS_SQL = rf"""
WITH {LINES_CTE},
shapes AS (
    SELECT file_id, line, len(fields)::INT AS width,
           count(*) OVER (PARTITION BY file_id, len(fields)) AS n_alike,
           regexp_replace(line, '\\[\\"]', 'x', 'g') AS unescaped,
           string_split(regexp_replace(unescaped, '"[^"]*"', '"', 'g'), ',') AS shape,
           len(list_filter(shape, lambda field: field[1] = '"')) AS n_quoted
    FROM parsed WHERE fields IS NOT NULL AND {trim("line")} <> '')
SELECT file_id,
       CASE avg(ends_with(line, chr(13))::INT) WHEN 0 THEN 'lf' WHEN 1 THEN 'crlf' ELSE 'mixed'
       END AS line_ending,
       CASE WHEN max(n_quoted) = 0 THEN 'none'
            WHEN avg((n_quoted = width)::INT) > 0.5 THEN 'every_field'
            ELSE 'where_needed' END AS quoting,
       ['none', 'doubled', 'backslash', 'both'][
           1 + bool_or(len(list_filter(shape, lambda field: field[:2] = '""')) > 0)::INT
           + 2 * bool_or(len(string_split(line, '"')) > len(string_split(unescaped, '"')))::INT
       ] AS quote_escape,
       first(width ORDER BY n_alike DESC, width) AS usual_field_count,
       max(n_alike) / count(*) AS usual_share
FROM shapes GROUP BY file_id
"""
