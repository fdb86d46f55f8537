"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries live in a ``*_sql`` module next to each job's module, and the tests compare job output
against them. They share no code with the jobs, and read the input tables as views.
"""

from chartstats.schema import FIELD_POSITIONS, MEASURES

WHITE_SPACE = "(" + " || ".join(f"chr({code})" for code in range(33)) + ")"

_DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
_HEXADECIMAL_PATTERN = (
    r"0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
)
_HEX_PARTS_PATTERN = r"(?i)0x([0-9a-f]*)\.?([0-9a-f]*)p([+-]?[0-9]+)"


def format_per_measure(template: str, separator: str = ", ") -> str:
    """Render ``template`` per measure; ``{m}`` is its name and ``{i}`` its index in ``fields``."""
    return separator.join(
        template.replace("{m}", name).replace("{i}", str(FIELD_POSITIONS[name] + 1))
        for name in MEASURES
    )


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing characters U+0000 to U+0020 from ``expr``."""
    return f"trim({expr}, {WHITE_SPACE})"


def number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a double, yielding null if it is invalid."""
    integer, fraction, exponent = (
        f"regexp_extract(t, '{_HEX_PARTS_PATTERN}', {i})" for i in (1, 2, 3)
    )
    return f"""list_transform([{trim(expr)}], lambda t: CASE
        WHEN regexp_full_match(t, '[+-]?(NaN|Infinity)') THEN try_cast(t AS DOUBLE)
        WHEN regexp_full_match(t, '[+-]?{_DECIMAL_PATTERN}') THEN try_cast(rtrim(t, 'fFdD') AS DOUBLE)
        WHEN regexp_full_match(t, '[+-]?{_HEXADECIMAL_PATTERN}')
        THEN if(t[1] = '-', -1, 1) * try_cast('0x' || {integer} || {fraction} AS UBIGINT)::DOUBLE
             * pow(2, try_cast({exponent} AS INT) - 4 * length({fraction}))
        END)[1]"""


def unescaped_quote_count_sql(expr: str) -> str:
    """Return SQL that counts the quotes in ``expr`` that are not backslash-escaped."""
    return rf"""len(list_filter(regexp_extract_all({expr}, '\\*"'), lambda q: len(q) % 2 = 1))"""


def fields(expr: str) -> str:
    """Return SQL that parses ``expr`` into CSV field values, yielding null on an unclosed quote."""
    raw_fields = rf"""regexp_extract_all(
        {expr} || ',', '((?:\\[\\"]?|"(?:\\[\\"]?|[^"\\])*"|[^,"\\])*),', 1)"""
    return rf"""CASE WHEN {unescaped_quote_count_sql(expr)} % 2 = 0 THEN list_transform({raw_fields}, lambda f: if(
        regexp_full_match(f, '(?s)"(?:[^\\]|\\.)*"'),
        regexp_replace(f[2:-2], '(\\\\)|\\(")|"(")', '\1\2\3', 'g'),
        f)) END"""


def shard(position: str = "pos", n_rows: str = "n") -> str:
    """Return SQL that maps a position to one of four shards, with the remainder in the last."""
    return f"(CASE WHEN {n_rows} < 4 THEN 4 ELSE least({position} // ({n_rows} // 4) + 1, 4) END)::INT"


def build_records_cte(lines_table: str) -> str:
    """Build CTEs that parse a table with the ``export_lines`` schema into CSV ``records``."""
    return f"""
    placed AS (
        SELECT *, {LINE_WITHOUT_CR} AS text, {unescaped_quote_count_sql("line")} AS quotes,
               row_number() OVER file AS line_no,
               (sum(quotes) OVER file - quotes) % 2 = 0 AS starts_record
        FROM {lines_table} WINDOW file AS (PARTITION BY file_id ORDER BY byte_offset)),
    owned AS (
        SELECT *, max(if(starts_record, line_no, NULL))
                  OVER (PARTITION BY file_id ORDER BY byte_offset) AS first_line
        FROM placed),
    joined AS (
        SELECT file_id, min(byte_offset) AS byte_offset, first_line AS line_no,
               count(*) AS n_lines, sum(quotes) % 2 = 0 AS is_closed,
               string_agg(text, chr(10) ORDER BY owned.line_no) AS record
        FROM owned GROUP BY file_id, first_line),
    records AS (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
               {fields("record")} AS fields
        FROM joined WHERE record <> '')"""


LINE_WITHOUT_CR = r"regexp_replace(line, '\r$', '')"
IS_HEADER = f"coalesce(lower({trim('fields[7]')}) = 'country', false)"
CAST_RAW_MEASURES = format_per_measure(number("fields[{i}]") + " AS {m}")
CAST_UNQUOTED_MEASURES = format_per_measure(
    number("""replace(fields[{i}], '"', '')""") + " AS {m}"
)
HAS_NUMERIC_MEASURES = format_per_measure("{m} IS NOT NULL", " AND ")
HAS_FINITE_MEASURES = format_per_measure("isfinite({m})", " AND ")
MEASURE_LIST = format_per_measure("{m}")
MEANS = format_per_measure("avg({m}) AS avg_{m}")
SUMS = format_per_measure("sum({m}) AS sum_{m}")

RECORDS_CTE = build_records_cte("export_lines")

# Lines parsed independently, plus two subsets: lines with numeric measures (``good``) and lines
# that differ from the first line (``unlike_first``).
LINES_CTE = f"""
    parsed AS (SELECT *, {fields(LINE_WITHOUT_CR)} AS fields FROM export_lines),
    lines AS (SELECT *, {trim("fields[7]")} AS country, {CAST_UNQUOTED_MEASURES} FROM parsed),
    good AS (FROM lines WHERE {HAS_NUMERIC_MEASURES}),
    unlike_first AS (
        FROM lines WHERE {trim("line")} <> (
            SELECT {trim("line")} FROM export_lines ORDER BY file_id, byte_offset LIMIT 1))"""

# All lines in merged order, excluding trailing empty lines.
MERGED_CTE = """
    ordered AS (
        SELECT *, row_number() OVER (ORDER BY file_id, byte_offset) - 1 AS pos FROM export_lines),
    merged AS (
        SELECT *, count(*) OVER () AS n FROM ordered
        WHERE pos <= (SELECT max(pos) FROM ordered WHERE line <> ''))"""

# Archive rows with the country trimmed, plus the base CTEs shared by the analyses.
ENTRIES_CTE = f"""
    entries AS (SELECT * REPLACE ({trim("country")} AS country) FROM chart_entries),
    measured AS (FROM entries WHERE {HAS_FINITE_MEASURES}),
    used AS (FROM measured WHERE country <> ''),
    used_values AS (UNPIVOT used ON {MEASURE_LIST} INTO NAME measure VALUE value),
    market_values AS (FROM used_values SEMI JOIN markets USING (country)),
    daily AS (
        SELECT country, measure, chart_date, avg(value) AS day_mean
        FROM market_values WHERE chart_date IS NOT NULL GROUP BY ALL)"""

# Entries deduplicated to the latest row per slot key (chart, date and rank).
CURRENT_ENTRIES_CTE = """
    current_rows AS (
        SELECT *, count(DISTINCT entry_id) OVER slot > 1 AS is_restated
        FROM chart_entries
        WHERE chart_code IS NOT NULL AND chart_date IS NOT NULL AND daily_rank IS NOT NULL
        WINDOW slot AS (PARTITION BY chart_code, chart_date, daily_rank)
        QUALIFY row_number() OVER (slot ORDER BY loaded_at DESC, entry_id DESC) = 1)"""
