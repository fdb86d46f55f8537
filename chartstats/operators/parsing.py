"""Parse text into CSV fields and extract the country and five measures, without shuffling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chartstats.functions import csv
from chartstats.functions.sql import per_measure
from chartstats.functions.text import strip_trailing_cr, is_blank, equals_ignore_case
from chartstats.operators.cleaning import cast_measures, strip_quotes, trim_columns
from chartstats.operators.columns import compute_once
from chartstats.schema import MEASURES, PROFILE_POSITIONS

HAS_MEASURES = f"({' AND '.join(per_measure('{m} IS NOT NULL'))})"
IS_HEADER = equals_ignore_case("country", "country", padded=True)


def split_lines(df: DataFrame, column: str) -> DataFrame:
    """Explode a text column into one row per line, replacing it with ``pos`` and ``line``.

    ``pos`` is 0-based and LF is the only line terminator. Trailing empty lines are dropped, so a
    string of only LFs yields no rows, while the empty string yields one.
    """
    lines_expr = rf"split(regexp_replace({column}, r'(?<!\n)\n++\z', ''), '\n')"
    return (
        df.filter(rf"NOT {column} RLIKE r'\A\n++\z'")
        .selectExpr(f"* EXCEPT ({column})", f"posexplode({lines_expr}) AS (pos, line)")
        .selectExpr("* EXCEPT (pos, line)", "bigint(pos) AS pos", "line")
    )


def split_fields(df: DataFrame, text_expr: str) -> DataFrame:
    """Split a CSV record into verbatim ``raw_fields``, or null if its quotes are unbalanced."""
    tokenized = df.selectExpr("*", f"{text_expr} AS _text").selectExpr(
        "* EXCEPT (_text)", f"{csv.split_at_commas('_text')} AS raw_fields"
    )
    fields_expr = f"if({csv.ends_inside_quotes('raw_fields')}, NULL, raw_fields)"
    return compute_once(tokenized, {"raw_fields": fields_expr})


def parse_csv_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``raw_fields``, parsing each line as a separate CSV record."""
    return split_fields(lines, strip_trailing_cr(column))


def project_positions(df: DataFrame, positions: Mapping[str, int | str]) -> DataFrame:
    """Extract the field at each position into a named column, or null if the field is missing.

    A position is a 0-based index, or the name of a column holding one if the layout varies by row.
    """
    field_exprs = {
        name: f"get(raw_fields, {position})" for name, position in positions.items()
    }
    return compute_once(
        df, {name: csv.unquote(expr) for name, expr in field_exprs.items()}
    )


def flag_malformed_lines(lines: DataFrame) -> DataFrame:
    """Flag empty or unbalanced lines as ``is_malformed`` and add ``field_count`` for the rest."""
    is_malformed = r"(raw_fields IS NULL OR line IN ('', '\r'))"
    return parse_csv_lines(lines).selectExpr(
        "* EXCEPT (raw_fields)",
        f"{is_malformed} AS is_malformed",
        f"if({is_malformed}, NULL, size(raw_fields)) AS field_count",
    )


def clean_profile_fields(df: DataFrame) -> DataFrame:
    """Trim the country, strip stray quotes from the measures and cast them to numbers."""
    return cast_measures(
        strip_quotes(trim_columns(df, ["country"]), MEASURES), MEASURES
    )


def parse_measures(
    lines: DataFrame, positions: Mapping[str, int] = PROFILE_POSITIONS
) -> DataFrame:
    """Add ``raw_fields``, the trimmed country and the five measures to every line."""
    return clean_profile_fields(project_positions(parse_csv_lines(lines), positions))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and keep those with five numeric measures, dropping headers and invalid lines."""
    return parse_measures(lines).filter(HAS_MEASURES)


def add_rejection_reason(
    parsed: DataFrame, text_expr: str, positions: Mapping[str, int] = PROFILE_POSITIONS
) -> DataFrame:
    """Add a rejection ``reason`` to each parsed row, or null if the row is valid.

    For ``not_numeric`` rows, ``bad_field`` is the position of the first non-numeric measure.
    """
    reason_expr = f"""CASE
        WHEN {HAS_MEASURES} AND country IS NOT NULL THEN NULL
        WHEN {is_blank(text_expr)} THEN 'blank'
        WHEN raw_fields IS NULL THEN 'unbalanced'
        WHEN size(raw_fields) <= {max(positions.values())} THEN 'short'
        ELSE 'not_numeric' END"""
    bad_positions = ", ".join(
        f"if({name} IS NULL, {positions[name]}, NULL)" for name in MEASURES
    )
    return parsed.selectExpr("*", f"{reason_expr} AS reason").selectExpr(
        "*", f"if(reason = 'not_numeric', least({bad_positions}), NULL) AS bad_field"
    )
