"""Row filters and column transformations that clean text fields for a profile."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import contains, expr, lit

from chartstats.functions.text import delete_quotes, equals_ignore_case, trim
from chartstats.functions.values import is_number, to_number
from chartstats.operators.columns import compute_once
from chartstats.schema import MERGED_ORDER


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Treat the first line as the header and drop every line that equals it after trimming."""
    header_row = lines.orderBy(*MERGED_ORDER).limit(1).select("line").first()
    return lines if header_row is None else lines.filter(~matches_header(header_row[0]))


def matches_header(header: str) -> Column:
    """Return a predicate that checks whether ``line`` equals ``header`` after trimming both."""
    trimmed_header = lit(header.strip("".join(map(chr, range(0x21)))))
    # The substring check is much cheaper than trimming and rules out nearly every line.
    return contains("line", trimmed_header) & (expr(trim("line")) == trimmed_header)


def drop_header_keys(
    df: DataFrame, key: str, header_name: str = "country"
) -> DataFrame:
    """Drop rows whose key equals ``header_name``, ignoring case. The key is not trimmed."""
    return df.filter(f"NOT {equals_ignore_case(key, header_name)}")


def drop_empty_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or empty. Whitespace-only keys are kept."""
    return df.filter(f"{key} != ''")


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the columns so that keys differing only in padding are grouped together."""
    return _transform_columns(df, columns, trim)


def strip_quotes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove all double quotes from the columns, including embedded ones."""
    return _transform_columns(df, columns, delete_quotes)


def validate_numeric(
    df: DataFrame, columns: Sequence[str], unquote: bool = False
) -> DataFrame:
    """Add a non-null is-numeric flag ``<column>_ok``, or ``<column>_ok_unquoted`` if ``unquote``."""
    flags = {
        f"{name}_ok_unquoted" if unquote else f"{name}_ok": name for name in columns
    }
    staged_df = df.selectExpr(
        "*", *(f"{name} AS {flag}" for flag, name in flags.items())
    )
    if unquote:
        staged_df = strip_quotes(staged_df, list(flags))
    return compute_once(staged_df, {flag: is_number(flag) for flag in flags})


def cast_measures(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Cast string columns to doubles and move them to the end of the schema.

    Missing or non-numeric values become null, or fail the job if ``strict`` is set.
    """

    def build_cast_expr(name: str) -> str:
        if not strict:
            return to_number(name)
        message = f"concat('{name} is not a number: ', coalesce({name}, '(missing)'))"
        return f"coalesce({to_number(name)}, raise_error({message}))"

    return compute_once(df, {name: build_cast_expr(name) for name in columns})


def _transform_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[str], str]
) -> DataFrame:
    return df.withColumns({name: expr(transform(name)) for name in columns})
