"""Jobs for manually created CSV uploads, stored as one row per file."""

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.csv import first_record, split_records, unquote
from chartstats.functions.sql import exprs
from chartstats.functions.text import ascii_upper, trim
from chartstats.operators import parsing
from chartstats.operators.aggregation import MEAN_EXPRS
from chartstats.operators.cleaning import cast_measures, drop_empty_keys, trim_columns
from chartstats.operators.columns import compute_once
from chartstats.schema import MEASURES, PROFILE_POSITIONS
from chartstats.sources.sinks import write_table
from chartstats.sources.tables import read_table
from chartstats.workspace import resolve_output_dir

_POSITION_COLUMNS = {name: f"{name}_position" for name in PROFILE_POSITIONS}
_LARGE_UPLOAD_BYTES = 1024 * 1024


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every upload into numbered lines."""
    return parsing.split_lines(read_table(spark, data_dir, "upload_texts"), "body")


def upload_profile_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the country profile of uploads in any column order, resolving fields by header name.

    Records must have a country and five measures that parse as numbers without cleanup. Unreadable
    uploads are written to ``rejected_uploads`` with the rejection reason.
    """
    uploads = locate_fields(read_table(spark, data_dir, "upload_texts"))
    rejected = uploads.filter("reason IS NOT NULL").select(
        "upload_id", "reason", "missing_names"
    )
    write_table(rejected, f"{resolve_output_dir(spark, output_dir)}/rejected_uploads")

    records = _extract_data_records(uploads.filter("reason IS NULL"))
    fields = parsing.project_positions(
        parsing.split_fields(records, "record"), _POSITION_COLUMNS
    )
    typed_fields = cast_measures(trim_columns(fields, ["country"]), MEASURES)
    return (
        drop_empty_keys(typed_fields, "country")
        .filter(parsing.HAS_MEASURES)
        .groupBy("country")
        .agg(
            *exprs(
                "count(DISTINCT upload_id) AS n_uploads", "count(*) AS n", *MEAN_EXPRS
            )
        )
    )


def locate_fields(uploads: DataFrame) -> DataFrame:
    """Add ``<name>_position`` for each profile field, and a rejection ``reason`` if invalid.

    The first record is the header. Name matching ignores surrounding whitespace and ASCII case, and
    uses the first occurrence of a duplicate name.
    """
    header_names = (
        f"transform(raw_fields, field -> {ascii_upper(trim(unquote('field')))})"
    )
    positions = [
        f"int(array_position(names, '{name.upper()}') - 1) AS {column}"
        for name, column in _POSITION_COLUMNS.items()
    ]
    missing = ", ".join(
        f"if({column} < 0, '{name}', NULL)"
        for name, column in _POSITION_COLUMNS.items()
    )
    reason = """CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN header = '' THEN 'no_records'
        WHEN names IS NULL THEN 'unclosed_header'
        WHEN missing_names != '' THEN 'missing_names' END"""
    with_header = compute_once(uploads, {"header": first_record("body")})
    return (
        compute_once(
            parsing.split_fields(with_header, "header"), {"names": header_names}
        )
        .selectExpr("*", *positions)
        .selectExpr("*", f"concat_ws(',', {missing}) AS missing_names")
        .selectExpr("* EXCEPT (header, raw_fields, names)", f"{reason} AS reason")
    )


def _extract_data_records(uploads: DataFrame) -> DataFrame:
    """Return the records after the header, repartitioning large uploads to avoid skew."""

    def explode_records(condition: str) -> DataFrame:
        explode_expr = f"posexplode({split_records('body')}) AS (record_no, record)"
        return (
            uploads.filter(condition)
            .selectExpr("upload_id", *_POSITION_COLUMNS.values(), explode_expr)
            .filter("record_no > 0")
        )

    is_large = f"octet_length(body) > {_LARGE_UPLOAD_BYTES}"
    repartitioned = explode_records(is_large).repartition("upload_id", "record_no")
    return explode_records(f"NOT {is_large}").union(repartitioned)
