"""Individual steps of the profile and sharding pipelines, exposed as standalone jobs.

Each job returns one step's intermediate result, which helps trace an unexpected mean or a missing
line to its cause.
"""

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.csv import unquote_all
from chartstats.operators import (
    aggregation,
    cleaning,
    formatting,
    ordering,
    parsing,
    sharding,
)
from chartstats.schema import MEASURES, MERGED_ORDER, PROFILE_POSITIONS
from chartstats.sources import sinks, text
from chartstats.sources.tables import read_table
from chartstats.workspace import resolve_output_dir


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line independently into ``fields``, which is null if a quote is unclosed."""
    parsed = parsing.parse_csv_lines(read_table(spark, data_dir, "export_lines"))
    return parsed.selectExpr(*MERGED_ORDER, f"{unquote_all('raw_fields')} AS fields")


def project_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's country and five measures as strings; missing fields are null."""
    parsed = parsing.parse_csv_lines(read_table(spark, data_dir, "export_lines"))
    return parsing.project_positions(parsed, PROFILE_POSITIONS).drop(
        "line", "raw_fields"
    )


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first line of the input and all its duplicates."""
    return cleaning.drop_header_lines(read_table(spark, data_dir, "export_lines"))


def drop_header_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile fields, excluding rows whose country is the header value "country"."""
    return cleaning.drop_header_keys(project_positions(spark, data_dir), "country")


def drop_empty_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile fields, excluding rows with a null or empty country."""
    return cleaning.drop_empty_keys(project_positions(spark, data_dir), "country")


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile fields with surrounding whitespace trimmed."""
    return cleaning.trim_columns(
        project_positions(spark, data_dir), list(PROFILE_POSITIONS)
    )


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile fields with stray quotes removed from the measures."""
    return cleaning.strip_quotes(project_positions(spark, data_dir), MEASURES)


def cast_measures(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the profile fields with measures cast to numbers; non-numeric values become null."""
    return cleaning.cast_measures(project_positions(spark, data_dir), MEASURES, strict)


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the five measures over valid lines, grouped by trimmed country."""
    lines = parsing.filter_valid_lines(read_table(spark, data_dir, "export_lines"))
    return aggregation.group_means(lines, ["country"])


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five means per country in report order, uppercase before lowercase."""
    return ordering.sort_by_key(group_means(spark, data_dir), "country")


def format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five means per country with their formatted report line."""
    return formatting.format_profile(group_means(spark, data_dir))


def write_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report lines to ``report`` in country order and read the text back."""
    path = f"{resolve_output_dir(spark, output_dir)}/report"
    sinks.write_report(format_profile(spark, data_dir), path, order=["country"])
    return text.read_report(spark, path)


def concat_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all export lines with their position in the merged text."""
    return sharding.concat_ordered(read_table(spark, data_dir, "export_lines")).drop(
        "n_rows"
    )


def assign_shards(
    spark: SparkSession, data_dir: str, n_shards: int = sharding.DEFAULT_SHARDS
) -> DataFrame:
    """Return each line's shard assignment without shuffling or writing any text."""
    return _load_sharded_lines(spark, data_dir, n_shards).select(
        *MERGED_ORDER, "pos", "shard"
    )


def trim_shard_edges(
    spark: SparkSession, data_dir: str, n_shards: int = sharding.DEFAULT_SHARDS
) -> DataFrame:
    """Return the sharded lines, including the remainder, with both ends of each shard trimmed."""
    trimmed = sharding.trim_shard_edges(_load_sharded_lines(spark, data_dir, n_shards))
    return trimmed.select("shard", "pos", "line")


def write_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = sharding.DEFAULT_SHARDS,
) -> DataFrame:
    """Write the merged lines to ``shards`` and read each shard's text back."""
    path = f"{resolve_output_dir(spark, output_dir)}/shards"
    sinks.write_shards(
        _load_sharded_lines(spark, data_dir, n_shards), path, arranged=True
    )
    return text.read_shards(spark, path).drop("line_no")


def _load_sharded_lines(spark: SparkSession, data_dir: str, n_shards: int) -> DataFrame:
    merged = sharding.concat_ordered(read_table(spark, data_dir, "export_lines"))
    return sharding.assign_shards(merged, n_shards)
