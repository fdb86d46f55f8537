"""Merges the exports and splits them into text shards.

Each job writes ``shards/shard=<n>`` under its output directory. A shard is written by multiple
tasks; reading its part files in numeric order preserves line order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct, when

from chartstats.functions.sql import exprs
from chartstats.operators.ordering import number_in_merged_order
from chartstats.operators.parsing import filter_valid_lines
from chartstats.operators.records import classify_records, read_records
from chartstats.operators.sharding import (
    DEFAULT_SHARDS,
    assign_shards,
    assign_shards_by_size,
    concat_ordered,
    trim_shard_edges,
)
from chartstats.plans.exports.encoding import require_utf8
from chartstats.schema import MERGED_ORDER
from chartstats.sources.sinks import write_arranged_text, write_report, write_shards
from chartstats.sources.tables import read_table
from chartstats.sources.text import TextFiles, scan_lines_with_sort_keys
from chartstats.workspace import checkpoint, create_local_df, resolve_output_dir

# Two-letter uppercase codes are used directly as partition values. Other keys are hex-encoded, or
# hashed if too long, so "", "ie" and "IE" stay distinct even on case-insensitive file systems.
_COUNTRY_PARTITION_EXPR = r"""CASE
    WHEN country RLIKE r'\A[A-Z]{2}\z' THEN country
    WHEN octet_length(country) <= 100 THEN concat('hex-', hex(country))
    ELSE concat('sha256-', sha2(country, 256)) END"""


def merge_and_shard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Split the merged lines into shards of equal line count, then trim each shard's two ends.

    Trailing lines that do not divide evenly are dropped; use ``merge_and_shard_lossless`` to keep
    them.
    """
    lines = read_table(spark, data_dir, "export_lines")
    return shard_lines(
        lines, resolve_output_dir(spark, output_dir), n_shards, lossless=False
    )


def merge_and_shard_lossless(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Split the merged lines into shards that concatenate back to the exact merged text."""
    lines = read_table(spark, data_dir, "export_lines")
    return shard_lines(
        lines, resolve_output_dir(spark, output_dir), n_shards, lossless=True
    )


def shard_files(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str,
    n_shards: int = DEFAULT_SHARDS,
    lossless: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Merge text files in the given order and split them into equal shards.

    Existing shards are overwritten. They are left untouched if an input is missing or, in
    ``strict`` mode, contains invalid UTF-8.
    """
    files = TextFiles.at(spark, paths)
    if strict:
        require_utf8(files.scan(), "path")
    return shard_lines(scan_lines_with_sort_keys(files), output_dir, n_shards, lossless)


def shard_lines(
    lines: DataFrame, output_dir: str, n_shards: int, lossless: bool
) -> DataFrame:
    """Write the shards and return the ``cut_lines`` result, checkpointed to avoid reshuffling."""
    sharded = checkpoint(cut_lines(lines, n_shards, lossless))
    write_shards(sharded, f"{output_dir}/shards", arranged=True)
    return sharded


def cut_lines(lines: DataFrame, n_shards: int, lossless: bool) -> DataFrame:
    """Return ``shard``, ``pos`` and ``line`` for each line, partitioned for writing."""
    if lossless:
        sharded = assign_shards(concat_ordered(lines), n_shards, remainder="last")
    else:
        sharded = trim_shard_edges(
            assign_shards(concat_ordered(lines), n_shards, remainder="drop")
        )
    return sharded.select("shard", "pos", "line")


def shard_by_bytes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Split all merged lines into shards of similar byte size and return their assignments."""
    sharded = assign_shards_by_size(
        read_table(spark, data_dir, "export_lines"), n_shards
    )
    write_shards(
        sharded, f"{resolve_output_dir(spark, output_dir)}/shards", arranged=True
    )
    return sharded.select(*MERGED_ORDER, "shard", "shard_offset")


def shard_by_country(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Shards each country's good lines on their own, as ``shards/country_key=<key>/shard=<n>``.

    A large country is spread over many tasks and small ones share a task, about 64 MiB to each.
    """
    lines = filter_valid_lines(read_table(spark, data_dir, "export_lines"))
    keyed = checkpoint(lines.select("country", *MERGED_ORDER, "line"))
    sharded = assign_shards(
        number_in_merged_order(keyed, ["country"], arrange=True), n_shards
    )
    write_arranged_text(
        sharded.selectExpr("*", f"{_COUNTRY_PARTITION_EXPR} AS country_key"),
        f"{resolve_output_dir(spark, output_dir)}/shards",
        order=["pos"],
        folders=["country_key", "shard"],
    )
    return sharded.select("country", "pos", "shard", *MERGED_ORDER)


def shard_records_with_header(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Split the exports on record boundaries into standalone CSV shards with a header.

    Every shard gets the input's first header, if there is one, as ``seq`` 0. Other headers, blank
    records and records with an unclosed quote are dropped.
    """
    header, records = _split_header_and_data(
        read_table(spark, data_dir, "export_lines")
    )
    sharded = assign_shards(
        number_in_merged_order(records, arrange=True), n_shards
    ).selectExpr(
        "shard", f"pos - (shard - 1) * (n_rows div {n_shards}) + 1 AS seq", "record"
    )
    with_header = checkpoint(_prepend_header(sharded, header))
    write_arranged_text(
        with_header.withColumnRenamed("record", "line"),
        f"{resolve_output_dir(spark, output_dir)}/shards",
        order=["seq"],
        folders=["shard"],
    )
    return with_header


def merge_exports_distinct(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge overlapping exports into one deduplicated CSV, ``merged``, with a single header.

    Records are compared as text and ordered by first occurrence.
    """
    header, records = _split_header_and_data(
        read_table(spark, data_dir, "export_lines")
    )
    deduplicated = checkpoint(
        records.groupBy("record")
        .agg(
            *exprs("min(struct(file_id, byte_offset)) AS first", "count(*) AS n_copies")
        )
        .select("record", "first.*", "n_copies")
    )
    merged = checkpoint(number_in_merged_order(deduplicated, arrange=True))

    path = f"{resolve_output_dir(spark, output_dir)}/merged"
    if header is not None and deduplicated.isEmpty():
        write_report(create_local_df(spark, [(header,)], "line STRING"), path)
    else:
        with_header = _prepend_header(
            merged.selectExpr("pos + 1 AS seq", "record"), header
        )
        write_arranged_text(
            with_header.withColumnRenamed("record", "line"), path, order=["seq"]
        )
    return merged.select("pos", "record", *MERGED_ORDER, "n_copies")


def _split_header_and_data(lines: DataFrame) -> tuple[str | None, DataFrame]:
    """Return the first header's text, if any, and the data records with their sort keys."""
    records = classify_records(read_records(lines)).select(
        *MERGED_ORDER, "kind", "record"
    )
    header_row = records.filter("kind = 'header'").orderBy(*MERGED_ORDER).first()
    return header_row.record if header_row else None, records.filter(
        "kind = 'data'"
    ).drop("kind")


def _prepend_header(records: DataFrame, header: str | None) -> DataFrame:
    """Insert the header as ``seq`` 0 before each row with ``seq`` 1, in the same partition."""
    if header is None:
        return records
    data_row = struct("seq", "record")
    header_row = struct(expr("0L AS seq"), lit(header).alias("record"))
    rows = when(expr("seq = 1"), array(header_row, data_row)).otherwise(array(data_row))
    return records.select(expr("* EXCEPT (seq, record)"), inline(rows))
