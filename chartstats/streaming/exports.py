"""Streaming jobs over export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chartstats.functions.sql import exprs, sum_exprs
from chartstats.functions.values import utc_date
from chartstats.operators import aggregation, parsing
from chartstats.operators.ordering import number_in_merged_order
from chartstats.schema import MERGED_ORDER
from chartstats.sources.filesystem import Journal
from chartstats.sources.sinks import append_to_shards
from chartstats.sources.tables import read_table, stream_table
from chartstats.sources.versioned import VersionedTable
from chartstats.streaming.batches import (
    append_batch,
    run_until_caught_up,
    for_each_batch,
    read_batches,
)
from chartstats.workspace import checkpoint, held, resolve_output_dir

LINES_PER_SHARD = 100_000

_PROFILE_SCHEMA = f"country STRING, n BIGINT, {aggregation.MEANS_SCHEMA}"
_COUNTS_SCHEMA = "n_good BIGINT, n_header BIGINT, n_bad BIGINT"
_HEALTH_SCHEMA = f"feed STRING, arrival_date DATE, {_COUNTS_SCHEMA}, bad_share DOUBLE"
_PLACEMENT_SCHEMA = (
    "file_id BIGINT, byte_offset BIGINT, pos BIGINT, shard INT, line STRING"
)


def stream_country_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the profile of all valid lines, grouped by trimmed country."""
    output_dir = resolve_output_dir(spark, output_dir)
    run_until_caught_up(
        maintain_country_profile(
            stream_table(spark, data_dir, "export_lines"), output_dir
        )
    )
    return _profile_table(spark, output_dir).read()


def maintain_country_profile(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that publishes ``country_profile``, keeping one state row per country."""

    def publish(snapshot_df: DataFrame, _: int) -> None:
        _profile_table(snapshot_df.sparkSession, output_dir).overwrite(snapshot_df)

    agg_exprs = exprs("count(*) AS n", *aggregation.MEAN_EXPRS)
    profile_df = parsing.filter_valid_lines(lines).groupBy("country").agg(*agg_exprs)
    return for_each_batch(
        profile_df, output_dir, "country_profile", publish
    ).outputMode("complete")


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the valid, header and invalid line counts per feed and arrival date."""
    output_dir = resolve_output_dir(spark, output_dir)
    lines = stream_table(spark, data_dir, "export_lines")
    run_until_caught_up(maintain_feed_health(lines, data_dir, output_dir))
    return publish_feed_health(spark, data_dir, output_dir)


def maintain_feed_health(
    lines: DataFrame, data_dir: str, output_dir: str
) -> DataStreamWriter:
    """Build a writer that appends counts to ``file_counts`` and invalid lines to ``bad_lines``.

    ``feed_health`` is published after every batch.
    """
    is_invalid = f"reason IS NOT NULL AND NOT {parsing.IS_HEADER}"
    result_exprs = [
        *MERGED_ORDER,
        "reason",
        "bad_field",
        f"if({is_invalid}, line, NULL) AS line",
    ]
    count_exprs = [
        "count(*) - count(reason) AS n_good",
        "count(reason) - count(line) AS n_header",
        "count(line) AS n_bad",
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        validated_df = parsing.add_rejection_reason(
            parsing.parse_measures(batch_df), "line"
        )
        with held(validated_df.selectExpr(*result_exprs)) as results_df:
            append_batch(
                results_df.filter("line IS NOT NULL"),
                f"{output_dir}/bad_lines",
                batch_id,
            )
            file_counts_df = results_df.groupBy("file_id").agg(*exprs(*count_exprs))
            _counts_table(spark, output_dir).append(file_counts_df, batch_id)
        publish_feed_health(spark, data_dir, output_dir)

    return for_each_batch(lines, output_dir, "feed_health", process_batch)


def publish_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write and return ``feed_health`` by joining per-file counts to the current ``export_files``.

    Files missing from ``export_files`` are grouped under a null feed and date until they appear.
    """
    table = _health_table(spark, output_dir)
    table.overwrite(
        _counts_table(spark, output_dir)
        .read()
        .join(read_table(spark, data_dir, "export_files"), "file_id", "left")
        .groupBy("feed", *exprs(f"{utc_date('arrived_at')} AS arrival_date"))
        .agg(*exprs(*sum_exprs(["n_good", "n_header", "n_bad"])))
        .selectExpr("*", "n_bad / (n_good + n_header + n_bad) AS bad_share")
    )
    return table.read()


def stream_append_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lines_per_shard: int = LINES_PER_SHARD,
) -> DataFrame:
    """Append new exports to fixed-length text shards and return each line's shard and position."""
    output_dir = resolve_output_dir(spark, output_dir)
    lines = stream_table(spark, data_dir, "export_lines")
    run_until_caught_up(maintain_shards(lines, output_dir, lines_per_shard))
    return read_batches(spark, f"{output_dir}/placements", _PLACEMENT_SCHEMA).drop(
        "batch_id"
    )


def maintain_shards(
    lines: DataFrame, output_dir: str, lines_per_shard: int = LINES_PER_SHARD
) -> DataStreamWriter:
    """Build a writer that appends to ``shards/shard=<n>/batch=<id>``, indexed in ``placements``.

    Each export must arrive within a single batch. A batch's position range is logged before any
    data is written, so a replay writes the same lines to the same directories.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        range_log = Journal(batch_df.sparkSession, f"{output_dir}/batch_ranges")
        batch_range = range_log.latest()
        if batch_range is None or batch_range["batch_id"] != batch_id:
            start = batch_range["end"] if batch_range else 0
            new_range = {
                "batch_id": batch_id,
                "start": start,
                "end": start + batch_df.count(),
            }
            batch_range = range_log.append(new_range, after=batch_range)

        sharded_df = checkpoint(
            number_in_merged_order(batch_df, arrange=True).selectExpr(
                *MERGED_ORDER,
                f"pos + {batch_range['start']} AS pos",
                f"int((pos + {batch_range['start']}) div {lines_per_shard} + 1) AS shard",
                "line",
            )
        )
        append_to_shards(
            sharded_df, f"{output_dir}/shards", piece=f"batch={batch_id:010d}"
        )
        append_batch(sharded_df, f"{output_dir}/placements", batch_id)

    return for_each_batch(lines, output_dir, "shards", process_batch)


def _profile_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/country_profile", _PROFILE_SCHEMA)


def _health_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/feed_health", _HEALTH_SCHEMA)


def _counts_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/file_counts", f"file_id BIGINT, {_COUNTS_SCHEMA}"
    )
