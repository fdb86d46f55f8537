"""Resumable pipeline that shards and then profiles the exports.

The stages write ``shards``, ``shard_summaries`` and ``profiles``. Each downstream stage reads only
the output of the previous one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chartstats.operators import aggregation
from chartstats.operators.parsing import filter_valid_lines
from chartstats.operators.sharding import DEFAULT_SHARDS
from chartstats.plans.exports.shards import cut_lines
from chartstats.sources.filesystem import Journal, escape_glob
from chartstats.sources.sinks import write_shards, write_table
from chartstats.sources.tables import read_table, table_path
from chartstats.sources.text import (
    TextFiles,
    fingerprint,
    scan_lines_with_sort_keys,
    read_shards,
)
from chartstats.workspace import resolve_output_dir


def shard_then_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Shards the exports, profiles each written shard, and adds the overall profile as shard 0."""
    inputs = fingerprint(spark, [escape_glob(table_path(data_dir, "export_lines"))])
    return _run_stages(
        spark,
        lambda: read_table(spark, data_dir, "export_lines"),
        inputs,
        resolve_output_dir(spark, output_dir),
        n_shards,
    )


def shard_then_profile_files(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Shards text files and profiles the shards, skipping stages completed for the same input."""
    files = TextFiles.at(spark, paths)
    inputs = fingerprint(spark, paths)
    return _run_stages(
        spark, lambda: scan_lines_with_sort_keys(files), inputs, output_dir, n_shards
    )


def _run_stages(
    spark: SparkSession,
    read_lines: Callable[[], DataFrame],
    inputs: str,
    output_dir: str,
    n_shards: int,
) -> DataFrame:
    stages = [
        lambda: shard_lines(read_lines(), output_dir, n_shards),
        lambda: summarise_shards(spark, output_dir),
        lambda: combine_summaries(spark, output_dir),
    ]
    journal = Journal(spark, f"{output_dir}/progress")
    job_spec = {"inputs": inputs, "n_shards": n_shards}
    progress = journal.latest()
    if progress is None or progress["work"] != job_spec:
        # Reset progress first, so stages completed for different input are never reused.
        progress = journal.append({"work": job_spec, "stages_done": 0}, after=progress)
    for stage_idx in range(progress["stages_done"], len(stages)):
        stages[stage_idx]()
        progress = journal.append(
            {"work": job_spec, "stages_done": stage_idx + 1}, after=progress
        )
    return spark.read.parquet(escape_glob(f"{output_dir}/profiles"))


def shard_lines(lines: DataFrame, output_dir: str, n_shards: int) -> None:
    """Writes the merged lines as lossless shards."""
    write_shards(
        cut_lines(lines, n_shards, lossless=True), f"{output_dir}/shards", arranged=True
    )


def summarise_shards(spark: SparkSession, output_dir: str) -> None:
    """Writes counts and sums of the valid lines per shard and country."""
    lines = filter_valid_lines(
        read_shards(spark, f"{output_dir}/shards", exactly=False)
    )
    summaries = aggregation.group_sum_count(lines, ["shard", "country"])
    write_table(summaries, f"{output_dir}/shard_summaries")


def combine_summaries(spark: SparkSession, output_dir: str) -> None:
    """Writes per-shard profiles from the summaries, plus the overall profile as shard 0."""
    summaries = spark.read.parquet(escape_glob(f"{output_dir}/shard_summaries"))
    exploded = summaries.selectExpr(
        "explode(array(0, shard)) AS shard", "* EXCEPT (shard)"
    )
    profiles = aggregation.means_from_sums(
        aggregation.merge_sum_count(exploded, ["shard", "country"])
    )
    write_table(profiles.withColumnRenamed("n", "n_good"), f"{output_dir}/profiles")
