"""Persisted counts and sums per file and country, used to build profiles without a rescan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros

from chartstats.operators import aggregation
from chartstats.operators.joins import join_lookup
from chartstats.operators.parsing import filter_valid_lines
from chartstats.schema import TABLE_SCHEMAS
from chartstats.sources.sinks import write_table
from chartstats.sources.tables import read_table
from chartstats.sources.versioned import VersionedTable
from chartstats.workspace import Materialized, materialize, resolve_output_dir

_SUMMARY_SCHEMA = f"file_id BIGINT, country STRING, {aggregation.SUM_COUNT_SCHEMA}"
_PROFILE_SCHEMA = (
    f"country STRING, n_files BIGINT, n BIGINT, {aggregation.MEANS_SCHEMA}"
)

# Maximum number of IDs to push down as a scan filter. Larger backlogs use a full scan and a join.
_MAX_PUSHDOWN_IDS = 100_000


def group_sum_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a count and five sums per file and country, stored as ``file_summaries``."""
    lines = read_table(spark, data_dir, "export_lines")
    return upsert_summaries(lines, resolve_output_dir(spark, output_dir))


def merge_sum_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the stored file summaries into one profile, stored as ``merged_summary``."""
    output_dir = resolve_output_dir(spark, output_dir)
    merged = merge_summaries(group_sum_count(spark, data_dir, output_dir))
    stored = write_table(merged, f"{output_dir}/merged_summary")
    return aggregation.means_from_sums(stored, keep_sums=True)


def incremental_country_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_runs: int = 2
) -> DataFrame:
    """Update the stored country profile from the delivery log, reading only new files.

    The backlog is ingested in arrival order in ``n_runs`` batches. Each batch publishes a profile,
    so a failure loses at most one batch of work.
    """
    if n_runs < 1:
        raise ValueError(f"n_runs must be at least 1, not {n_runs}")
    profile = IncrementalProfile(spark, resolve_output_dir(spark, output_dir))
    files = read_table(spark, data_dir, "export_files")
    lines = read_table(spark, data_dir, "export_lines")
    quantiles = [run / n_runs for run in range(1, n_runs + 1)]
    arrival_cutoffs = percentile_approx(unix_micros("arrived_at"), quantiles)
    for cutoff in sorted(
        set(profile.pending(files).agg(arrival_cutoffs).first()[0] or [])
    ):
        profile.take_in(files.filter(f"unix_micros(arrived_at) <= {cutoff}"), lines)
    return profile.read()


def upsert_summaries(
    lines: DataFrame, output_dir: str, files: DataFrame | None = None
) -> DataFrame:
    """Upsert summaries of the valid lines per file and country, and return all stored summaries.

    Existing rows for the file IDs in ``files`` (or in ``lines`` if omitted) are replaced, even if a
    file no longer has any valid lines.
    """
    table = VersionedTable(
        lines.sparkSession, f"{output_dir}/file_summaries", _SUMMARY_SCHEMA
    )
    summaries = aggregation.group_sum_count(
        filter_valid_lines(lines), ["file_id", "country"]
    )
    file_ids = (lines if files is None else files).select("file_id").distinct()
    table.rewrite(
        file_ids,
        lambda stored: stored.join(file_ids, "file_id", "anti").unionByName(summaries),
    )
    return table.read()


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge per-file summaries, or previously merged summaries with ``n_files``, by country."""
    if "n_files" not in summaries.columns:
        summaries = summaries.selectExpr("*", "1L AS n_files")
    return aggregation.merge_sum_count(summaries, ["country"], counts=["n_files", "n"])


class IncrementalProfile:
    """A persisted profile over the latest delivery of each file name.

    The profile is rebuilt from the file summaries, because subtracting a replaced file's totals
    could not remove a NaN.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._output_dir = output_dir
        self._profile = VersionedTable(spark, f"{output_dir}/profile", _PROFILE_SCHEMA)
        self._taken = VersionedTable(
            spark, f"{output_dir}/taken_files", TABLE_SCHEMAS["export_files"]
        )

    def read(self) -> DataFrame:
        """Return the profile as of the last run."""
        return self._profile.read()

    def pending(self, files: DataFrame) -> DataFrame:
        """Return the delivery log rows that have not been ingested yet."""
        return files.join(self._taken.read(), "file_id", "anti")

    def take_in(self, files: DataFrame, lines: DataFrame) -> None:
        """Ingest the pending files as one batch. This is a no-op if none are pending.

        Files are marked as ingested last and the earlier steps are idempotent, so a run that
        fails at any point is safe to retry.
        """
        batch = materialize(self.pending(files))
        if not batch.n_rows:
            return
        summaries = upsert_summaries(
            _filter_lines_by_files(batch, lines), self._output_dir, batch.rows
        )

        all_files = self._taken.read().unionByName(batch.rows)
        latest_files = aggregation.latest_per_key(
            all_files, ["file_name"], ["arrived_at", "file_id"]
        )
        merged = merge_summaries(summaries.join(latest_files, "file_id", "semi"))
        self._profile.overwrite(aggregation.means_from_sums(merged))
        self._taken.append(batch.rows)


def _filter_lines_by_files(files: Materialized, lines: DataFrame) -> DataFrame:
    """Filter lines by exact file IDs rather than a range, as IDs may not follow arrival order."""
    if files.n_rows > _MAX_PUSHDOWN_IDS:
        return join_lookup(lines, files, ["file_id"], "semi")
    ids = ", ".join(f"{row.file_id}L" for row in files.rows.select("file_id").collect())
    return lines.filter(f"file_id IN ({ids})")
