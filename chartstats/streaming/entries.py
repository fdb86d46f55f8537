"""Streaming jobs over chart entries.

Retries and restatements can arrive at any time, so no watermark could evict state without changing
the result. State is therefore stored in tables partitioned by chart date rather than in executor
memory, and each batch reads only the partitions for its own dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chartstats.functions.sql import exprs, per_measure
from chartstats.functions.values import utc_date
from chartstats.operators import aggregation
from chartstats.operators.entries import current_entries, filter_profile_entries
from chartstats.schema import MEASURES, SLOT_KEY, field_schema
from chartstats.sources.tables import stream_table
from chartstats.sources.versioned import VersionedTable
from chartstats.streaming.batches import (
    append_batch,
    run_until_caught_up,
    for_each_batch,
)
from chartstats.workspace import checkpoint, resolve_output_dir

# An entry loaded more than this many days after its chart date is late.
GRACE_DAYS = 7

_DAY = ("country", "chart_date")
_DAILY_SCHEMA = ", ".join(
    [
        field_schema(_DAY),
        "n BIGINT, n_late BIGINT",
        *per_measure("sum_{m} DOUBLE"),
        aggregation.MEANS_SCHEMA,
    ]
)
_COUNTED_SCHEMA = "chart_date DATE, entry_id BIGINT"
_CURRENT_SCHEMA = (
    f"{field_schema(SLOT_KEY)}, entry_id BIGINT, "
    f"{field_schema(['track_id', 'country', 'plays', *MEASURES])}, loaded_at TIMESTAMP"
)


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the profile per country and chart date, deduplicating entries.

    Late entries are counted in ``n_late`` and excluded from the means.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    run_until_caught_up(
        maintain_daily_profile(
            stream_table(spark, data_dir, "chart_entries"), output_dir
        )
    )
    return _daily_profile_table(spark, output_dir).read().drop(*aggregation.SUM_COLUMNS)


def maintain_daily_profile(entries: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that upserts each batch's daily aggregates into ``daily_profile``.

    Late entries go to ``late_entries``. Processed ids are tracked in ``counted_entries``, which is
    written last so that replaying an incomplete batch treats the same entries as new.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        counted_table = _date_partitioned_table(
            spark, f"{output_dir}/counted_entries", _COUNTED_SCHEMA
        )
        new_entries_df = checkpoint(
            _drop_counted_entries(batch_df.distinct(), counted_table)
        )
        batch_totals_df = new_entries_df.groupBy(*_DAY).agg(
            *exprs(
                "count_if(NOT is_late) AS n",
                "count_if(is_late) AS n_late",
                *per_measure("sum(if(is_late, NULL, {m})) AS sum_{m}"),
            )
        )

        def merge_totals(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(
                batch_totals_df, allowMissingColumns=True
            )
            merged_df = aggregation.merge_sum_count(
                combined_df, _DAY, counts=["n", "n_late"]
            )
            return aggregation.means_from_sums(merged_df, keep_sums=True)

        _daily_profile_table(spark, output_dir).rewrite(
            new_entries_df.select("chart_date"), merge_totals, batch_id
        )
        late_df = new_entries_df.filter("is_late").drop("is_late")
        append_batch(late_df, f"{output_dir}/late_entries", batch_id)
        counted_table.append(new_entries_df, batch_id)

    profile_entries_df = (
        filter_profile_entries(entries)
        .filter("chart_date IS NOT NULL")
        .selectExpr(
            "entry_id",
            *SLOT_KEY,
            "track_id",
            "country",
            *MEASURES,
            "loaded_at",
            f"datediff({utc_date('loaded_at')}, chart_date) > {GRACE_DAYS} AS is_late",
        )
    )
    return for_each_batch(
        profile_entries_df, output_dir, "daily_profile", process_batch
    )


def stream_current_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the latest entry per chart position, regardless of arrival order."""
    output_dir = resolve_output_dir(spark, output_dir)
    run_until_caught_up(
        maintain_current_entries(
            stream_table(spark, data_dir, "chart_entries"), output_dir
        )
    )
    return _current_slots_table(spark, output_dir).read()


def maintain_current_entries(entries: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that upserts into ``current_slots``. Older rows never replace newer ones."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def upsert_entries(existing_df: DataFrame) -> DataFrame:
            return current_entries(existing_df.unionByName(batch_df))

        table = _current_slots_table(batch_df.sparkSession, output_dir)
        table.rewrite(batch_df.select("chart_date"), upsert_entries, batch_id)

    # Spark cannot prune columns through foreachBatch, so drop unused columns beforehand.
    projected_df = entries.select(StructType.fromDDL(_CURRENT_SCHEMA).names)
    return for_each_batch(projected_df, output_dir, "current_slots", process_batch)


def _drop_counted_entries(
    batch_df: DataFrame, counted_table: VersionedTable
) -> DataFrame:
    """Drop already counted entries, reading ids only from the batch's date partitions."""
    if not counted_table.exists():
        return batch_df
    return batch_df.join(
        counted_table.read_around(batch_df.select("chart_date")), "entry_id", "anti"
    )


def _daily_profile_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return _date_partitioned_table(spark, f"{output_dir}/daily_profile", _DAILY_SCHEMA)


def _current_slots_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return _date_partitioned_table(
        spark, f"{output_dir}/current_slots", _CURRENT_SCHEMA
    )


def _date_partitioned_table(
    spark: SparkSession, path: str, schema: str
) -> VersionedTable:
    return VersionedTable(spark, path, schema, date_column="chart_date")
