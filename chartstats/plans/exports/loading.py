"""Loads raw exports into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chartstats.functions.sql import exprs
from chartstats.functions.text import trim
from chartstats.functions.values import to_date, to_integer, to_type
from chartstats.operators import parsing, records
from chartstats.operators.aggregation import latest_per_key
from chartstats.operators.columns import compute_once
from chartstats.operators.entries import current_entries
from chartstats.operators.joins import join_lookup
from chartstats.schema import (
    FIELD_POSITIONS,
    FIELD_TYPES,
    MEASURES,
    MERGED_ORDER,
    PROFILE_POSITIONS,
    SLOT_KEY,
    field_schema,
)
from chartstats.sources.tables import read_table
from chartstats.sources.text import TextFiles
from chartstats.sources.versioned import VersionedTable
from chartstats.workspace import (
    checkpoint,
    finer_shuffles,
    held,
    materialize,
    resolve_output_dir,
)

_CHART_SCHEMA = f"file_id BIGINT, record_no BIGINT, {field_schema(FIELD_TYPES)}"
_REJECTED_SCHEMA = (
    "file_id BIGINT, record_no BIGINT, line_no BIGINT, n_lines BIGINT, "
    "reason STRING, bad_field INT, line_offset BIGINT, line STRING"
)
_SLOT_SORT_KEYS = ("chart_date", "chart_code", "daily_rank")
_SLOT_VALUE_COLUMNS = ("track_id", "country", "plays", *MEASURES)


def scan_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the exports as numbered CSV records of strings, handling multiline quoted fields."""
    return records.read_csv_records(read_table(spark, data_dir, "export_lines"))


def load_chart_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Loads the exports into a typed table of chart entries and quarantines invalid records."""
    return load_lines(
        read_table(spark, data_dir, "export_lines"),
        resolve_output_dir(spark, output_dir),
    )


def load_files(spark: SparkSession, paths: Sequence[str], output_dir: str) -> DataFrame:
    """Loads CSV files into the typed table. Reloading a path replaces its existing rows."""
    files = TextFiles.at(spark, paths, ids_from_paths=True)
    return load_lines(
        files.lines().select(*MERGED_ORDER, "line"), output_dir, files.names()
    )


def load_lines(
    lines: DataFrame, output_dir: str, files: DataFrame | None = None
) -> DataFrame:
    """Writes records with five numeric measures to ``chart_table`` and the rest to ``rejected``.

    ``rejected`` has one row per line of each invalid record. The load is idempotent: in both
    tables, it replaces existing rows for the file IDs in ``files`` (or in ``lines`` if ``files`` is
    omitted). Returns the full chart table.
    """
    spark = lines.sparkSession
    record_reader = records.Records(lines)
    file_ids = materialize(
        record_reader.file_ids()
        if files is None
        else files.select("file_id").distinct()
    )

    def update_table(table_name: str, schema: str, new_rows: DataFrame) -> DataFrame:
        def replace_file_rows(existing: DataFrame) -> DataFrame:
            unchanged = join_lookup(existing, file_ids, ["file_id"], "anti")
            return unchanged.unionByName(new_rows.selectExpr(*unchanged.columns))

        table = VersionedTable(spark, f"{output_dir}/{table_name}", schema)
        table.rewrite(file_ids.rows, replace_file_rows)
        return table.read()

    with held(_parse_and_validate_records(record_reader)) as typed:
        # Checkpoint: one plan reads this twice, and both reads would race to parse uncached records.
        rejected = checkpoint(typed.filter("reason IS NOT NULL").drop(*FIELD_TYPES))
        update_table("rejected", _REJECTED_SCHEMA, record_reader.lines_of(rejected))
        return update_table(
            "chart_table", _CHART_SCHEMA, typed.filter("reason IS NULL")
        )


def type_records(lines: DataFrame) -> DataFrame:
    """Parses each record into 25 typed fields. Invalid records get a ``reason`` and keep raw text.

    Only invalid measures cause a record to be rejected. Other malformed values become null.
    """
    return _parse_and_validate_records(records.Records(lines))


def _parse_and_validate_records(record_reader: records.Records) -> DataFrame:
    parsed = parsing.split_fields(record_reader.read_numbered(), "record")
    fields = parsing.clean_profile_fields(
        parsing.project_positions(parsed, FIELD_POSITIONS)
    )
    columns_to_cast = [name for name in FIELD_TYPES if name not in PROFILE_POSITIONS]
    typed = compute_once(
        fields, {name: to_type(name, FIELD_TYPES[name]) for name in columns_to_cast}
    )
    return parsing.add_rejection_reason(typed, "record").selectExpr(
        *MERGED_ORDER,
        "span_no",
        "record_no",
        "line_no",
        "n_lines",
        "reason",
        "bad_field",
        "if(reason IS NULL, NULL, record) AS record",
        *FIELD_TYPES,
    )


def upsert_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upserts new and corrected export lines into ``slots``, keyed by chart, date and rank.

    The first run initializes the table from the archive's current entries.
    """
    table = get_slot_table(spark, resolve_output_dir(spark, output_dir))
    if not table.exists():
        table.overwrite(_read_archived_slots(spark, data_dir))
    return apply_changes(
        table, slot_changes(read_table(spark, data_dir, "export_lines"))
    )


def preview_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performs a dry run of the upsert against the archive and counts the outcomes per chart.

    Each incoming slot is classified as ``new``, ``same``, ``other_track`` or ``restated`` (the same
    track with a different country, play count or measure).
    """
    archived = _read_archived_slots(spark, data_dir).withColumn(
        "country", expr(trim("country"))
    )
    changes = slot_changes(read_table(spark, data_dir, "export_lines"))
    outcome_expr = """CASE
        WHEN old IS NULL THEN 'new'
        WHEN old = new THEN 'same'
        WHEN old.track_id = new.track_id THEN 'restated'
        ELSE 'other_track' END"""
    outcomes = ("new", "same", "other_track", "restated")
    return (
        _join_changes(archived, changes, "right")
        .selectExpr("chart_code", "chart_date", f"{outcome_expr} AS outcome")
        .groupBy("chart_code")
        .agg(
            *exprs(
                "min(chart_date) AS first_date",
                "max(chart_date) AS last_date",
                *(f"count_if(outcome = '{name}') AS n_{name}" for name in outcomes),
            )
        )
    )


def get_slot_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Returns the target table of ``upsert_exports``."""
    schema = field_schema([*SLOT_KEY, *_SLOT_VALUE_COLUMNS])
    return VersionedTable(
        spark, f"{output_dir}/slots", schema, date_column="chart_date"
    )


def slot_changes(lines: DataFrame) -> DataFrame:
    """Returns the latest valid line per slot by merged order, dropping incomplete slot keys."""
    extra_positions = {
        name: FIELD_POSITIONS[name] for name in (*SLOT_KEY, "track_id", "plays")
    }
    changes = parsing.project_positions(
        parsing.filter_valid_lines(lines), extra_positions
    ).selectExpr(
        *MERGED_ORDER,
        "chart_code",
        f"{to_date('chart_date')} AS chart_date",
        f"{to_integer('daily_rank', 'INT', '[0-9]{1,9}')} AS daily_rank",
        "track_id",
        "country",
        f"{to_integer('plays', 'BIGINT', '[0-9]{1,18}')} AS plays",
        *MEASURES,
    )
    valid_changes = changes.filter("chart_code != ''").dropna(subset=list(SLOT_KEY))
    return latest_per_key(valid_changes, SLOT_KEY, MERGED_ORDER).drop(*MERGED_ORDER)


def apply_changes(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Upserts one change per slot into the table, rewriting only the files for affected dates.

    Returns every slot in the updated table with its ``action``: inserted, updated or kept.
    """
    changes = checkpoint(changes)
    # Use more shuffle partitions: both sides share one sort, and sampled ranges skew more than hashing.
    with finer_shuffles(changes.sparkSession):
        table.rewrite(
            changes.select("chart_date"),
            lambda existing: _merge_slots(existing, changes),
            arranged=True,
            notes=["action STRING"],
        )
    action_expr = "coalesce(action, 'kept') AS action"
    return table.read(with_notes=True).selectExpr(
        *SLOT_KEY, action_expr, *_SLOT_VALUE_COLUMNS
    )


def _read_archived_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = read_table(spark, data_dir, "chart_entries")
    return current_entries(
        entries.select(*SLOT_KEY, *_SLOT_VALUE_COLUMNS, "loaded_at", "entry_id")
    )


def _join_changes(existing: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    """Joins ``old`` and ``new`` values by slot key, which must be non-null and unique on each side.

    A full outer join is implemented as a union and aggregation, so its output is evenly
    range-partitioned and sorted by date, ready to write. A regular join would spread each date
    across all tasks, whereas range partitioning splits a date only as much as its size requires.
    """
    value_struct = f"struct({', '.join(_SLOT_VALUE_COLUMNS)})"
    if how != "full":
        incoming = changes.selectExpr(*SLOT_KEY, f"{value_struct} AS new")
        return existing.selectExpr(*SLOT_KEY, f"{value_struct} AS old").join(
            incoming, list(SLOT_KEY), how
        )
    return (
        existing.selectExpr(*SLOT_KEY, *_SLOT_VALUE_COLUMNS, "false AS is_new")
        .union(changes.selectExpr(*SLOT_KEY, *_SLOT_VALUE_COLUMNS, "true AS is_new"))
        .repartitionByRange(*_SLOT_SORT_KEYS)
        .groupBy(*_SLOT_SORT_KEYS)
        .agg(
            *exprs(
                f"first({value_struct}) FILTER (WHERE NOT is_new) AS old",
                f"first({value_struct}) FILTER (WHERE is_new) AS new",
            )
        )
    )


def _merge_slots(existing: DataFrame, changes: DataFrame) -> DataFrame:
    action_expr = "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END"
    return (
        _join_changes(existing, changes, "full")
        .selectExpr(
            *SLOT_KEY, f"{action_expr} AS action", "coalesce(new, old) AS latest"
        )
        .select(*SLOT_KEY, "action", "latest.*")
    )
