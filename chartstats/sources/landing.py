"""Ingestion of delivered text files into the ``export_lines`` and ``export_files`` tables."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, now

from chartstats.sources.filesystem import Folder, Journal, escape_glob
from chartstats.sources.sinks import write_table_if_absent
from chartstats.sources.tables import read_table, table_path
from chartstats.sources.text import (
    fingerprint,
    list_files,
    to_literal_paths,
    scan_ordered_lines,
)
from chartstats.workspace import create_local_df


def land_files(
    spark: SparkSession, paths: Sequence[str], data_dir: str, feed: str | None = None
) -> DataFrame:
    """Ingest text files as a single delivery and return its ``export_files`` log rows.

    Files are assigned the next available IDs in the order given. A delivery is committed to each
    table atomically, so a running stream never reads a partial file. The operation is idempotent:
    rerunning it on the same unchanged files only completes the steps an interrupted run missed.
    """
    # List the files once, since more may arrive in a directory during ingestion.
    file_uris = list_files(spark, paths)
    paths = to_literal_paths(file_uris)
    names = [unquote(uri).rpartition("/")[2] for uri in file_uris]
    delivery_id = f"delivery-{fingerprint(spark, paths)}"
    first_id = _reserve_file_ids(spark, data_dir, delivery_id, len(names))

    # Write the lines first, so that every file in the log can be read in full.
    lines_df = scan_ordered_lines(spark, paths).withColumn(
        "file_id", col("file_id") + first_id
    )
    write_table_if_absent(
        lines_df, f"{table_path(data_dir, 'export_lines')}/{delivery_id}"
    )

    files_df = create_local_df(
        spark, enumerate(names, first_id), "file_id BIGINT, file_name STRING"
    )
    log_df = files_df.withColumns(
        {"feed": lit(feed).cast("string"), "arrived_at": now()}
    )
    log_path = f"{table_path(data_dir, 'export_files')}/{delivery_id}"
    write_table_if_absent(log_df, log_path)
    return spark.read.parquet(escape_glob(log_path))


def _reserve_file_ids(
    spark: SparkSession, data_dir: str, delivery_id: str, n_files: int
) -> int:
    """Reserve ``n_files`` consecutive IDs exclusively for this delivery and return the first."""
    reservations = Folder(spark, f"{data_dir}/deliveries/claims")
    if not reservations.has(f"{delivery_id}.json"):
        counter = Journal(spark, f"{data_dir}/deliveries/counter")
        latest_entry = counter.latest()
        first_id = (
            latest_entry["next_id"]
            if latest_entry
            else _get_next_file_id(spark, data_dir)
        )
        counter.append({"next_id": first_id + n_files}, after=latest_entry)
        reservations.create_json(f"{delivery_id}.json", first_id)
    return reservations.read_json(f"{delivery_id}.json")


def _get_next_file_id(spark: SparkSession, data_dir: str) -> int:
    """Return the highest existing file ID plus one, for tables populated by other means."""
    max_ids = [-1]
    for name in ("export_lines", "export_files"):
        if Folder(spark, table_path(data_dir, name)).names():
            max_ids += (
                read_table(spark, data_dir, name)
                .selectExpr("nvl(max(file_id), -1)")
                .first()
            )
    return max(max_ids) + 1
