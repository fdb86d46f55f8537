"""Writers for text and Parquet datasets.

A dataset is written to a hidden staging path and committed only when complete, so a failed run
leaves the previous version intact. An overwritten dataset is moved to a sibling ``_replaced``
directory. If a run stops between the two renames, the next read or write completes the commit.

A text dataset is a directory of UTF-8 part files with LF line endings. For a sorted dataset,
reading the files in part number order returns the lines in sort order.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from chartstats.sources.filesystem import Folder, escape_glob


def write_table(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as Parquet and read them back to avoid recomputation downstream."""
    spark = rows.sparkSession
    _overwrite_dataset(spark, path, rows.write.format("parquet").partitionBy(*folders))
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def write_table_if_absent(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet unless an earlier attempt has already committed ``path``."""
    parent, name = _split_path(rows.sparkSession, path)
    if not parent.has(name):
        with parent.draft() as staging_name:
            rows.write.parquet(parent.path_of(staging_name))
            parent.rename(staging_name, name)


def write_report(
    rows: DataFrame, path: str, order: Sequence[str] = (), folders: Sequence[str] = ()
) -> None:
    """Write the ``line`` column as text, sorted by ``order`` and partitioned by ``folders``."""
    if order:
        rows = rows.repartitionByRange(*folders, *order)
    write_arranged_text(rows, path, order, folders)


def write_arranged_text(
    rows: DataFrame, path: str, order: Sequence[str], folders: Sequence[str] = ()
) -> None:
    """Write rows already range-partitioned by ``order``, skipping ``write_report``'s shuffle."""
    _overwrite_dataset(
        rows.sparkSession, path, _build_text_writer(rows, order, folders)
    )


def write_shards(sharded_df: DataFrame, path: str, arranged: bool = False) -> None:
    """Write each shard's lines to ``shard=<n>`` in ``pos`` order, without adding a header.

    Set ``arranged`` to skip the shuffle if the upstream operator guarantees range partitioning.
    """
    write_fn = write_arranged_text if arranged else write_report
    write_fn(sharded_df, path, order=["pos"], folders=["shard"])


def append_to_shards(arranged: DataFrame, path: str, piece: str) -> None:
    """Append range-partitioned lines as ``shard=<n>/<piece>``, skipping paths that exist."""
    shards_dir = Folder(arranged.sparkSession, path)
    with shards_dir.draft() as staging_name:
        _build_text_writer(arranged, ["pos"], ["shard"]).save(
            shards_dir.path_of(staging_name)
        )
        for shard in Folder(
            arranged.sparkSession, shards_dir.path_of(staging_name)
        ).names():
            if not shards_dir.has(f"{shard}/{piece}"):
                shards_dir.rename(f"{staging_name}/{shard}", f"{shard}/{piece}")


def commit_pending_overwrite(spark: SparkSession, path: str) -> bool:
    """Commit any pending overwrite of ``path`` and return whether ``path`` exists."""
    parent, name = _split_path(spark, path)
    if parent.has(f"_next-{name}"):
        if parent.has(name):
            backup_suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            parent.rename(name, f"_replaced/{name}-{backup_suffix}")
        parent.rename(f"_next-{name}", name)
    return parent.has(name)


def _build_text_writer(
    rows: DataFrame, order: Sequence[str], folders: Sequence[str]
) -> DataFrameWriter:
    if order:
        rows = rows.sortWithinPartitions(*folders, *order)
    writer = rows.select(*folders, "line").write.format("text").option("lineSep", "\n")
    return writer.partitionBy(*folders)


def _split_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return Folder(spark, parent + separator or "."), name


def _overwrite_dataset(spark: SparkSession, path: str, writer: DataFrameWriter) -> None:
    parent, name = _split_path(spark, path)
    commit_pending_overwrite(spark, path)
    with parent.draft() as staging_name:
        writer.save(parent.path_of(staging_name))
        parent.rename(staging_name, f"_next-{name}")
    commit_pending_overwrite(spark, path)
