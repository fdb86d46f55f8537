"""Versioned Parquet tables with atomic commits."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartstats.sources.filesystem import Folder, Journal, escape_glob
from chartstats.workspace import create_local_df

# An append that would exceed this many data paths compacts the table instead.
_MAX_APPENDED_PIECES = 16

# Spark's default partition directory for rows with a null date.
_UNDATED = "day=__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A table for state that must survive an interrupted run.

    Each commit writes a new Parquet directory and then a manifest, ``versions/<n>.json``, listing
    the table's current data paths: whole directories or individual files. Data files are never
    modified or deleted, so a DataFrame read earlier stays valid. Only one run may write at a time.

    A write can include a streaming batch id. It is skipped if that batch is already committed,
    which makes replays after a restart idempotent.

    With a ``date_column``, the table is partitioned by date and writes read only affected dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._date_column = date_column
        self._versions = Journal(spark, f"{path}/versions")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table using its stored schema and partitioning."""
        head = Journal(spark, f"{path}/versions").latest()
        if head is None:
            raise FileNotFoundError(f"No table has been stored at {path}")
        return cls(spark, path, head["schema"], head.get("date_column"))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._head()["version"] > 0

    def read(self, with_notes: bool = False) -> DataFrame:
        """Read the current snapshot, which is empty before the first commit.

        ``with_notes`` adds the last commit's metadata columns, null for rows it did not write.
        """
        head = self._head()
        if not (with_notes and "notes" in head):
            return self._read(head["files"])
        annotated_df = self._read(head["noted"], head["notes"])
        unchanged_df = self._read(sorted(set(head["files"]) - set(head["noted"])))
        return annotated_df.unionByName(unchanged_df, allowMissingColumns=True)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows from the files or partitions containing any key in ``keys_df``."""
        return self._read(self._divide(self._head()["files"], keys_df)[0])

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace all rows."""
        head = self._head()
        if not self._holds(head, batch_id):
            self._commit(head, self._write(rows), batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, compacting as needed so that small files do not accumulate."""
        head = self._head()
        rows = rows.select(StructType.fromDDL(self._schema).names)
        if self._date_column:
            self.rewrite(rows.select(self._date_column), rows.union, batch_id)
        elif len(head["files"]) >= _MAX_APPENDED_PIECES:
            self.overwrite(self.read().union(rows).hint("rebalance"), batch_id)
        elif not self._holds(head, batch_id):
            self._commit(head, head["files"] + self._write(rows), batch_id)

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        arranged: bool = False,
        notes: Sequence[str] = (),
    ) -> None:
        """Rewrite files or partitions matching ``keys_df``, applying ``transform`` to all their rows.

        Other data is unchanged. Set ``arranged`` to skip a shuffle if the output of ``transform``
        is already range-partitioned by date. ``notes`` is the DDL for extra metadata columns that
        are stored with the rewritten rows but are not part of the table schema.
        """
        head = self._head()
        if self._holds(head, batch_id):
            return
        matched_paths, unchanged_paths = self._divide(head["files"], keys_df)
        new_paths = self._write(transform(self._read(matched_paths)), arranged, notes)
        metadata = {"notes": list(notes), "noted": new_paths} if notes else {}
        self._commit(head, unchanged_paths + new_paths, batch_id, **metadata)

    def superseded_files(self) -> list[str]:
        """List files and date partitions the table no longer references, for a retention job."""
        active_paths = set(self._head()["files"])
        stored_paths = set().union(
            *map(self._entries, set(self._entries("data")) - active_paths)
        )
        return [
            f"{self._path}/{data_path}"
            for data_path in sorted(stored_paths - active_paths)
        ]

    def _head(self) -> dict:
        return self._versions.latest() or {"version": 0, "batch_id": -1, "files": []}

    @staticmethod
    def _holds(head: dict, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= head["batch_id"]

    def _entries(self, directory: str) -> list[str]:
        names = Folder(self._spark, f"{self._path}/{directory}").names()
        return [f"{directory}/{name}" for name in names]

    def _day(self) -> str:
        return f"coalesce(string({self._date_column}), 'none') AS day"

    def _read(self, data_paths: Iterable[str], notes: Sequence[str] = ()) -> DataFrame:
        schema = ", ".join([self._schema, *notes])
        paths = [escape_glob(f"{self._path}/{data_path}") for data_path in data_paths]
        if not paths:
            return create_local_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _divide(
        self, data_paths: list[str], keys_df: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Split ``data_paths`` into those that may contain a key in ``keys_df`` and the rest."""
        if not data_paths:
            return [], []
        if self._date_column:
            days = {
                row.day for row in keys_df.selectExpr(self._day()).distinct().collect()
            }
            # A path without a date partition may contain any date.
            matched_paths = {
                path for path in data_paths if path.partition("/day=")[2] in {*days, ""}
            }
        else:
            file_expr = "substring_index(_metadata.file_path, '/', -3) AS _file"
            file_keys_df = (
                self._read(data_paths)
                .selectExpr(*keys_df.columns, file_expr)
                .distinct()
            )
            matched_df = file_keys_df.join(
                keys_df.distinct(), keys_df.columns, "left_semi"
            )
            matched_paths = {
                row[0] for row in matched_df.select("_file").distinct().collect()
            }
            matched_dirs = {
                file.rpartition("/")[0] for file in matched_paths
            }.intersection(data_paths)
            data_paths = (
                set(data_paths)
                .difference(matched_dirs)
                .union(*map(self._entries, matched_dirs))
            )
        return sorted(matched_paths), sorted(set(data_paths) - matched_paths)

    def _write(
        self, rows: DataFrame, arranged: bool = False, notes: Sequence[str] = ()
    ) -> list[str]:
        directory = _new_data_path()
        rows = rows.to(StructType.fromDDL(", ".join([self._schema, *notes])))
        if not self._date_column:
            rows.write.parquet(f"{self._path}/{directory}")
            return [directory]
        if arranged:
            # Aliasing the date column directly lets Spark skip re-sorting sorted rows on write.
            partitioned_df = rows.selectExpr("*", f"{self._date_column} AS day")
        else:
            partitioned_df = rows.selectExpr("*", self._day()).hint("rebalance", "day")
        partitioned_df.write.partitionBy("day").parquet(f"{self._path}/{directory}")
        if arranged and (
            partition_root := Folder(self._spark, f"{self._path}/{directory}")
        ).has(_UNDATED):
            partition_root.rename(_UNDATED, "day=none")
        return self._entries(directory)

    def _commit(
        self, head: dict, data_paths: list[str], batch_id: int | None, **metadata: list
    ) -> None:
        manifest = {
            "schema": self._schema,
            "date_column": self._date_column,
            "batch_id": head["batch_id"] if batch_id is None else batch_id,
            "files": data_paths,
            **metadata,
        }
        self._versions.append(manifest, after=head)


def _new_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"
