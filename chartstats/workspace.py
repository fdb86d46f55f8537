"""Checkpoint intermediate results and measure their size for query planning.

Results are written to the shared directory set by ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from chartstats.sources.filesystem import Folder, escape_glob

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Maximum uncompressed size, in bytes, for a table to be broadcast or sorted in a single task.
SMALL_TABLE_SETTING = "spark.chartstats.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 32 * 1024 * 1024

# Per-row overhead in a broadcast hash table, excluding column values.
_ROW_OVERHEAD_BYTES = 48


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode.

    Local sessions fall back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="chartstats-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    return (
        output_dir or f"{get_shared_dir(spark)}/chartstats-{uuid.uuid4().hex}"
    ).rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving its partitions."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit.

    This adds no shuffle and leaves no files behind. Partitions on a lost executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def finer_shuffles(spark: SparkSession) -> Iterator[None]:
    """Double the shuffle partition count within the block. AQE coalesces small partitions."""
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    conf_key = (
        initial_partitions_key
        if spark.conf.get(initial_partitions_key, None)
        else "spark.sql.shuffle.partitions"
    )
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 2 * int(original_value))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` through Parquet, for use in iterative self-joins.

    A regular checkpoint inherits the optimizer's size estimate, which each self-join squares. After
    a dozen iterations the estimate has millions of digits and stalls query planning. The Parquet
    files are deleted on exit.
    """
    spark = rows.sparkSession
    path = Folder(spark, get_shared_dir(spark)).scratch()
    rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@dataclass(frozen=True)
class Materialized:
    """A checkpointed DataFrame and its size statistics."""

    rows: DataFrame
    n_rows: int
    is_small: bool
    totals: Row

    def bounding(self, derived_df: DataFrame) -> "Materialized":
        """Reuse these statistics for ``derived_df``, which has at most one row per source row."""
        return replace(self, rows=derived_df)

    def broadcast_if_small(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the size threshold."""
        return broadcast(self.rows) if self.is_small else self.rows


def materialize(rows: DataFrame, *agg_exprs: str) -> Materialized:
    """Checkpoint ``rows``, computing its size and the aliased ``agg_exprs`` in the same pass."""
    metric_exprs = [
        "count(*) AS _n_rows",
        f"coalesce(sum({row_size_sql(rows)}), 0) AS _n_bytes",
        *agg_exprs,
    ]
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, *map(expr, metric_exprs)))
    metrics = observation.get
    max_bytes = int(
        rows.sparkSession.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )
    is_small = (
        metrics["_n_bytes"] + _ROW_OVERHEAD_BYTES * metrics["_n_rows"] <= max_bytes
    )
    if is_small:
        # A filter can leave thousands of nearly empty partitions, each adding a downstream task.
        checkpointed_df = checkpointed_df.coalesce(
            rows.sparkSession.sparkContext.defaultParallelism
        )
    return Materialized(checkpointed_df, metrics["_n_rows"], is_small, Row(**metrics))


def row_size_sql(rows: DataFrame) -> str:
    """Build a SQL expression that estimates the uncompressed size of a row in bytes."""
    return " + ".join(_size(f"`{field.name}`", field.dataType) for field in rows.schema)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a bounded aggregate to the driver. Raise if it has more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _size(column: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the per-row size of ``column`` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8L + 8L * greatest(size({column}), 0)"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"8L + coalesce(octet_length(to_json({column})), 0)"
    return "8L"
