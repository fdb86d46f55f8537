"""Shared streaming utilities: checkpointed micro-batches and idempotent sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chartstats.sources.filesystem import Folder, escape_glob
from chartstats.sources.sinks import write_table_if_absent
from chartstats.workspace import create_local_df


def for_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` per micro-batch, checkpointed in ``output_dir``."""
    checkpoint_dir = f"{output_dir}/checkpoints/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming query until all available input has been processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its own partition of a Parquet table, skipping it if already written."""
    write_table_if_absent(df, f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rows written by ``append_batch``, including their ``batch_id``."""
    schema = f"{schema}, batch_id BIGINT"
    if not Folder(spark, path).names():
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(escape_glob(path))
