"""Readers for the input tables, each a Parquet file or directory: ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from chartstats.schema import TABLE_SCHEMAS
from chartstats.sources.filesystem import escape_glob


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its predefined schema."""
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    return reader.parquet(
        escape_glob(table_path(data_dir, name)), recursiveFileLookup=True
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each Parquet file once."""
    # File streams require a directory or a glob, so use a glob to support single-file tables too.
    glob_pattern = f"{escape_glob(str(data_dir).rstrip('/'))}/{{{name}}}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(glob_pattern, recursiveFileLookup=True)
