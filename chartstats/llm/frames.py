"""DataFrame helpers for reading input columns, adding result columns and broadcasting models."""

import pickle
import uuid
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    explode,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
)

from chartstats.llm.arrays import release_memory

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 23


def to_valid_text(column: str | Column) -> Column:
    """Convert the column to valid UTF-8 text, replacing null with the empty string."""
    value = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(value.cast("string"), lit("")))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    The struct goes through a single-row ``explode``, which prevents Catalyst from inlining it into
    downstream filters and evaluating it twice.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.select("*", explode(array(struct)).alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, which is evaluated once per row however often lambdas use it."""
    return transform(array(value), lambda x: func(x))[0]


def running_sums(array_col: Column) -> Column:
    """Compute the inclusive prefix sums of an array in a logarithmic number of passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, add_shifted)

    return let(array_col.cast("array<bigint>"), scan)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to limit Arrow batches to 8 MiB, unless the session already sets a limit.

    Input text and its results are buffered in both the JVM and the Python worker, outside the
    executor heap. At Spark's default of 64 MiB, that adds up to several hundred MB per task.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
            spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing the worker's memory when the task ends."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """A wrapper that unpickles as its value. A plain broadcast pickles the class by reference."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
