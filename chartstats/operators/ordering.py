"""Row numbers, running totals and top-k rows, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from chartstats.functions.sql import exprs, sum_exprs
from chartstats.workspace import Materialized, checkpoint, materialize, row_size_sql

# Byte offsets are unique within a file, so a 4 MiB block holds at most 2**22 lines.
_BLOCK_BITS = 22
_ROWS_PER_OUTPUT_FILE = 1_000_000
_TOP_SALTS = 64

# Target partition size for sorting or grouping, in uncompressed bytes.
_BYTES_PER_PART = 64 * 1024 * 1024

# Every task holds all range boundaries, so cap the range count and let the ranges grow instead.
_MAX_RANGES = 1 << 17


def running_totals(
    table: Materialized,
    order: Sequence[str],
    weights: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running sum and the total of each weight column within each group.

    The new columns are ``<weight>_before`` and ``<weight>_total``. ``order`` must be unique in each
    ``within`` group, whose keys must not be null. Large tables are range-partitioned and summed in
    parallel; only the subtotals, one per range and group, are combined in a single task.
    """
    if table.is_small:
        return _window_running_totals(table.rows, within, order, weights)

    partitioned_df = checkpoint(
        table.rows.repartitionByRange(*within, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*within, "_range"]
    subtotals = partitioned_df.groupBy(*range_keys).agg(*exprs(*sum_exprs(weights)))
    range_offsets = _window_running_totals(subtotals, within, ["_range"], weights).drop(
        *weights
    )
    return _add_local_running_sums(
        partitioned_df.join(range_offsets, range_keys), range_keys, order, weights
    ).drop("_range")


def number_in_merged_order(
    rows: DataFrame,
    within: Sequence[str] = (),
    weights: Sequence[str] = (),
    arrange: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each ``within`` group, ordered by ``file_id`` and ``byte_offset``.

    Adds ``pos`` (zero-based), ``n_rows`` (the group size) and the ``running_totals`` columns for
    ``weights``. A first pass counts the rows in each block of each file, and each block is then
    numbered from its starting offset, so a large file is spread across many tasks. Positions depend
    only on the data, so task retries are deterministic. The rows are shuffled once.

    With ``arrange``, each group's rows are also ordered across partitions, which lets
    ``sinks.write_arranged_text`` write them without another shuffle. Groups are concatenated and
    split by size, so a partition holds at most 64 MiB plus one block, regardless of the number of
    groups or the row width.

    Without ``arrange``, passing ``counts`` skips the first pass. Its ``count`` and weights must sum
    to those of the rows in each group and block.
    """
    block_order = [name for name in ("file_id", "_block") if name not in within]
    block_keys = [*within, *block_order]
    sum_columns = ["_row", *weights]
    block_expr = f"shiftright(byte_offset, {_BLOCK_BITS}) AS _block"
    rows = rows.selectExpr("*", block_expr, "1L AS _row")
    counts_df = (
        rows if counts is None else counts.selectExpr("*", block_expr, "count AS _row")
    )
    agg_exprs = [
        *sum_exprs(sum_columns),
        f"sum({row_size_sql(rows) if arrange else 0}) AS _size",
    ]
    blocks = materialize(
        counts_df.groupBy(*block_keys).agg(*exprs(*agg_exprs)),
        "nvl(sum(_size), 0) AS size",
    )
    n_partitions = min(
        _partition_count_for_bytes(rows, blocks.totals.size), _MAX_RANGES
    )
    block_offsets = running_totals(blocks, block_order, sum_columns, within)
    if arrange and blocks.is_small:
        block_offsets = _assign_block_partitions(
            blocks.bounding(block_offsets), block_keys, n_partitions
        )
    block_offsets = block_offsets.drop(*sum_columns, "_size")
    if blocks.is_small:
        rows = rows.join(broadcast(block_offsets), block_keys)
    else:
        # Union each block's offsets in as an extra row, since a join would add another shuffle.
        rows = rows.unionByName(block_offsets, allowMissingColumns=True)
    if arrange:
        if not blocks.is_small:
            rows = _assign_row_partitions(rows, blocks, within, n_partitions)
        rows, block_keys = rows.repartitionById(n_partitions, "_part"), [
            "_part",
            *block_keys,
        ]
    if not blocks.is_small:
        over_clause = f"OVER ({_partition_by_clause(block_keys)} ORDER BY byte_offset ROWS UNBOUNDED PRECEDING)"
        offset_columns = [
            name for name in block_offsets.columns if name not in block_keys
        ]
        rows = rows.withColumns(
            {name: expr(f"first({name}) {over_clause}") for name in offset_columns}
        )
    return (
        _add_local_running_sums(rows, block_keys, ["byte_offset"], sum_columns)
        .filter("_row = 1")
        .withColumnsRenamed({"_row_before": "pos", "_row_total": "n_rows"})
        .drop("_row", "_block", "_part")
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate how many 64 MiB partitions ``rows`` needs. Triggers a scan of its string columns."""
    return _partition_count_for_bytes(
        rows, rows.selectExpr(f"nvl(sum({row_size_sql(rows)}), 0)").first()[0]
    )


def sort_and_number(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort stored rows by ``order`` and add ``pos`` (zero-based) and ``n_rows``.

    Ties are broken by scan position, so even duplicate rows are spread across range partitions.
    The scan order must be deterministic: pass a file scan or a checkpoint, not shuffled rows.
    """
    # Size by row count: duplicates compress so well that sizing by bytes would coalesce them again.
    n_ranges = _partition_count_for_rows(rows, rows.count())
    sorted_df = checkpoint(
        rows.withColumn("_scan_id", monotonically_increasing_id())
        .repartitionByRange(n_ranges, *order, "_scan_id")
        .drop("_scan_id")
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    range_stats = sorted_df.groupBy("_range").agg(
        *exprs("count(*) AS _row", "min(_id) AS _first_id")
    )
    range_offsets = _window_running_totals(range_stats, (), ["_range"], ["_row"])
    return sorted_df.join(broadcast(range_offsets), "_range").select(
        *rows.columns,
        *exprs("_row_before + _id - _first_id AS pos", "_row_total AS n_rows"),
    )


def top_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    row_key: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their one-based rank as ``place``.

    Groups are first salted by a hash of ``row_key``, and only each salt's top rows are ranked again.
    """

    def select_top_k(candidates: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn("place", rank).filter(f"place <= {k}")

    salt = expr(f"pmod(xxhash64({row_key}), {_TOP_SALTS})")
    return select_top_k(select_top_k(rows, [*group_keys, salt]), group_keys)


def assign_ranges(
    rows: DataFrame, key: str, bounds: DataFrame, max_bounds: int, name: str
) -> DataFrame:
    """Add column ``name``: the zero-based index of the last bound <= ``key``, or 0 if none is.

    ``bounds`` holds a single value, a sorted array of at most ``max_bounds`` keys. Each row runs a
    binary search over it, with one projection per step.
    """
    rows = rows.withColumns({"_bounds": bounds.scalar(), name: lit(0)})
    for step in reversed(range((max_bounds - 1).bit_length())):
        probe_idx = f"{name} + {1 << step}"
        next_idx = f"if({key} >= get(_bounds, {probe_idx}), {probe_idx}, {name})"
        rows = rows.withColumn(name, expr(next_idx))
    return rows.drop("_bounds")


def sort_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Sort by ``key`` in code point order, so upper case comes before lower case."""
    return rows.orderBy(key)


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def _exclusive_running_sum(
    weight: str, keys: Sequence[str], order: Sequence[str]
) -> str:
    frame = (
        f"ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return f"coalesce(sum({weight}) OVER ({_partition_by_clause(keys)} {frame}), 0)"


def _window_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute running totals with window functions, for groups that are known to be small."""
    return rows.selectExpr(
        "*",
        *(
            f"{_exclusive_running_sum(weight, keys, order)} AS {weight}_before"
            for weight in weights
        ),
        *(
            f"sum({weight}) OVER ({_partition_by_clause(keys)}) AS {weight}_total"
            for weight in weights
        ),
    )


def _add_local_running_sums(
    rows: DataFrame, piece: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add the exclusive running sum, partitioned by ``piece``, to the ``<weight>_before`` offset."""
    return rows.withColumns(
        {
            f"{weight}_before": expr(
                f"{weight}_before + {_exclusive_running_sum(weight, piece, order)}"
            )
            for weight in weights
        }
    )


def _partition_count_for_rows(rows: DataFrame, n_rows: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        n_rows // _ROWS_PER_OUTPUT_FILE,
    )


def _partition_count_for_bytes(rows: DataFrame, n_bytes: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        n_bytes // _BYTES_PER_PART + 1,
    )


def _assign_block_partitions(
    blocks: Materialized, order: Sequence[str], n_partitions: int
) -> DataFrame:
    """Add each block's partition ID ``_part``, based on the bytes that precede it in ``order``."""
    partition_expr = (
        f"int(_size_before div (_size_total div {n_partitions} + 1)) AS _part"
    )
    block_offsets = running_totals(blocks, order, ["_size"])
    return block_offsets.selectExpr(
        "* EXCEPT (_size_before, _size_total)", partition_expr
    )


def _assign_row_partitions(
    rows: DataFrame, blocks: Materialized, within: Sequence[str], n_partitions: int
) -> DataFrame:
    """Add ``_part`` to rows without a join, using each partition's first block as its lower bound."""
    key_expr = (
        f"struct(xxhash64({', '.join(within) or 0}) AS group, file_id, _block) AS _key"
    )
    keyed_blocks = blocks.bounding(blocks.rows.selectExpr(key_expr, "_size"))
    bounds = checkpoint(
        _assign_block_partitions(keyed_blocks, ["_key"], n_partitions)
        .groupBy("_part")
        .agg(*exprs("min(_key) AS bound"))
        .selectExpr("sort_array(collect_list(bound))")
    )
    return assign_ranges(
        rows.selectExpr("*", key_expr), "_key", bounds, n_partitions, "_part"
    ).drop("_key")
