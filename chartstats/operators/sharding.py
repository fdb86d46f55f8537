"""Concatenate files and split ordered rows into contiguous shards."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from chartstats.functions.sql import exprs
from chartstats.functions.text import is_blank, trim_left, trim_right
from chartstats.operators.ordering import number_in_merged_order
from chartstats.schema import MERGED_ORDER

DEFAULT_SHARDS = 4

Remainder = Literal["last", "drop"]


def concat_ordered(lines: DataFrame) -> DataFrame:
    """Number lines consecutively across all files, adding ``pos`` and ``n_rows``.

    Duplicate lines and each file's header are kept; only empty lines at the very end are dropped.
    The result is arranged for an ordered write.
    """
    descending_order = [desc(name) for name in MERGED_ORDER]
    last_line = (
        lines.filter("line != ''")
        .select(*MERGED_ORDER)
        .orderBy(*descending_order)
        .first()
    )
    predicate = "false"
    if last_line is not None:
        predicate = f"""file_id < {last_line.file_id}
            OR file_id = {last_line.file_id} AND byte_offset <= {last_line.byte_offset}"""
    return number_in_merged_order(lines.filter(predicate), arrange=True)


def assign_shards(
    numbered: DataFrame, n_shards: int = DEFAULT_SHARDS, remainder: Remainder = "last"
) -> DataFrame:
    """Add a 1-based ``shard`` that splits rows into equal ranges, using ``pos`` and ``n_rows``.

    Leftover rows (at most ``n_shards - 1``) go to the last shard or are dropped, per ``remainder``.
    """
    _require_shards(n_shards)
    if remainder not in ("last", "drop"):
        raise ValueError(f"remainder must be 'last' or 'drop', not {remainder!r}")
    shard_size = f"(n_rows div {n_shards})"
    in_even_split = f"pos < {shard_size} * {n_shards}"
    sharded = numbered.selectExpr(
        "*",
        f"int(if({in_even_split}, pos div greatest({shard_size}, 1) + 1, {n_shards})) AS shard",
    )
    return sharded.filter(in_even_split) if remainder == "drop" else sharded


def assign_shards_by_size(
    lines: DataFrame, n_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Add ``pos``, ``shard`` and ``shard_offset``, balancing the shards by byte size.

    Each line goes to the shard whose byte range in the merged text contains its first byte. The
    result is arranged for an ordered write.
    """
    _require_shards(n_shards)
    with_bytes = lines.selectExpr("*", "octet_length(line) + 1L AS bytes")
    sharded = number_in_merged_order(
        with_bytes, weights=["bytes"], arrange=True
    ).selectExpr(
        "*",
        f"int(CAST(bytes_before AS DECIMAL(19)) * {n_shards} div bytes_total + 1) AS shard",
    )
    shard_starts = sharded.groupBy("shard").agg(
        *exprs("min(bytes_before) AS shard_start")
    )
    return sharded.join(broadcast(shard_starts), "shard", "left").selectExpr(
        *lines.columns, "pos", "shard", "bytes_before - shard_start AS shard_offset"
    )


def trim_shard_edges(sharded: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from each shard, leaving ``pos`` unchanged.

    Blank lines at both ends are dropped, then the first line is left-trimmed and the last line is
    right-trimmed.
    """
    non_blank_pos = f"if({is_blank('line')}, NULL, pos)"
    shard_bounds = sharded.groupBy("shard").agg(
        *exprs(f"min({non_blank_pos}) AS _first", f"max({non_blank_pos}) AS _last")
    )
    return (
        sharded.join(broadcast(shard_bounds), "shard")
        .filter("pos BETWEEN _first AND _last")
        .withColumn("line", expr(f"if(pos = _first, {trim_left('line')}, line)"))
        .withColumn("line", expr(f"if(pos = _last, {trim_right('line')}, line)"))
        .drop("_first", "_last")
    )


def _require_shards(n_shards: int) -> None:
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
