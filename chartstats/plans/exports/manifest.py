"""Reconciles written shards with the source exports before the shards are used downstream."""

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.sql import exprs, sum_exprs
from chartstats.functions.text import digest
from chartstats.operators.sharding import DEFAULT_SHARDS, assign_shards, concat_ordered
from chartstats.sources.sinks import commit_pending_overwrite, write_shards
from chartstats.sources.tables import read_table
from chartstats.sources.text import read_shards
from chartstats.workspace import resolve_output_dir


def shard_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Reads ``shards`` back and reports each shard's size and missing and unexpected line counts.

    Shards are compared as multisets of lines against a lossless merge of the exports. A modified
    line counts as both missing and unexpected. ``n_misplaced`` counts written lines that differ
    from the line expected at that position, so it also detects ordering errors. If the output
    directory has no shards yet, they are written first.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    lines = read_table(spark, data_dir, "export_lines")
    # Hash before numbering the rows so the comparison does not shuffle raw text.
    hashed = lines.selectExpr("*", f"{digest('line')} AS text")
    expected = assign_shards(concat_ordered(hashed), n_shards)
    if not commit_pending_overwrite(spark, f"{output_dir}/shards"):
        write_shards(expected, f"{output_dir}/shards", arranged=True)

    actual_hashes = read_shards(spark, f"{output_dir}/shards").selectExpr(
        "shard",
        "line_no",
        f"{digest('line')} AS found",
        "octet_length(line) + 1L AS n_bytes",
    )
    line_no_expr = f"pos - (shard - 1) * (n_rows div {n_shards}) + 1 AS line_no"
    expected_hashes = expected.selectExpr("shard", line_no_expr, "text")
    joined = actual_hashes.join(expected_hashes, ["shard", "line_no"], "full")
    # Lines that match by position cancel out under a null key, so only mismatches group by hash.
    is_mismatch = "NOT (found <=> text)"
    unpivot_expr = f"""stack(2,
        if({is_mismatch}, found, NULL), int(isnotnull(found)), n_bytes, int(isnotnull(found)),
        if({is_mismatch}, text, NULL), 0, 0L, -int(isnotnull(text))
        ) AS (text, n_lines, n_bytes, surplus)"""
    return (
        joined.selectExpr("shard", unpivot_expr)
        .groupBy("shard", "text")
        .agg(*exprs(*sum_exprs(["n_lines", "n_bytes", "surplus"])))
        .groupBy("shard")
        .agg(
            *exprs(
                *sum_exprs(["n_lines", "n_bytes"]),
                "sum(greatest(-surplus, 0)) AS n_missing",
                "sum(greatest(surplus, 0)) AS n_unexpected",
                "sum(if(text IS NULL, 0, n_lines)) AS n_misplaced",
            )
        )
    )
