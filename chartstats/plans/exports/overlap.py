"""Finds duplicate lines across exports, which would be double-counted in a profile.

Lines are compared by SHA-256 hash to avoid shuffling raw text.
"""

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.sql import exprs
from chartstats.functions.text import digest, trim
from chartstats.operators.components import connected_components
from chartstats.operators.joins import join_lookup
from chartstats.operators.ordering import number_in_merged_order, running_totals
from chartstats.operators.parsing import filter_valid_lines
from chartstats.schema import MERGED_ORDER
from chartstats.sources.tables import read_table
from chartstats.workspace import checkpoint, materialize


def export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports how much of each export is new and which earlier files the duplicates came from.

    Each file's distinct valid lines are counted by origin file. The row where ``origin_file_id``
    equals ``file_id`` counts the file's new lines.
    """
    counts = checkpoint(
        count_lines_by_origin(read_table(spark, data_dir, "export_lines"))
    )
    totals = materialize(
        counts.groupBy("file_id").agg(*exprs("sum(n_texts) AS n_in_file"))
    )
    return join_lookup(counts, totals, ["file_id"]).selectExpr(
        "file_id", "origin_file_id", "n_texts", "n_texts / n_in_file AS share"
    )


def overlapping_export_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups files that share valid lines, directly or transitively.

    Linking each file to the origins of its lines gives the same connected components as linking
    every pair of files that share a line, but needs only one edge per file containing that line.
    """
    lines = read_table(spark, data_dir, "export_lines")
    components = connected_components(
        count_lines_by_origin(lines), "file_id", "origin_file_id"
    )
    file_groups = checkpoint(
        lines.select("file_id")
        .distinct()
        .join(components.withColumnRenamed("node", "file_id"), "file_id", "left")
        .selectExpr("file_id", "coalesce(root, file_id) AS group_id")
    )
    group_sizes = materialize(
        file_groups.groupBy("group_id").agg(*exprs("count(*) AS n_files"))
    )
    return join_lookup(file_groups, group_sizes, ["group_id"]).select(
        "file_id", "group_id", "n_files"
    )


def count_lines_by_origin(lines: DataFrame) -> DataFrame:
    """Counts each file's distinct trimmed valid lines by the lowest file_id that contains them."""
    line_hashes = checkpoint(
        filter_valid_lines(lines)
        .selectExpr("file_id", f"{digest(trim('line'))} AS text")
        .distinct()
    )
    duplicate_origins = materialize(
        line_hashes.groupBy("text")
        .agg(*exprs("min(file_id) AS origin", "count(*) AS n_holders"))
        .filter("n_holders > 1")
        .drop("n_holders")
    )
    return (
        join_lookup(line_hashes, duplicate_origins, ["text"], "left")
        .groupBy("file_id", *exprs("coalesce(origin, file_id) AS origin_file_id"))
        .agg(*exprs("count(*) AS n_texts"))
    )


def export_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diffs each redelivered file against its previous version to tell duplicates from corrections.

    Lines are compared as multisets of exact text. ``is_identical`` also requires the same order.
    """
    pairs = checkpoint(
        pair_successive_deliveries(read_table(spark, data_dir, "export_files"))
    )
    diff_counts = _compare_lines(read_table(spark, data_dir, "export_lines"), pairs)
    empty_pair_defaults = {
        "n_common": 0,
        "n_added": 0,
        "n_removed": 0,
        "is_identical": True,
    }
    return pairs.join(diff_counts, "file_id", "left").fillna(empty_pair_defaults)


def pair_successive_deliveries(files: DataFrame) -> DataFrame:
    """Pairs each logged file with the previous delivery of the same file name."""
    deliveries = materialize(
        files.selectExpr("file_id", "file_name", "arrived_at", "1 AS deliveries")
    )
    numbered = running_totals(
        deliveries, ["arrived_at", "file_id"], ["deliveries"], ["file_name"]
    )
    previous = numbered.selectExpr(
        "file_name",
        "deliveries_before + 1 AS deliveries_before",
        "file_id AS previous_file_id",
    )
    return numbered.join(previous, ["file_name", "deliveries_before"]).select(
        "file_id", "previous_file_id", "file_name"
    )


def _compare_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Returns line diff counts per pair, keyed by the newer file. A file can be in two pairs."""
    pair_members = materialize(
        pairs.selectExpr(
            "file_id AS pair", "explode(array(file_id, previous_file_id)) AS file_id"
        )
    )
    line_hashes = join_lookup(lines, pair_members, ["file_id"]).selectExpr(
        "pair", *MERGED_ORDER, f"{digest('line')} AS text"
    )
    # Lines at the same position in both files need no further matching, so their hash is nulled.
    counts_by_position = (
        number_in_merged_order(line_hashes, within=["pair", "file_id"])
        .groupBy("pair", "pos", "text")
        .agg(
            *exprs(
                "count_if(file_id = pair) AS n_new",
                "count_if(file_id != pair) AS n_old",
            )
        )
    )
    counts_by_hash = counts_by_position.groupBy(
        "pair", *exprs("if(n_new = n_old, NULL, text) AS text")
    ).agg(*exprs("sum(n_new) AS n_new", "sum(n_old) AS n_old"))
    return counts_by_hash.groupBy(*exprs("pair AS file_id")).agg(
        *exprs(
            "sum(least(n_new, n_old)) AS n_common",
            "sum(greatest(n_new - n_old, 0)) AS n_added",
            "sum(greatest(n_old - n_new, 0)) AS n_removed",
            "count(text) = 0 AS is_identical",
        )
    )
