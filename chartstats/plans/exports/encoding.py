"""Validates that input files are UTF-8, before invalid bytes propagate to profiles or shards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartstats.errors import RejectedInput
from chartstats.functions.sql import exprs
from chartstats.sources.sinks import write_table
from chartstats.sources.text import TextFiles
from chartstats.workspace import materialize, resolve_output_dir

_IS_INVALID = "NOT is_valid_utf8(line)"
_IS_NON_ASCII = f"{_IS_INVALID} OR length(line) < octet_length(line)"
_SPLIT_AGG_EXPRS = (
    f"count_if({_IS_INVALID}) AS n_invalid",
    f"count_if({_IS_NON_ASCII}) AS n_non_ascii",
    f"min_by({_IS_NON_ASCII}, scan_id) AS starts_non_ascii",
)


def validate_files(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Counts invalid UTF-8 lines per file and reports the position of the first one.

    Writes the raw bytes of invalid lines to ``invalid_lines``, with their file and line number.
    All counts are computed in one pass; only files with invalid lines are read a second time.
    """
    files = TextFiles.at(spark, paths, in_parts=in_parts)
    file_names = materialize(files.names())
    splits = files.splits(also=_SPLIT_AGG_EXPRS)
    count_exprs = {
        "n_bytes": "sum(if(split = 0, file_size, 0))",
        "n_lines": "sum(n_lines)",
        # A split's first line was checked without its BOM, which is valid UTF-8 but not ASCII.
        "n_non_ascii": "sum(n_non_ascii) + count_if(has_mark AND NOT starts_non_ascii)",
        "n_invalid": "sum(n_invalid)",
    }
    agg_exprs = exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items()))
    file_counts = materialize(
        splits.rows.groupBy("file_id").agg(*agg_exprs), "sum(n_invalid) AS n_invalid"
    )
    with files.narrowed(splits, "n_invalid > 0") as invalid_files:
        invalid_lines = write_table(
            invalid_files.lines(splits)
            .filter(_IS_INVALID if file_counts.totals.n_invalid else "false")
            .join(file_names.broadcast_if_small(), "file_id")
            .selectExpr(
                "file_id",
                "file_name",
                "line_no",
                "byte_offset",
                "binary(line) AS content",
            ),
            f"{resolve_output_dir(spark, output_dir)}/invalid_lines",
        )
    first_invalid = invalid_lines.groupBy("file_id").agg(
        *exprs(
            "min(line_no) AS first_invalid_line",
            "min(byte_offset) AS first_invalid_offset",
        )
    )
    report = file_names.rows.join(file_counts.rows, "file_id", "left").fillna(
        0, list(count_exprs)
    )
    return report.join(first_invalid, "file_id", "left")


def require_utf8(lines: DataFrame, file_column: str) -> None:
    """Raises ``RejectedInput`` if any line is not valid UTF-8."""
    invalid_file = (
        lines.filter(_IS_INVALID).selectExpr(f"min({file_column})").first()[0]
    )
    if invalid_file is not None:
        raise RejectedInput(f"File {invalid_file}: not valid UTF-8")
