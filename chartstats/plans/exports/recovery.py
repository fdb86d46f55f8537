"""Recovers CSV records that a stray quote would merge into one multiline record.

Under quote-parity parsing, a line with unbalanced quotes starts a record that ends at the next
unbalanced line, so a value like ``12" mix`` absorbs every line up to the next stray quote. Here such
a span is treated as one record only if all its fields are correctly quoted. Otherwise its first
line is flagged as a stray-quote line, and parsing resumes on the next line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.csv import is_unbalanced, is_well_quoted
from chartstats.functions.sql import exprs
from chartstats.functions.text import strip_trailing_cr
from chartstats.operators.joins import join_lookup
from chartstats.operators.ordering import number_in_merged_order, running_totals
from chartstats.schema import MERGED_ORDER
from chartstats.sources.sinks import write_arranged_text, write_report, write_table
from chartstats.sources.text import scan_ordered_lines
from chartstats.workspace import (
    Materialized,
    checkpoint,
    materialize,
    resolve_output_dir,
)

_SPAN_JOIN_KEYS = ["file_id", "toggles_before", "toggles"]


def recover_files(
    spark: SparkSession, paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Rewrite CSV files without the lines whose stray quotes would corrupt other records."""
    lines = scan_ordered_lines(spark, paths)
    return recover_records(
        lines.selectExpr(*MERGED_ORDER, f"{strip_trailing_cr('line')} AS line"),
        output_dir,
    )


def recover_records(lines: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Return every record and stray-quote line, keyed by the position of its first line.

    Expects lines with the trailing CR already stripped. ``was_swallowed`` is true where
    quote-parity parsing would not start a record. Each file's records are written in order to
    ``recovered/file_id=<id>``, and the stray-quote lines to ``strays``.
    """
    output_dir = resolve_output_dir(lines.sparkSession, output_dir)
    flagged = lines.selectExpr(
        *MERGED_ORDER, "line", f"int({is_unbalanced('line')}) AS toggles"
    )
    numbered = number_in_merged_order(flagged, ["file_id"], ["toggles"], arrange=True)
    numbered = checkpoint(numbered.select(*_SPAN_JOIN_KEYS, "byte_offset", "line"))
    spans = _find_well_quoted_spans(numbered)
    classified = (
        join_lookup(numbered, spans, _SPAN_JOIN_KEYS, "left")
        .filter("span_no IS NOT NULL OR line != ''")
        .selectExpr("*", "span_no IS NULL AND toggles = 1 AS is_stray")
    )
    write = write_arranged_text if spans.is_small else write_report
    write(
        classified.filter("NOT is_stray"),
        f"{output_dir}/recovered",
        ["byte_offset"],
        ["file_id"],
    )
    write_table(
        classified.filter("is_stray").select(*MERGED_ORDER, "line"),
        f"{output_dir}/strays",
    )

    single_line_records = classified.filter("span_no IS NULL").selectExpr(
        *MERGED_ORDER,
        "1L AS n_lines",
        "is_stray",
        "toggles_before % 2 = 1 AS was_swallowed",
        "line AS record",
    )
    record_expr = (
        r"array_join(sort_array(collect_list(struct(byte_offset, line))).line, '\n')"
    )
    multiline_records = (
        classified.filter("span_no IS NOT NULL")
        .groupBy("file_id", "span_no")
        .agg(
            *exprs(
                "min(byte_offset)", "count(*)", "false", "span_no % 2 = 1", record_expr
            )
        )
    )
    return single_line_records.union(multiline_records.drop("span_no"))


def _find_well_quoted_spans(numbered: DataFrame) -> Materialized:
    """Return the join keys of the lines that belong to valid multiline records.

    Span i runs from a file's unbalanced line i to unbalanced line i + 1. Its quoting can be
    validated line by line, because every line but the last ends inside quotes. Adjacent spans
    share a boundary line, so each run of consecutive valid spans keeps only every other span,
    starting with the first.
    """
    is_valid_start = is_well_quoted(r"""concat(line, '\n"')""")
    is_valid_continuation = is_well_quoted(
        r"""concat('"\n', line, if(toggles = 1, '', '\n"'))"""
    )
    span_checks = f"""stack(2,
        if(toggles = 1, toggles_before, -1), toggles = 1 AND {is_valid_start},
        toggles_before - 1, NOT contains(line, '"') OR {is_valid_continuation}) AS (span_no, fits)"""
    valid_spans = materialize(
        numbered.selectExpr("file_id", "toggles", span_checks)
        .filter("span_no >= 0")
        .groupBy("file_id", "span_no")
        .agg(*exprs("int(sum(toggles) = 2 AND every(fits)) AS sound"))
        .filter("sound = 1")
    )
    span_runs = running_totals(
        valid_spans, ["span_no"], ["sound"], within=["file_id"]
    ).selectExpr("file_id", "span_no", "span_no - sound_before AS run")
    run_starts = span_runs.groupBy("file_id", "run").agg(
        *exprs("min(span_no) AS first_span")
    )
    keys_expr = "stack(3, span_no, 1, span_no + 1, 0, span_no + 1, 1) AS (toggles_before, toggles)"
    return materialize(
        join_lookup(span_runs, valid_spans.bounding(run_starts), ["file_id", "run"])
        .filter("(span_no - first_span) % 2 = 0")
        .selectExpr("file_id", "span_no", keys_expr)
    )
