"""Reassemble lines into CSV records when quoted fields contain line breaks.

Spark's multi-line reader assigns each file to a single task. This module reads a file of any size
in parallel: every unbalanced line toggles the quote state, so a running count of toggles identifies
the record each line belongs to. A *span* is the range of lines from the toggle that opens a quote
to the one that closes it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartstats.functions.csv import (
    is_unbalanced,
    get_raw_field,
    split_at_commas,
    unquote,
    unquote_all,
)
from chartstats.functions.sql import exprs
from chartstats.functions.text import delete_quotes, strip_trailing_cr, is_blank
from chartstats.operators.columns import compute_once
from chartstats.operators.joins import join_lookup
from chartstats.operators.ordering import (
    number_in_merged_order,
    running_totals,
    top_per_group,
)
from chartstats.operators.parsing import IS_HEADER, split_fields
from chartstats.schema import FIELD_POSITIONS, MERGED_ORDER
from chartstats.workspace import Materialized, checkpoint, materialize

# Byte offsets are unique within a file, so a 32 KiB block holds at most 32,768 lines.
# Must not exceed the block size of ``number_in_merged_order``, which reuses these per-block counts.
_BLOCK_BITS = 15
_BLOCK = f"shiftright(byte_offset, {_BLOCK_BITS}) AS block"

# A balanced line at least this long is assumed to be a complete record, and only its offset is
# shuffled to verify that. The threshold affects shuffle volume but never the result.
_LONG_LINE_BYTES = 100

# Number of field-terminating lines that an outline (a truncated span) keeps at each end.
_OUTLINE_LINES = 500

_SPAN = ["file_id", "span_no"]


class Records:
    """Two-pass CSV reader over export lines: locate the record boundaries, then read the text.

    Each record has file_id, byte_offset, n_lines, is_closed, ``record`` and, if it spans lines, a
    ``span_no``. Its offset is that of its first line. Its text is its lines joined by LF, with
    trailing CRs stripped. Empty lines between records are dropped. A record still inside quotes at
    end of file is unclosed: ``n_lines`` covers the rest of the file and ``record`` holds only the
    line that opened the quote. Use ``lines_of`` to get all of its lines.
    """

    def __init__(self, lines: DataFrame) -> None:
        is_whole = (
            f"octet_length(line) >= {_LONG_LINE_BYTES} AND toggles = 0 AS is_whole"
        )
        toggles = f"int({is_unbalanced('line')}) AS toggles"
        lines = lines.selectExpr(*MERGED_ORDER, "line", _BLOCK, toggles).selectExpr(
            "*", is_whole
        )
        self._pieces = materialize(_pieces(lines))
        self._exceptions = materialize(
            _exceptions(self._pieces),
            "min(if(line IS NULL, file_id, NULL)) AS first_hit",
            "max(if(line IS NULL, file_id, NULL)) AS last_hit",
            "coalesce(sum(if(span_no IS NOT NULL AND toggles = 0, n_lines, 0)), 0) AS n_inner",
        )
        columns = [*_SPAN, "byte_offset", "line", "toggles", "is_closed"]
        self._whole = lines.filter("is_whole")
        self._spanning = self._exceptions.rows.dropna(
            subset=["span_no", "line"]
        ).select(columns)

        # Lines assumed to be complete records only fall inside a span after a stray quote.
        totals = self._exceptions.totals
        if totals.first_hit is not None:
            runs = materialize(
                self._exceptions.rows.filter("line IS NULL")
            ).broadcast_if_small()
            runs = runs.alias("run")
            candidates = self._whole.alias("whole")
            (is_in_run,) = exprs(
                """whole.file_id = run.file_id AND whole.block = run.block
                AND whole.byte_offset BETWEEN run.byte_offset AND run.last_offset"""
            )
            reclassified = (
                candidates.filter(
                    f"file_id BETWEEN {totals.first_hit} AND {totals.last_hit}"
                )
                .join(runs, is_in_run)
                .select("whole.*", "span_no", "is_closed")
            )
            self._spanning = checkpoint(
                self._spanning.union(reclassified.select(columns))
            )
            self._whole = candidates.join(runs, is_in_run, "left_anti")

    def file_ids(self) -> DataFrame:
        """Return the ``file_id`` of every file with at least one line, without rescanning."""
        return self._pieces.rows.select("file_id").distinct()

    def read(self) -> DataFrame:
        """Return every record with its full text. Each record must fit in one task's memory."""
        return self._with_single_lines(_merge_spans(self._spanning, is_gathered="true"))

    def read_numbered(self) -> DataFrame:
        """Like ``read``, adding a per-file ``record_no`` (0-based) and ``line_no`` (1-based)."""
        records = self.read()
        empty = self._exceptions.rows.filter(r"span_no IS NULL AND line IN ('', '\r')")
        combined = records.selectExpr("*", "1 AS n_records").unionByName(
            empty.selectExpr(*MERGED_ORDER, "n_lines", "0 AS n_records"),
            allowMissingColumns=True,
        )
        weight_columns = ["n_records", "n_lines"]
        return (
            number_in_merged_order(
                combined, ["file_id"], weight_columns, counts=self._counts()
            )
            .filter("n_records = 1")
            .selectExpr(
                *records.columns,
                "n_records_before AS record_no",
                "n_lines_before + 1 AS line_no",
            )
        )

    def read_outlines(
        self, wanted_whole: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Like ``read``, but memory-safe for spans of any length if free text is not needed.

        A span of over 1000 lines is truncated to an outline: the lines its typed fields depend on.
        At least its first and last 500 fields keep their positions and numeric values, and remain
        non-numeric if they were. The ``wanted_whole`` callback receives these outlines and returns
        the file_id, span_no and ``field_no`` of any fields whose full text is also required.
        """
        max_lines = 2 * _OUTLINE_LINES
        if self._exceptions.totals.n_inner <= max_lines:
            return self.read()
        oversized = materialize(
            self._spanning.groupBy(*_SPAN).count().filter(f"count > {max_lines}")
        )
        if not oversized.n_rows:
            return self.read()
        flagged = checkpoint(
            _mark_outline(join_lookup(self._spanning, oversized, _SPAN, "semi"))
        )
        outlines = _merge_spans(flagged, "in_outline")
        if wanted_whole:
            keys = [*_SPAN, "field_no"]
            requested = materialize(
                wanted_whole(outlines).selectExpr(*keys, "true AS is_wanted")
            )
            flagged = join_lookup(flagged, requested, keys, "left")
            outlines = _merge_spans(flagged, "in_outline OR is_wanted")
        full_records = _merge_spans(
            join_lookup(self._spanning, oversized, _SPAN, "anti"), "true"
        )
        return self._with_single_lines(full_records.union(outlines))

    def lines_of(self, records: DataFrame) -> DataFrame:
        """Explode ``record`` into lines, replacing it with ``line_offset`` and ``line``."""
        columns = [
            name for name in records.columns if name not in ("span_no", "record")
        ]
        spans = self._exceptions.bounding(
            records.filter("span_no IS NOT NULL").drop("record")
        )
        lines = self._spanning.selectExpr(
            *_SPAN, "byte_offset AS line_offset", f"{strip_trailing_cr('line')} AS line"
        )
        return (
            records.filter("span_no IS NULL")
            .selectExpr(*columns, "byte_offset AS line_offset", "record AS line")
            .union(
                join_lookup(lines, spans, _SPAN).select(*columns, "line_offset", "line")
            )
        )

    def _counts(self) -> DataFrame:
        """Return first-pass counts of the rows, records and lines that start in each block."""

        def select_counts(
            df: DataFrame, count: str, n_records: str, n_lines: str
        ) -> DataFrame:
            count_exprs = (
                f"{count} AS count",
                f"{n_records} AS n_records",
                f"{n_lines} AS n_lines",
            )
            return df.selectExpr(*MERGED_ORDER, *count_exprs)

        reclassified = self._exceptions.rows.filter("line IS NULL AND toggles = 0")
        short_lines = self._exceptions.rows.filter("span_no IS NULL")
        return (
            select_counts(
                self._pieces.rows.filter("n_whole > 0"), "n_whole", "n_whole", "n_whole"
            )
            .union(select_counts(reclassified, "-n_lines", "-n_lines", "-n_lines"))
            .union(select_counts(short_lines, "1", r"int(line NOT IN ('', '\r'))", "1"))
            .union(
                select_counts(
                    _merge_spans(self._spanning, is_gathered="false"),
                    "1",
                    "1",
                    "n_lines",
                )
            )
        )

    def _with_single_lines(self, spans: DataFrame) -> DataFrame:
        short_lines = self._exceptions.rows.filter("span_no IS NULL").select(
            *MERGED_ORDER, "line"
        )
        return (
            self._whole.select(short_lines.columns)
            .union(short_lines.filter(r"line NOT IN ('', '\r')"))
            .selectExpr(
                *MERGED_ORDER,
                "bigint(NULL) AS span_no",
                "1L AS n_lines",
                "true AS is_closed",
                f"{strip_trailing_cr('line')} AS record",
            )
            .unionByName(spans)
        )


def read_records(lines: DataFrame) -> DataFrame:
    """Assemble export lines into records. See ``Records`` for the output schema."""
    return Records(lines).read()


def classify_records(records: DataFrame) -> DataFrame:
    """Add a ``kind`` column to records: unclosed, header, blank or data.

    A record is a header if its country field is "country". Data records are not validated.
    """
    kind_expr = f"""CASE
        WHEN NOT is_closed THEN 'unclosed'
        WHEN {IS_HEADER} THEN 'header'
        WHEN {is_blank('record')} THEN 'blank'
        ELSE 'data' END"""
    with_country = records.selectExpr(
        "*", f"{get_raw_field('record', FIELD_POSITIONS['country'])} AS country"
    ).selectExpr("* EXCEPT (country)", f"{unquote('country')} AS country")
    return compute_once(with_country, {"kind": kind_expr}).drop("country")


def read_csv_records(lines: DataFrame) -> DataFrame:
    """Return numbered records with their parsed ``fields`` (null for unclosed records)."""
    return split_fields(Records(lines).read_numbered(), "record").selectExpr(
        "file_id",
        "record_no",
        "line_no",
        "n_lines",
        "is_closed",
        f"{unquote_all('raw_fields')} AS fields",
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Collapse lines assumed to be complete records into runs, keeping a row for each other line.

    A run covers such lines between toggles within a block. It ends at ``last_offset`` and has a
    null ``line``. Each block's first row holds the block's count of those lines in ``n_whole``.
    """
    line_struct = (
        "struct(byte_offset, byte_offset AS last_offset, 1 AS n_lines, toggles, line)"
    )
    blocks = lines.selectExpr(
        "file_id",
        "block",
        "if(is_whole, byte_offset, NULL) AS whole",
        f"if(is_whole, NULL, {line_struct}) AS lone",
    ).groupBy("file_id", "block")
    run_offsets = """transform(sequence(0, size(cuts)), i -> filter(whole, at ->
        coalesce(at > get(cuts, i - 1), true) AND coalesce(at < get(cuts, i), true)))"""
    runs = f"""transform(filter({run_offsets}, run -> size(run) > 0), run -> struct(
        array_min(run) AS byte_offset, array_max(run) AS last_offset, size(run) AS n_lines,
        0 AS toggles, string(NULL) AS line))"""
    n_whole = "count_if(lone IS NULL) AS n_whole"
    return (
        blocks.agg(
            *exprs(
                "collect_list(whole) AS whole", "collect_list(lone) AS lone", n_whole
            )
        )
        .selectExpr(
            "*", "sort_array(filter(lone, it -> it.toggles = 1).byte_offset) AS cuts"
        )
        .selectExpr(
            "file_id", "block", "n_whole", f"posexplode_outer(concat(lone, {runs}))"
        )
        .selectExpr("file_id", "block", "col.*", "if(pos > 0, 0, n_whole) AS n_whole")
    )


def _exceptions(segments: Materialized) -> DataFrame:
    """Return the short or unbalanced lines, plus any runs that fall inside a span.

    ``span_no`` is null outside spans.
    """
    segments = segments.bounding(segments.rows.drop("n_whole"))
    span_no = "if(toggles = 1 OR toggles_before % 2 = 1, toggles_before div 2, NULL) AS span_no"
    return (
        running_totals(segments, ["byte_offset"], ["toggles"], within=["file_id"])
        .selectExpr("*", span_no)
        .filter("span_no IS NOT NULL OR line IS NOT NULL")
        .selectExpr(
            *segments.rows.columns,
            "span_no",
            "span_no < toggles_total div 2 AS is_closed",
        )
    )


def _mark_outline(span_lines: DataFrame) -> DataFrame:
    """Add the ``field_no`` in which each span line starts, and an ``in_outline`` flag.

    A field with two non-blank lines cannot be numeric, and blank lines only add padding. It is
    therefore enough to keep two lines of each kind from those entirely inside a field.
    """
    span_starts = span_lines.groupBy(*_SPAN).agg(
        *exprs("min(byte_offset) AS opened_at")
    )
    balanced_line = r"""concat(if(byte_offset = opened_at, '', '"\n'), line,
        if(byte_offset = opened_at OR toggles = 0, '\n"', ''))"""
    with_counts = compute_once(
        join_lookup(span_lines, materialize(span_starts), _SPAN),
        {"alone": balanced_line},
    ).selectExpr("* EXCEPT (alone)", f"size({split_at_commas('alone')}) - 1 AS commas")
    with_counts = checkpoint(with_counts.selectExpr("*", "int(commas > 0) AS breaks"))
    kind_expr = (
        f"int({is_blank('line')}) + int({is_blank(delete_quotes('line'))}) AS kind"
    )
    is_near = f"least(breaks_before, breaks_total - breaks_before) <= {_OUTLINE_LINES} AS is_near"
    numbered = number_in_merged_order(
        with_counts, _SPAN, ["commas", "breaks"]
    ).selectExpr(
        *span_lines.columns, "commas_before AS field_no", "breaks", kind_expr, is_near
    )
    interior = numbered.filter("is_near AND breaks = 0 AND toggles = 0")
    top_lines = top_per_group(
        interior, [*_SPAN, "field_no", "kind"], MERGED_ORDER, 2, "byte_offset"
    )
    selected = materialize(top_lines.select(*MERGED_ORDER, "place"))
    return numbered.join(
        selected.broadcast_if_small(), list(MERGED_ORDER), "left"
    ).selectExpr(
        *span_lines.columns,
        "field_no",
        "is_near AND (breaks = 1 OR place IS NOT NULL) AS in_outline",
    )


def _merge_spans(span_lines: DataFrame, is_gathered: str) -> DataFrame:
    """Merge each span into one record.

    The text includes the span's toggle lines and, if it is closed, lines matching ``is_gathered``.
    """
    line_struct = f"struct(byte_offset, {strip_trailing_cr('line')} AS text)"
    piece_expr = f"if(toggles = 1 OR is_closed AND ({is_gathered}), {line_struct}, NULL) AS piece"
    return (
        span_lines.selectExpr(*_SPAN, "is_closed", "byte_offset", piece_expr)
        .groupBy(*_SPAN, "is_closed")
        .agg(
            *exprs(
                "min(byte_offset) AS byte_offset",
                "count(*) AS n_lines",
                r"array_join(sort_array(collect_list(piece)).text, '\n') AS record",
            )
        )
    )
