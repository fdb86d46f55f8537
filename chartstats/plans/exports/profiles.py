"""Profiles raw exports by country: mean duration, energy, loudness, speechiness and tempo.

The two variants differ in how they parse and clean the input:

==========================  =======================  ==================================
..                          ``country_profile``      ``country_profile_all_keys``
==========================  =======================  ==================================
unit                        CSV record               single line
header                      country is "country"     matches the first input line
country                     untrimmed                trimmed
empty (worldwide) country   skipped                  separate group
quote inside a measure      rejects the record       ignored
==========================  =======================  ==================================

Neither variant deduplicates, and NaN or infinite values propagate to the mean.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chartstats.errors import RejectedInput
from chartstats.functions.sql import exprs, stack_measures
from chartstats.operators.aggregation import MEAN_EXPRS
from chartstats.operators.cleaning import (
    cast_measures,
    drop_empty_keys,
    drop_header_keys,
    drop_header_lines,
    matches_header,
)
from chartstats.operators.formatting import format_profile
from chartstats.operators.ordering import sort_by_key
from chartstats.operators.parsing import (
    add_rejection_reason,
    parse_measures,
    project_positions,
    split_fields,
)
from chartstats.operators.records import Records
from chartstats.plans.exports.encoding import require_utf8
from chartstats.schema import MEASURES, MERGED_ORDER, PROFILE_POSITIONS
from chartstats.sources.sinks import write_report, write_table
from chartstats.sources.tables import read_table
from chartstats.sources.text import SCAN_COLUMNS, TextFiles, scan_ordered_lines
from chartstats.workspace import held, materialize, resolve_output_dir

_REJECTION_COLUMNS = ["reason", "bad_field"]

# Approximate number of input lines per quarantine write task, and therefore per output file.
_LINES_PER_QUARANTINE_FILE = 500_000


def country_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Computes the five means per country from the exports' CSV records, sorted by country."""
    lines = read_table(spark, data_dir, "export_lines")
    return report_record_profile(lines, resolve_output_dir(spark, output_dir), strict)


def country_profile_all_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Computes the five means per trimmed country, including worldwide, parsing line by line."""
    lines = read_table(spark, data_dir, "export_lines")
    return report_line_profile(lines, resolve_output_dir(spark, output_dir), strict)


def profile_files(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str | None = None,
    all_keys: bool = False,
    strict: bool = False,
    in_parts: bool = False,
) -> DataFrame:
    """Profiles CSV files by country and writes the report.

    Parses by record by default, or by line in a single scan if ``all_keys`` is set. ``in_parts``
    treats the files in a directory as parts of one export.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if all_keys:
        return _report_line_profile_from_files(
            TextFiles.at(spark, paths, in_parts=in_parts), output_dir, strict
        )
    lines = scan_ordered_lines(spark, paths, in_parts=in_parts)
    return report_record_profile(lines, output_dir, strict)


def report_record_profile(
    lines: DataFrame,
    output_dir: str,
    strict: bool = False,
    positions: Mapping[str, int] = PROFILE_POSITIONS,
) -> DataFrame:
    """Profiles records. Writes ``report`` sorted by country and invalid records to ``quarantine``.

    The quarantine has one row per line of each rejected record. If ``strict``, a rejected record
    or a non-UTF-8 line raises ``RejectedInput`` before anything is written.
    """
    if strict:
        require_utf8(lines, "file_id")
    record_reader = Records(lines)
    location_columns = [*MERGED_ORDER, "span_no", "n_lines"]
    with held(
        _select_validation_results(
            _validate_records(record_reader, positions), location_columns, "record"
        )
    ) as results:
        rejected = results.filter("reason IS NOT NULL").select(
            *location_columns, *_REJECTION_COLUMNS, "record"
        )
        profile = _profile_or_quarantine(
            results,
            record_reader.lines_of(rejected),
            output_dir,
            strict,
            n_lines="n_lines",
        )
    sorted_profile = sort_by_key(profile, "country")
    write_report(sorted_profile, f"{output_dir}/report")
    return sorted_profile


def report_line_profile(
    lines: DataFrame,
    output_dir: str,
    strict: bool = False,
    positions: Mapping[str, int] = PROFILE_POSITIONS,
) -> DataFrame:
    """Profiles lines. Writes an unsorted ``report`` and invalid lines to ``quarantine``.

    If ``strict``, a rejected line (including a blank one) or a non-UTF-8 line raises
    ``RejectedInput`` before anything is written.
    """
    if strict:
        require_utf8(lines, "file_id")
    with held(
        _select_validation_results(assess_lines(lines, positions), MERGED_ORDER, "line")
    ) as results:
        rejected = results.filter("reason IS NOT NULL").select(
            *MERGED_ORDER, *_REJECTION_COLUMNS, "line"
        )
        profile = _profile_or_quarantine(results, rejected, output_dir, strict)
    write_report(profile, f"{output_dir}/report")
    return profile


def assess_records(
    lines: DataFrame, positions: Mapping[str, int] = PROFILE_POSITIONS
) -> DataFrame:
    """Validates records, returning their country, measures and any rejection ``reason``.

    Headers and records without a country are skipped regardless of their measures.
    """
    return _validate_records(Records(lines), positions)


def assess_lines(
    lines: DataFrame, positions: Mapping[str, int] = PROFILE_POSITIONS
) -> DataFrame:
    """Validates non-header lines, returning their country, measures and any rejection ``reason``."""
    return add_rejection_reason(
        parse_measures(drop_header_lines(lines), positions), "line", positions
    )


def profile_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the two profile variants to show where their cleaning rules change the result.

    Returns one row per country and measure. A country missing from one variant has a count of 0
    and a null mean on that side.
    """
    lines = read_table(spark, data_dir, "export_lines")

    def aggregate_variant(validated: DataFrame, variant: str) -> DataFrame:
        return (
            validated.filter("reason IS NULL")
            .groupBy("country")
            .agg(*exprs(f"count(*) AS n_{variant}", *MEAN_EXPRS))
            .selectExpr(
                "country",
                f"n_{variant}",
                stack_measures(**{f"mean_{variant}": "avg_{m}"}),
            )
        )

    return (
        aggregate_variant(assess_records(lines), "record")
        .join(
            aggregate_variant(assess_lines(lines), "line"),
            ["country", "measure"],
            "full",
        )
        .fillna(0, ["n_record", "n_line"])
    )


def _report_line_profile_from_files(
    files: TextFiles, output_dir: str, strict: bool
) -> DataFrame:
    """Like ``report_line_profile``, but scans files directly. Only rejected lines get offsets."""
    if strict:
        require_utf8(files.scan(), "path")
    lines = files.scan().withColumn(
        "is_header", matches_header(files.first_line() or "")
    )
    validated = add_rejection_reason(parse_measures(lines), "line")
    with held(
        _select_validation_results(validated, [*SCAN_COLUMNS, "is_header"], "line")
    ) as results:
        rejected = files.locate(results).filter("reason IS NOT NULL AND NOT is_header")
        profile = _profile_or_quarantine(
            results.filter("NOT is_header"),
            rejected.select(*MERGED_ORDER, *_REJECTION_COLUMNS, "line"),
            output_dir,
            strict,
        )
    write_report(profile, f"{output_dir}/report")
    return profile


def _validate_records(
    record_reader: Records, positions: Mapping[str, int]
) -> DataFrame:
    def validate(df: DataFrame) -> DataFrame:
        fields = project_positions(split_fields(df, "record"), positions)
        # Unclosed records have no country, so use a placeholder key to reject rather than skip them.
        keyed = fields.selectExpr("*", "if(is_closed, country, '?') AS key")
        filtered = drop_header_keys(drop_empty_keys(keyed, "key"), "key").drop("key")
        return add_rejection_reason(
            cast_measures(filtered, MEASURES), "record", positions
        )

    def select_valid_country_fields(outlines: DataFrame) -> DataFrame:
        valid_records = validate(outlines).filter("reason IS NULL")
        return valid_records.selectExpr("*", f"{positions['country']}L AS field_no")

    return validate(
        record_reader.read_outlines(wanted_whole=select_valid_country_fields)
    )


def _select_validation_results(
    validated: DataFrame, location_columns: Sequence[str], text_column: str
) -> DataFrame:
    """Selects the columns the profile and quarantine need. Only rejected rows keep raw text."""
    rejected_text_expr = f"if(reason IS NULL, NULL, {text_column}) AS {text_column}"
    return validated.selectExpr(
        *location_columns, "country", *MEASURES, *_REJECTION_COLUMNS, rejected_text_expr
    )


def _profile_or_quarantine(
    validation_results: DataFrame,
    rejected: DataFrame,
    output_dir: str,
    strict: bool,
    n_lines: str = "1",
) -> DataFrame:
    first_error = rejected.orderBy(*MERGED_ORDER).first() if strict else None
    if first_error is not None:
        raise RejectedInput(
            f"File {first_error.file_id}, byte {first_error.byte_offset}: {first_error.reason}"
        )
    # Valid rows never have a null country, so the null group can be used to count rejected lines.
    grouped = validation_results.groupBy(
        *exprs("if(reason IS NULL, country, NULL) AS country")
    )
    country_stats = materialize(
        grouped.agg(*exprs(f"sum({n_lines}) AS n", *MEAN_EXPRS)),
        "coalesce(sum(n), 0) AS n_lines",
    )
    n_files = 1 + country_stats.totals.n_lines // _LINES_PER_QUARANTINE_FILE
    write_table(rejected.coalesce(n_files), f"{output_dir}/quarantine")
    means = country_stats.rows.filter("country IS NOT NULL").drop("n")
    # Coalesce small results to one partition so they can be sorted without a shuffle.
    return format_profile(means.coalesce(1) if country_stats.is_small else means)
