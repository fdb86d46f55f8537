"""Data quality checks to run on the exports before relying on a profile."""

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.csv import unquote
from chartstats.functions.sql import exprs, per_measure, sum_exprs
from chartstats.functions.text import is_blank
from chartstats.functions.values import is_finite, to_number
from chartstats.operators import cleaning, parsing
from chartstats.operators.ordering import number_in_merged_order
from chartstats.operators.records import classify_records, read_records
from chartstats.plans.exports.profiles import assess_lines
from chartstats.schema import FIELD_POSITIONS, MEASURES, MERGED_ORDER
from chartstats.sources.sinks import write_table
from chartstats.sources.tables import read_table
from chartstats.workspace import materialize, resolve_output_dir

_LINE_CATEGORIES = ("blank", "unbalanced", "header", "short", "not_numeric", "good")


def validate_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags which measures in each line are numeric, before and after removing stray quotes."""
    lines = parsing.parse_csv_lines(read_table(spark, data_dir, "export_lines"))
    fields = parsing.project_positions(
        lines, {name: FIELD_POSITIONS[name] for name in MEASURES}
    )
    with_raw_flags = cleaning.validate_numeric(fields, MEASURES)
    return cleaning.validate_numeric(with_raw_flags, MEASURES, unquote=True).selectExpr(
        *MERGED_ORDER, *per_measure("{m}_ok"), *per_measure("{m}_ok_unquoted")
    )


def flag_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags lines that are not standalone CSV records and counts the fields of well-formed ones."""
    return parsing.flag_malformed_lines(
        read_table(spark, data_dir, "export_lines")
    ).drop("line")


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Lists the lines that would fail a strict line-based profile, so the sender can fix them.

    Writes them to ``quarantine`` with their line number within the file and rejection reason.
    """
    lines = read_table(spark, data_dir, "export_lines")
    detail_columns = ["byte_offset", "reason", "bad_field", "line"]
    rejected = materialize(
        assess_lines(lines)
        .filter("reason IS NOT NULL")
        .select("file_id", *detail_columns)
    )
    line_positions = number_in_merged_order(
        lines.select(*MERGED_ORDER), within=["file_id"]
    )
    quarantined = line_positions.join(
        rejected.broadcast_if_small(), list(MERGED_ORDER)
    ).selectExpr("file_id", "pos + 1 AS line_no", *detail_columns)
    return write_table(
        quarantined, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciles the delivery log with received lines, reporting size and line categories per file.

    A logged file with no lines gets zero counts, and a file missing from the log has a null name.
    """
    lines = read_table(spark, data_dir, "export_lines")
    count_exprs = {
        "n_lines": "count(*)",
        "n_bytes": "sum(octet_length(line) + 1L)",
        "n_crlf": r"count_if(endswith(line, '\r'))",
        **{
            f"n_{name}": f"count_if(line_class = '{name}')" for name in _LINE_CATEGORIES
        },
    }
    file_stats = (
        parsing.add_rejection_reason(parsing.parse_measures(lines), "line")
        .selectExpr(
            "*", f"if({parsing.IS_HEADER}, 'header', nvl(reason, 'good')) AS line_class"
        )
        .groupBy("file_id")
        .agg(
            *exprs(
                *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
                "min_by(line_class = 'header', byte_offset) AS starts_with_header",
            )
        )
    )
    delivery_log = read_table(spark, data_dir, "export_files").select(
        "file_id", "file_name"
    )
    empty_file_defaults = {**dict.fromkeys(count_exprs, 0), "starts_with_header": False}
    return delivery_log.join(file_stats, "file_id", "full").fillna(empty_file_defaults)


def field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes summary statistics per field position to check the fixed schema against the data.

    Covers closed, non-header records. Values are pre-aggregated so that each distinct value is
    evaluated only once.
    """
    records = classify_records(
        read_records(read_table(spark, data_dir, "export_lines"))
    )
    value_counts = (
        parsing.split_fields(records.filter("kind IN ('data', 'blank')"), "record")
        .selectExpr("posexplode(raw_fields) AS (field_no, raw)")
        .groupBy("field_no", *exprs(f"{unquote('raw')} AS value"))
        .agg(*exprs("count(*) AS n"))
        .selectExpr("*", f"{to_number('value')} AS number")
    )
    finite_number = f"if({is_finite('number')}, number, NULL)"
    return value_counts.groupBy("field_no").agg(
        *exprs(
            "sum(n) AS n_present",
            f"sum(if({is_blank('value')}, n, 0)) AS n_blank",
            "sum(if(number IS NULL, 0, n)) AS n_numeric",
            "count(*) AS n_distinct",
            "max(length(value)) AS max_length",
            f"min({finite_number}) AS min_number",
            f"max({finite_number}) AS max_number",
        )
    )


def export_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detects each file's CSV dialect so that upstream format changes are caught early.

    Only non-blank lines with balanced quotes are considered. ``usual_field_count`` is the most
    common field count (the lowest on ties), and ``usual_share`` is the fraction of lines with it.
    """
    lines = read_table(spark, data_dir, "export_lines").filter(
        f"NOT {is_blank('line')}"
    )
    is_quoted = """field -> startswith(field, '"')"""
    has_doubled_quote = r"""field -> field RLIKE r'(?s)\A"(?:[^"\\]++|\\.)*+"".'"""
    dialect_checks = {
        "n_crlf": r"endswith(line, '\r')",
        "n_some_quoted": f"exists(raw_fields, {is_quoted})",
        "n_all_quoted": f"forall(raw_fields, {is_quoted})",
        "n_doubled": f"""contains(line, '""') AND exists(raw_fields, {has_doubled_quote})""",
        "n_backslash": r"""contains(replace(line, r'\\', ''), r'\"')""",
    }
    stats_by_field_count = (
        parsing.parse_csv_lines(lines)
        .filter("raw_fields IS NOT NULL")
        .selectExpr(
            "file_id",
            "size(raw_fields) AS width",
            *(
                f"int({predicate}) AS {name}"
                for name, predicate in dialect_checks.items()
            ),
        )
        .groupBy("file_id", "width")
        .agg(*exprs("count(*) AS n", *sum_exprs(dialect_checks)))
    )
    mode_expr = "min(struct(-n AS rarity, width)) AS usual"
    return (
        stats_by_field_count.groupBy("file_id")
        .agg(*exprs(mode_expr, *sum_exprs(["n", *dialect_checks])))
        .selectExpr(
            "file_id",
            "CASE n_crlf WHEN 0 THEN 'lf' WHEN n THEN 'crlf' ELSE 'mixed' END AS line_ending",
            """CASE WHEN n_some_quoted = 0 THEN 'none'
                WHEN 2 * n_all_quoted > n THEN 'every_field'
                ELSE 'where_needed' END AS quoting""",
            """CASE WHEN n_doubled = 0 THEN if(n_backslash = 0, 'none', 'backslash')
                ELSE if(n_backslash = 0, 'doubled', 'both') END AS quote_escape""",
            "usual.width AS usual_field_count",
            "-usual.rarity / n AS usual_share",
        )
    )
