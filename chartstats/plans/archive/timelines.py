"""Time series analysis of markets and charts.

Entries are first aggregated to one row per date, so the size of a window partition is bounded by
the number of calendar days.
"""

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.sql import exprs, stack_measures
from chartstats.operators.entries import daily_means
from chartstats.schema import SLOT_KEY
from chartstats.sources.tables import read_table

_HISTORY_DAYS = 28
_MIN_HISTORY = 14
_MIN_SHIFT_IN_DEVIATIONS = 3
_MIN_RELATIVE_SHIFT = 0.01


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns ``day_mean`` and the entry count ``n`` per market, date and measure."""
    means = daily_means(
        read_table(spark, data_dir, "chart_entries"),
        read_table(spark, data_dir, "markets"),
    )
    return means.selectExpr(
        "country", "chart_date", "n", stack_measures(day_mean="{m}")
    )


def country_measure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits a linear trend to each market's daily means, weighting all dates equally."""
    return (
        daily_series(spark, data_dir)
        .selectExpr("*", "unix_date(chart_date) AS day")
        .groupBy("country", "measure")
        .agg(
            *exprs(
                "int(count(*)) AS n_days",
                "regr_slope(day_mean, day) AS slope_per_day",
                "avg(day_mean) AS level",
                "min(day) - avg(day) AS to_first",
                "max(day) - avg(day) AS to_last",
            )
        )
        .filter("n_days >= 2")
        .selectExpr(
            "* EXCEPT (level, to_first, to_last)",
            "level + slope_per_day * to_first AS fitted_first",
            "level + slope_per_day * to_last AS fitted_last",
        )
    )


def profile_shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detects days on which a market's mean deviates from its trailing four-week baseline.

    The shift must exceed both three sample standard deviations of that window and 1% of its mean,
    to avoid false positives on a nearly constant series.
    """
    history_window = f"""OVER (PARTITION BY country, measure ORDER BY chart_date
        RANGE BETWEEN {_HISTORY_DAYS} PRECEDING AND 1 PRECEDING)"""
    threshold_expr = f"greatest({_MIN_SHIFT_IN_DEVIATIONS} * deviation, {_MIN_RELATIVE_SHIFT}D * abs(baseline))"
    return (
        daily_series(spark, data_dir)
        .selectExpr(
            "* EXCEPT (n)",
            f"avg(day_mean) {history_window} AS baseline",
            f"int(count(*) {history_window}) AS n_history",
            f"stddev_samp(day_mean) {history_window} AS deviation",
        )
        .filter(
            f"n_history >= {_MIN_HISTORY} AND abs(day_mean - baseline) > {threshold_expr}"
        )
        .drop("deviation")
    )


def chart_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds date ranges in which a chart is 'missing' or 'short' (below its maximum rank count).

    Missing days are inferred from gaps between adjacent dates, without a calendar table.
    """
    date_window = "OVER (PARTITION BY chart_code ORDER BY chart_date)"
    daily_sizes = (
        read_table(spark, data_dir, "chart_entries")
        .dropna(subset=list(SLOT_KEY))
        .groupBy("chart_code", "chart_date")
        .agg(*exprs("int(count(DISTINCT daily_rank)) AS size"))
        .selectExpr(
            "*",
            "max(size) OVER (PARTITION BY chart_code) AS depth",
            f"lead(chart_date) {date_window} AS next_date",
        )
        # Gaps and islands: consecutive short days get the same streak value.
        .selectExpr(
            "*",
            f"unix_date(chart_date) - count_if(size < depth) {date_window} AS streak",
        )
    )
    intervals_expr = """inline(array(
        struct('short' AS kind, streak AS run, chart_date AS first, chart_date AS last,
               depth - size AS lack),
        struct('missing' AS kind, unix_date(chart_date) AS run, chart_date + 1 AS first,
               next_date - 1 AS last, depth AS lack)))"""
    return (
        daily_sizes.selectExpr("chart_code", "depth", intervals_expr)
        .filter("lack > 0 AND first <= last")
        .selectExpr("*", "datediff(last, first) + 1L AS length")
        .groupBy("chart_code", "depth", "kind", "run")
        .agg(
            *exprs(
                "min(first) AS first_date",
                "max(last) AS last_date",
                "int(sum(length)) AS n_days",
                "sum(length * lack) AS n_absent",
            )
        )
        .select(
            "chart_code",
            "first_date",
            "last_date",
            "kind",
            "n_days",
            "depth",
            "n_absent",
        )
    )
