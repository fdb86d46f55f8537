"""Track-level analysis: top tracks, chart runs, measure history and change attribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number, unix_date

from chartstats.functions.sql import exprs, per_measure, stack_measures, sum_exprs
from chartstats.operators.aggregation import SUM_COLUMNS, group_sum_count
from chartstats.operators.entries import (
    LATEST_MEASURE_EXPRS,
    filter_finite_measures,
    filter_profile_entries,
)
from chartstats.operators.ordering import top_per_group
from chartstats.schema import MEASURES
from chartstats.sources.sinks import write_table
from chartstats.sources.tables import read_table
from chartstats.workspace import resolve_output_dir

_TRACK_STATUSES = ("entered", "left", "stayed")


def top_tracks_per_country(
    spark: SparkSession, data_dir: str, n_tracks: int = 10
) -> DataFrame:
    """Returns each country's top tracks by entry count, with their share of its profile entries."""
    entries = filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
    tracks = (
        entries.filter("track_id IS NOT NULL")
        .groupBy("country", "track_id")
        .agg(
            *exprs(
                "max_by(title, nvl2(title, entry_id, NULL)) AS title",
                "count(*) AS n",
                "size(collect_set(chart_date)) AS n_days",
                "min(daily_rank) AS best_rank",
            )
        )
    )
    top_tracks = top_per_group(
        tracks, ["country"], [desc("n"), "track_id"], n_tracks, "track_id"
    )
    return top_tracks.join(entries.groupBy("country").count(), "country").selectExpr(
        "country",
        "place",
        "track_id",
        "title",
        "n",
        "n_days",
        "best_rank",
        "n / count AS share",
    )


def track_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapses daily entries into runs of consecutive days per chart and track.

    Any missing date ends a run, even if the whole chart is missing on that date.
    """
    keys = ["chart_code", "track_id"]

    def row_number_by(order_col: str) -> Column:
        return row_number().over(Window.partitionBy(*keys).orderBy(order_col))

    return (
        read_table(spark, data_dir, "chart_entries")
        .dropna(subset=[*keys, "chart_date"])
        .groupBy(*keys, "chart_date")
        .agg(*exprs("min(daily_rank) AS best_rank"))
        # Gaps and islands: date minus row number is constant within a run.
        .withColumn("run", unix_date("chart_date") - row_number_by("chart_date"))
        .groupBy(*keys, "run")
        .agg(
            *exprs(
                "min(chart_date) AS first_date",
                "max(chart_date) AS last_date",
                "int(count(*)) AS n_days",
                "min(best_rank) AS best_rank",
            )
        )
        .withColumn("run_no", row_number_by("run"))
        .select(*keys, "run_no", "first_date", "last_date", "n_days", "best_rank")
    )


def track_measure_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Builds an SCD Type 2 history of each track's measures and writes it to ``track_history``.

    Uses the latest entry per track and date, and starts a new version whenever a measure differs
    from the previous date. ``valid_to`` is the start of the next version, or null for the last.
    """
    date_window = "OVER (PARTITION BY track_id ORDER BY chart_date)"
    has_changed = " OR ".join(
        per_measure(f"{{m}} IS DISTINCT FROM lag({{m}}) {date_window}")
    )
    history = (
        filter_finite_measures(read_table(spark, data_dir, "chart_entries"))
        .dropna(subset=["track_id", "chart_date"])
        .groupBy("track_id", "chart_date")
        .agg(*exprs(*LATEST_MEASURE_EXPRS))
        .selectExpr("*", f"{has_changed} AS has_changed")
        .filter("has_changed")
        .selectExpr(
            "track_id",
            f"row_number() {date_window} AS version_no",
            "chart_date AS valid_from",
            f"lead(chart_date) {date_window} AS valid_to",
            *MEASURES,
        )
    )
    return write_table(
        history, f"{resolve_output_dir(spark, output_dir)}/track_history"
    )


def profile_change_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes monthly changes in a country's means to tracks that entered, left or stayed.

    A group's contribution to a month's mean is its share of the entries times its deviation from
    the previous month's mean. The changes in the three contributions sum to the change in the mean.
    A month is excluded if the previous month has no entries.
    """
    entries = filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
    dated_entries = entries.dropna(subset=["track_id", "chart_date"])
    monthly = group_sum_count(
        dated_entries.selectExpr("*", "trunc(chart_date, 'month') AS month"),
        ["country", "track_id", "month"],
    )
    agg_cols = ["n", *SUM_COLUMNS]
    period_exprs = {
        f"{name}_{period}": f"sum(if(months_ago = {months_ago}, {name}, 0)) AS {name}_{period}"
        for months_ago, period in enumerate(["now", "before"])
        for name in agg_cols
    }
    status_expr = "CASE WHEN n_before = 0 THEN 'entered' WHEN n_now = 0 THEN 'left' ELSE 'stayed' END"
    status_totals = (
        monthly.selectExpr("*", "explode(array(0, 1)) AS months_ago")
        .groupBy(
            "country",
            "track_id",
            *exprs("add_months(month, months_ago) AS month_start"),
        )
        .agg(*exprs(*period_exprs.values()))
        .groupBy("country", "month_start", *exprs(f"{status_expr} AS fate"))
        .agg(*exprs(*sum_exprs(period_exprs)))
    )

    month_window = "OVER (PARTITION BY country, month_start, measure)"
    contribution_expr = (
        "(total_{0} - n_{0} / all_before * previous_total) / all_{0}".format
    )
    return (
        status_totals.selectExpr(
            "*", stack_measures(total_now="sum_{m}_now", total_before="sum_{m}_before")
        )
        .selectExpr(
            "*",
            f"sum(n_now) {month_window} AS all_now",
            f"sum(n_before) {month_window} AS all_before",
            f"sum(total_before) {month_window} AS previous_total",
        )
        .filter("all_now > 0 AND all_before > 0")
        .selectExpr(
            "*", f"{contribution_expr('now')} - {contribution_expr('before')} AS part"
        )
        .groupBy("country", "month_start", "measure")
        .agg(
            *exprs(
                "max(previous_total / all_before) AS previous_mean",
                "sum(total_now) / sum(n_now) AS mean",
                *(
                    f"sum(if(fate = '{name}', part, 0)) AS from_{name}"
                    for name in _TRACK_STATUSES
                ),
            )
        )
    )
