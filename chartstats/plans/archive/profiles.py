"""Means of the archive's five measures under different groupings and weightings."""

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.sql import exprs, per_measure, stack_measures, sum_exprs
from chartstats.functions.text import trim
from chartstats.operators import formatting
from chartstats.operators.aggregation import (
    MEAN_EXPRS,
    SUM_COLUMNS,
    group_means,
    group_sum_count,
    means_from_sums,
    merge_sum_count,
)
from chartstats.operators.entries import (
    LATEST_MEASURE_EXPRS,
    filter_finite_measures,
    filter_profile_entries,
)
from chartstats.schema import MEASURES
from chartstats.sources.sinks import write_report
from chartstats.sources.tables import read_table
from chartstats.workspace import resolve_output_dir


def format_key_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Writes one report per measure to ``reports/title=<measure>``, with each country's mean."""
    entries = filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
    means = (
        group_means(entries, ["country"])
        .selectExpr("country", stack_measures(mean="avg_{m}"))
        .withColumnRenamed("measure", "title")
    )
    reports = formatting.format_key_values(means, MEASURES, key="country", value="mean")
    path = f"{resolve_output_dir(spark, output_dir)}/reports"
    write_report(reports, path, order=["line_no"], folders=["title"])
    return reports


def profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolls up the means by country, world region and overall, per month and for the whole period.

    Every level is computed from sums and counts to avoid averaging averages. Countries without a
    known region are grouped under 'unknown'.
    """
    entries = filter_profile_entries(
        read_table(spark, data_dir, "chart_entries")
    ).filter("chart_date IS NOT NULL")
    monthly = group_sum_count(
        entries.selectExpr("*", "trunc(chart_date, 'month') AS month_start"),
        ["country", "month_start"],
    )
    geo_levels_expr = """inline(array(
        struct('country' AS geo_level, region AS world_region, code AS country),
        struct('region' AS geo_level, region AS world_region, NULL AS country),
        struct('all' AS geo_level, NULL AS world_region, NULL AS country)))"""
    exploded = (
        monthly.join(read_table(spark, data_dir, "markets"), "country", "left")
        .selectExpr(
            "* EXCEPT (country, world_region, month_start)",
            "country AS code",
            "coalesce(world_region, 'unknown') AS region",
            "explode(array(month_start, NULL)) AS month_start",
        )
        .selectExpr("*", geo_levels_expr)
    )
    group_keys = ["geo_level", "world_region", "country", "month_start"]
    return means_from_sums(merge_sum_count(exploded, group_keys))


def rolling_country_profile(
    spark: SparkSession, data_dir: str, n_days: int = 28
) -> DataFrame:
    """Computes a rolling profile over ``n_days`` calendar days per country and chart date."""
    entries = filter_profile_entries(
        read_table(spark, data_dir, "chart_entries")
    ).filter("chart_date IS NOT NULL")
    window = (
        f"OVER (PARTITION BY country ORDER BY chart_date RANGE {n_days - 1} PRECEDING)"
    )
    rolling_sums = group_sum_count(entries, ["country", "chart_date"]).selectExpr(
        "country",
        "chart_date",
        f"int(count(*) {window}) AS n_days",
        *(f"sum({name}) {window} AS {name}" for name in ["n", *SUM_COLUMNS]),
    )
    return means_from_sums(rolling_sums)


def play_weighted_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes each country's means, weighting every entry by its play count.

    ``effective_n`` is the effective sample size: the equivalent number of equally weighted entries.
    """
    entries = filter_profile_entries(
        read_table(spark, data_dir, "chart_entries")
    ).filter("plays > 0")
    effective_n_expr = "pow(sum(plays), 2) / sum(double(plays) * plays)"
    return entries.groupBy("country").agg(
        *exprs(
            "count(*) AS n",
            "sum(plays) AS total_plays",
            f"greatest(1D, least({effective_n_expr}, double(count(*)))) AS effective_n",
            *per_measure("sum(plays * {m}) / sum(plays) AS avg_{m}"),
        )
    )


def distinct_track_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles each country's distinct tracks, using the latest measures per country and track."""
    entries = filter_profile_entries(
        read_table(spark, data_dir, "chart_entries")
    ).filter("track_id IS NOT NULL")
    return (
        entries.groupBy("country", "track_id")
        .agg(*exprs("count(*) AS n_rows", *LATEST_MEASURE_EXPRS))
        .groupBy("country")
        .agg(*exprs("count(*) AS n_tracks", "sum(n_rows) AS n_rows", *MEAN_EXPRS))
    )


def artist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes means, track count and country count per artist, including worldwide charts.

    An entry counts in full for each distinct name in its comma-separated ``artists`` value. Entries
    are pre-aggregated before the explode because that value repeats on every day a track charts.
    """
    entries = filter_finite_measures(read_table(spark, data_dir, "chart_entries"))
    names_expr = (
        f"array_distinct(transform(split(artists, ','), name -> {trim('name')}))"
    )
    artists = (
        group_sum_count(entries, ["artists", "track_id", "country"])
        .selectExpr("* EXCEPT (artists)", f"explode({names_expr}) AS artist")
        .filter("artist != ''")
        .groupBy("artist")
        .agg(
            *exprs(
                *sum_exprs(["n", *SUM_COLUMNS]),
                "count(DISTINCT track_id) AS n_tracks",
                f"count(DISTINCT nullif({trim('country')}, '')) AS n_countries",
            )
        )
    )
    return means_from_sums(artists)
