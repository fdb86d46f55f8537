"""Compare countries with each other and with the worldwide chart."""

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.sql import exprs, per_measure, stack_measures
from chartstats.functions.text import is_blank
from chartstats.operators.aggregation import MEAN_EXPRS, group_sum_count
from chartstats.operators.cooccurrence import gram_matrix
from chartstats.operators.entries import (
    filter_national_charts,
    filter_known_markets,
    filter_finite_measures,
    filter_profile_entries,
)
from chartstats.operators.joins import join_lookup
from chartstats.sources.tables import read_table
from chartstats.workspace import materialize


def country_metric_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by descending mean per measure, with each mean's ratio to the overall mean.

    Means that are equal when rounded to six decimal places get the same rank.
    """
    sums = group_sum_count(
        filter_profile_entries(read_table(spark, data_dir, "chart_entries")),
        ["country"],
    )
    overall_mean = (
        "sum(total) OVER (PARTITION BY measure) / sum(n) OVER (PARTITION BY measure)"
    )
    return (
        filter_known_markets(sums, read_table(spark, data_dir, "markets"))
        .selectExpr("country", "n", stack_measures(total="sum_{m}", mean="sum_{m} / n"))
        .selectExpr(
            "measure",
            "country",
            "mean",
            "rank() OVER (PARTITION BY measure ORDER BY round(mean, 6) DESC) AS place",
            f"try_divide(mean, {overall_mean}) AS relative_mean",
        )
    )


def country_variance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each measure's sum of squares into between-market and within-market components."""
    moment_exprs = per_measure(
        "struct(avg({m}) AS mean, var_pop({m}) AS variance, min({m}) AS low, max({m}) AS high)"
        " AS {m}"
    )
    country_stats = (
        filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
        .groupBy("country")
        .agg(*exprs("count(*) AS n", *moment_exprs))
    )
    overall_mean = (
        "sum(n * mean) OVER (PARTITION BY measure) / sum(n) OVER (PARTITION BY measure)"
    )
    means_can_differ = "min(low) < max(high) AND count(*) > 1"
    return (
        filter_known_markets(country_stats, read_table(spark, data_dir, "markets"))
        .selectExpr("n", stack_measures(moments="{m}"))
        .select("n", "measure", "moments.*")
        .selectExpr("*", f"{overall_mean} AS overall")
        .groupBy("measure")
        .agg(
            *exprs(
                "sum(n) AS n",
                "int(count(*)) AS n_countries",
                f"if({means_can_differ}, sum(n * pow(mean - overall, 2)), 0) AS between_ss",
                "sum(if(low < high, n * variance, 0)) AS within_ss",
            )
        )
        .selectExpr(
            "*", "try_divide(between_ss, between_ss + within_ss) AS country_share"
        )
    )


def country_vs_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country with the worldwide chart over the dates on which both appear.

    The ratios compare averages of daily means. ``worldwide_share`` is the fraction of the country's
    entries whose track was also on that day's worldwide chart.
    """
    entries = filter_finite_measures(
        read_table(spark, data_dir, "chart_entries")
    ).filter("chart_date IS NOT NULL")
    join_keys = ["chart_date", "track_id"]
    worldwide = materialize(
        group_sum_count(entries.filter(is_blank("country")), join_keys)
    )
    worldwide_daily_means = worldwide.rows.groupBy("chart_date").agg(
        *exprs(*per_measure("sum(sum_{m}) / sum(n) AS world_{m}"))
    )
    worldwide_tracks = worldwide.bounding(
        worldwide.rows.selectExpr(*join_keys, "true AS is_hit")
    )
    return (
        join_lookup(
            filter_national_charts(entries), worldwide_tracks, join_keys, "left"
        )
        .groupBy("country", "chart_date")
        .agg(*exprs("count(*) AS n", "count(is_hit) AS n_hits", *MEAN_EXPRS))
        .join(worldwide_daily_means, "chart_date")
        .groupBy("country")
        .agg(
            *exprs(
                "int(count(*)) AS n_days",
                "sum(n_hits) / sum(n) AS worldwide_share",
                *per_measure("try_divide(avg(avg_{m}), avg(world_{m})) AS {m}_ratio"),
            )
        )
    )


def country_track_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared track count and Jaccard similarity of each overlapping country pair."""
    entries = filter_national_charts(read_table(spark, data_dir, "chart_entries"))
    country_tracks = materialize(
        entries.select("track_id", "country").dropna().distinct()
    )
    track_counts = country_tracks.rows.groupBy("country").count()
    return (
        gram_matrix(country_tracks, row="track_id", column="country")
        .filter("a < b")
        .join(track_counts.toDF("a", "n_a"), "a")
        .join(track_counts.toDF("b", "n_b"), "b")
        .selectExpr(
            "a AS country_a",
            "b AS country_b",
            "n_a",
            "n_b",
            "bigint(product) AS n_shared",
            "product / (n_a + n_b - product) AS jaccard",
        )
    )
