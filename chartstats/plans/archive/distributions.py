"""Per-country distribution statistics: quartiles, histograms, correlations and outliers."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.sql import double_literal, exprs, per_measure, stack_measures
from chartstats.operators.entries import filter_known_markets, filter_profile_entries
from chartstats.operators.joins import join_lookup
from chartstats.operators.quantiles import (
    SERIES_KEYS,
    interpolated_quantile,
    nearest_rank_quantile,
    ranked_values,
)
from chartstats.schema import MEASURES
from chartstats.sources.tables import read_table
from chartstats.workspace import Materialized, checkpoint, materialize

# Histogram bin widths, in each measure's own unit.
BIN_WIDTHS = {
    "duration": 15000,
    "energy": 0.0625,
    "loudness": 1,
    "speechiness": 0.03125,
    "tempo": 5,
}
_MAX_BIN_INDEX = 1000

# Keep values exactly on the clipping bound even if rounding error puts them slightly outside it.
_CLIPPING_TOLERANCE_FACTOR = 1 + 1e-12


def country_measure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, sample standard deviation, range and exact quartiles per country and measure."""
    values = ranked_values(
        filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
    )
    std_dev = """CASE
        WHEN sum(n) = 1 THEN NULL
        WHEN count(*) = 1 THEN 0D
        ELSE sqrt(sum(n * pow(value - mass_total / n_total, 2)) / (sum(n) - 1)) END"""
    return values.groupBy(*SERIES_KEYS).agg(
        *exprs(
            "sum(n) AS n",
            "max(mass_total / n_total) AS mean",
            f"{std_dev} AS std_dev",
            "min(value) AS min_value",
            *(
                f"{interpolated_quantile(quartile / 4)} AS q{quartile}"
                for quartile in (1, 2, 3)
            ),
            "max(value) AS max_value",
        )
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measure per country, using the same bins for all countries.

    Bins include their lower edge, and out-of-range values are clamped to the outermost bins.
    """
    bin_exprs = [
        f"int(floor(least(greatest({name} / {double_literal(width)}, -{_MAX_BIN_INDEX}), {_MAX_BIN_INDEX})))"
        f" AS {name}_bin"
        for name, width in BIN_WIDTHS.items()
    ]
    width_exprs = [
        f"{double_literal(width)} AS {name}_width" for name, width in BIN_WIDTHS.items()
    ]
    return (
        filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
        .groupBy("country", *exprs(*bin_exprs))
        .count()
        .selectExpr("*", *width_exprs)
        .selectExpr(
            "*", stack_measures(bin_no="{m}_bin", bin_start="{m}_bin * {m}_width")
        )
        .groupBy(*SERIES_KEYS, "bin_no", "bin_start")
        .agg(*exprs("sum(count) AS n"))
        .selectExpr("*", "n / sum(n) OVER (PARTITION BY country, measure) AS share")
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation per measure pair and market, or null if either is constant."""
    pairs = list(combinations(sorted(MEASURES), 2))
    moments = (
        filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
        .groupBy("country")
        .agg(
            *exprs(
                "count(*) AS n",
                *per_measure(
                    "if(min({m}) < max({m}), stddev_pop({m}), NULL) AS {m}_deviation"
                ),
                *(f"covar_pop({a}, {b}) AS {a}_{b}" for a, b in pairs),
            )
        )
    )
    correlations = ", ".join(
        f"struct('{a}' AS measure_a, '{b}' AS measure_b,"
        f" try_divide({a}_{b}, {a}_deviation * {b}_deviation) AS r)"
        for a, b in pairs
    )
    return (
        filter_known_markets(moments, read_table(spark, data_dir, "markets"))
        .selectExpr("country", f"inline(array({correlations}))", "n")
        .selectExpr("* EXCEPT (r)", "if(abs(r) > 1, sign(r), r) AS correlation")
    )


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values more than three interquartile ranges below Q1 or above Q3 for their country."""
    entries = filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
    fences = materialize(
        ranked_values(entries)
        .groupBy(*SERIES_KEYS)
        .agg(
            *exprs(
                f"{nearest_rank_quantile(0.25)} AS q1",
                f"{nearest_rank_quantile(0.75)} AS q3",
            )
        )
        .groupBy("country")
        .agg(
            *exprs(
                *per_measure(
                    "max(if(measure = '{m}', q1 - 3 * (q3 - q1), NULL)) AS {m}_low"
                ),
                *per_measure(
                    "max(if(measure = '{m}', q3 + 3 * (q3 - q1), NULL)) AS {m}_high"
                ),
            )
        )
    )
    unpivot_expr = stack_measures(
        country="country", observed="{m}", low_fence="{m}_low", high_fence="{m}_high"
    )
    return (
        join_lookup(entries, fences, ["country"])
        .filter(" OR ".join(per_measure("{m} < {m}_low OR {m} > {m}_high")))
        .selectExpr("entry_id", unpivot_expr)
        .filter("observed < low_fence OR observed > high_fence")
        .distinct()
    )


def sigma_clipped_profile(
    spark: SparkSession, data_dir: str, n_deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute sigma-clipped means per market, which are robust to unit errors and outliers.

    Each pass permanently drops values more than ``n_deviations`` population standard deviations
    from the mean of the remaining values, until nothing is dropped or ``max_passes`` is reached.
    ``n_rounds`` counts the passes that dropped values.

    The remaining values always form an interval, so each pass reads the value counts and updates
    one row per country and measure. Series that have converged are excluded from later passes.
    """
    entries = filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
    values = checkpoint(ranked_values(entries))
    # Center on the median, which stays among the remaining values however extreme the outliers
    # are. This keeps the variance numerically stable in a single aggregation.
    unclipped = values.groupBy(*SERIES_KEYS).agg(
        *exprs(
            f"{nearest_rank_quantile(0.5)} AS median",
            "double('-Infinity') AS low",
            "double('Infinity') AS high",
        )
    )
    active_bounds = materialize(
        filter_known_markets(unclipped, read_table(spark, data_dir, "markets"))
    )
    results = []
    for n_passes in range(max_passes + 1):
        clipped_stats = _compute_clipped_stats(values, active_bounds, n_deviations)
        stats = materialize(clipped_stats, "count_if(has_outliers) AS n_unsettled")
        is_last_pass = n_passes == max_passes or not stats.totals.n_unsettled
        finished = stats.rows if is_last_pass else stats.rows.filter("NOT has_outliers")
        results.append(
            finished.selectExpr(
                *SERIES_KEYS, "n", "n_kept", f"{n_passes} AS n_rounds", "clipped_mean"
            )
        )
        if is_last_pass:
            break
        active_bounds = stats.bounding(
            stats.rows.filter("has_outliers").select(*unclipped.columns)
        )
    return reduce(DataFrame.unionByName, results)


def _compute_clipped_stats(
    values: DataFrame, bounds: Materialized, n_deviations: float
) -> DataFrame:
    """Compute the mean of values in ``[median + low, median + high]`` and the next bounds."""
    threshold = f"{double_literal(n_deviations * _CLIPPING_TOLERANCE_FACTOR)} * sqrt(greatest(square - mean * mean, 0))"
    exceeds_threshold = "lowest < mean - reach OR highest > mean + reach"
    return (
        join_lookup(values, bounds, SERIES_KEYS)
        .selectExpr("*", "value - median AS x")
        .filter("x BETWEEN low AND high")
        .groupBy(*SERIES_KEYS, "median")
        .agg(
            *exprs(
                "max(n_total) AS n_total",
                "sum(n) AS n_kept",
                "sum(n * x) / sum(n) AS mean",
                "sum(n * x * x) / sum(n) AS square",
                "min(x) AS lowest",
                "max(x) AS highest",
            )
        )
        .selectExpr("*", f"{threshold} AS reach")
        .selectExpr(
            *SERIES_KEYS,
            "median",
            "greatest(mean - reach, lowest) AS low",
            "least(mean + reach, highest) AS high",
            f"lowest < highest AND ({exceeds_threshold}) AS has_outliers",
            "n_total AS n",
            "n_kept",
            "median + mean AS clipped_mean",
        )
    )
