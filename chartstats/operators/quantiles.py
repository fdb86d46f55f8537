"""Exact order statistics of the measures per country.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module
instead computes cumulative value counts across tasks, so any rank can be read with an aggregate.
"""

from pyspark.sql import DataFrame

from chartstats.functions.sql import exprs, stack_measures
from chartstats.operators.ordering import running_totals
from chartstats.schema import MEASURES
from chartstats.workspace import materialize

SERIES_KEYS = ("country", "measure")


def ranked_values(df: DataFrame) -> DataFrame:
    """Return cumulative counts with one row per country, measure and distinct ``value``.

    Within each country and measure, ``n`` is the value's frequency, ``n_before`` is the count of
    smaller values, and ``n_total`` and ``mass_total`` are the count and sum of all values.
    """
    # A track's five measures repeat across many rows, so pre-aggregate before unpivoting.
    counts = materialize(
        df.groupBy("country", *MEASURES)
        .count()
        .selectExpr("country", "count", stack_measures(value="{m}"))
        .groupBy(*SERIES_KEYS, "value")
        .agg(*exprs("sum(count) AS n", "sum(count) * value AS mass"))
    )
    return running_totals(counts, ["value"], ["n", "mass"], SERIES_KEYS).drop(
        "mass", "mass_before"
    )


def value_at_rank(rank: str) -> str:
    """Return a SQL aggregate over ``ranked_values`` that selects the value at a 0-based rank."""
    return f"max(if(n_before <= {rank}, value, NULL))"


def nearest_rank_quantile(probability: float) -> str:
    """Return a SQL aggregate for the smallest value with an empirical CDF >= ``probability``."""
    return value_at_rank(f"ceil(n_total * {probability}D) - 1")


def interpolated_quantile(probability: float) -> str:
    """Return a SQL aggregate for a quantile, interpolating linearly between adjacent values."""
    rank = f"(n_total - 1) * {probability}D"
    lower = value_at_rank(f"floor({rank})")
    upper = value_at_rank(f"ceil({rank})")
    return f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})"
