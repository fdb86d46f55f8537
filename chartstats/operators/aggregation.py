"""Grouped sums, means and latest rows. All use map-side aggregation, so hot keys cause no skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartstats.functions.sql import exprs, per_measure, sum_exprs
from chartstats.schema import MEASURES

MEAN_EXPRS = per_measure("avg({m}) AS avg_{m}")
MEANS_SCHEMA = ", ".join(per_measure("avg_{m} DOUBLE"))
SUM_COLUMNS = per_measure("sum_{m}")
SUM_COUNT_SCHEMA = ", ".join(["n BIGINT", *per_measure("sum_{m} DOUBLE")])


def group_means(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute ``avg_<measure>`` per key. NaN and infinities propagate to that measure's mean."""
    return df.groupBy(*keys).agg(*exprs(*per_measure("avg({m}) AS avg_{m}", measures)))


def group_sum_count(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the mergeable partial aggregates ``n`` and ``sum_<measure>`` per key."""
    measure_sums = per_measure("sum({m}) AS sum_{m}", measures)
    return df.groupBy(*keys).agg(*exprs("count(*) AS n", *measure_sums))


def merge_sum_count(
    summaries: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    counts: Sequence[str] = ("n",),
) -> DataFrame:
    """Merge partial aggregates by key. The result can be merged again."""
    columns = [*counts, *per_measure("sum_{m}", measures)]
    return summaries.groupBy(*keys).agg(*exprs(*sum_exprs(columns)))


def means_from_sums(
    summaries: DataFrame, measures: Sequence[str] = MEASURES, keep_sums: bool = False
) -> DataFrame:
    """Compute means from sums and counts. Means are null where ``n`` is 0."""
    passthrough = (
        "*"
        if keep_sums
        else f"* EXCEPT ({', '.join(per_measure('sum_{m}', measures))})"
    )
    return summaries.selectExpr(
        passthrough, *per_measure("try_divide(sum_{m}, n) AS avg_{m}", measures)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Return the last row by ``order`` for each key, plus the aggregates in ``extra_aggs``."""
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    latest_expr = (
        f"max_by(struct({value_columns}), struct({', '.join(order)})) AS _latest"
    )
    return (
        df.groupBy(*keys)
        .agg(*exprs(latest_expr, *extra_aggs))
        .selectExpr("* EXCEPT (_latest)", "_latest.*")
    )
