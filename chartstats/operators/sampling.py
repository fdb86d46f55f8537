"""Deterministic hash-based sampling, independent of row order, partitioning and task retries."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from chartstats.functions.sql import exprs
from chartstats.operators.joins import join_lookup
from chartstats.workspace import materialize

# Oversampling margin in standard deviations. The pre-filter keeps extra rows so that a group
# rarely needs to be resampled.
_SPARE_DEVIATIONS = 5


def uniform(*keys: str) -> str:
    """Return a SQL expression for a pseudo-random number in (0, 1) determined by ``keys``."""
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}), 12) + 0.5D) / {2**52})"


def sample_per_group(
    rows: DataFrame, group_key: str, id_columns: Sequence[str], size: int
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping all rows of smaller groups.

    ``id_columns`` must uniquely identify every row, including duplicates, and ``group_key`` must
    not be null. ``group_size`` is added to every sampled row.

    Each row gets a pseudo-random number and the lowest are selected. A threshold based on group
    size pre-filters rows during the scan, so little more than the sample is shuffled. If a group
    ends up with too few rows, the threshold is doubled and the input is rescanned.
    """
    sizes = materialize(
        rows.groupBy(group_key).agg(*exprs("count(*) AS group_size")).dropna(),
        f"coalesce(sum(least(group_size, {size})), 0) AS n_wanted",
    )
    scored = join_lookup(rows, sizes, [group_key]).withColumn(
        "_draw", expr(uniform(*id_columns))
    )
    rank = row_number().over(
        Window.partitionBy(group_key).orderBy("_draw", *id_columns)
    )
    n_expected = max(1, size + _SPARE_DEVIATIONS * (math.sqrt(size) + 2))
    while True:
        candidates = scored.filter(col("_draw") * col("group_size") < n_expected)
        selected = candidates.withColumn("_place", rank).filter(col("_place") <= size)
        sample = materialize(selected.select(*rows.columns, "group_size"))
        if sample.n_rows == sizes.totals.n_wanted:
            return sample.rows
        n_expected *= 2
