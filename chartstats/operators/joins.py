"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from chartstats.workspace import Materialized, checkpoint

# Any key outside the 1000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 512
_ROWS_PER_SALT = 64


def join_lookup(
    df: DataFrame, lookup: Materialized, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` (inner, left, semi or anti) to a lookup table with few rows per key.

    Uses a broadcast join if the lookup table is small, and ``join_salted`` otherwise.
    """
    if lookup.is_small:
        return df.join(broadcast(lookup.rows), list(join_keys), how)
    return join_salted(df, lookup.rows, join_keys, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys and null keys of ``df`` to avoid skew.

    Lookup rows for hot keys are replicated once per salt, in proportion to key frequency. Pass
    the ``count`` of each key as ``counts`` to avoid an extra pass over ``df``.
    """
    join_keys = list(join_keys)
    salt_counts = (
        (df.groupBy(*join_keys).count() if counts is None else counts)
        .selectExpr(*join_keys, f"count div {_ROWS_PER_SALT} AS _n_salts")
        .filter("_n_salts > 1")
        .orderBy(desc("_n_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys_df = broadcast(checkpoint(salt_counts))
    n_salts = f"least(coalesce(_n_salts, 1), {_MAX_SALTS})"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    salted_df = df.join(hot_keys_df, join_keys, "left").selectExpr(
        "* EXCEPT (_n_salts)",
        f"spark_partition_id() % if({has_null_key}, {_MAX_SALTS}, {n_salts}) AS _salt",
    )
    replicated_lookup = lookup.join(hot_keys_df, join_keys, "left").selectExpr(
        "* EXCEPT (_n_salts)", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
