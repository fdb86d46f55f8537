"""Approximate aggregates, sampling and bootstrap errors. Hash-based seeds make runs repeatable."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from chartstats.functions.sql import exprs, per_measure, stack_measures
from chartstats.operators.aggregation import (
    MEAN_EXPRS,
    group_sum_count,
    merge_sum_count,
)
from chartstats.operators.entries import (
    filter_national_charts,
    filter_known_markets,
    filter_profile_entries,
)
from chartstats.operators.joins import join_lookup
from chartstats.operators.sampling import sample_per_group
from chartstats.sources.sinks import write_table
from chartstats.sources.tables import read_table
from chartstats.workspace import checkpoint, materialize, resolve_output_dir

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The rank error is at most 0.1% of the group size.
_QUANTILE_ACCURACY = 1000

# 2^14 registers: about 16 KiB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

_TRACKS_PER_BLOCK = 10_000


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates percentiles of every measure per country in one pass, without sorting."""
    probabilities = ", ".join(f"{pct / 100}D" for pct in PERCENTILES)
    percentile_exprs = per_measure(
        f"percentile_approx({{m}}, array({probabilities}), {_QUANTILE_ACCURACY}) AS {{m}}"
    )
    explode_expr = (
        f"explode(map_from_arrays(array{PERCENTILES}, estimates)) AS (pct, estimate)"
    )
    return (
        filter_profile_entries(read_table(spark, data_dir, "chart_entries"))
        .groupBy("country")
        .agg(*exprs("count(*) AS n", *percentile_exprs))
        .selectExpr("country", "n", stack_measures(estimates="{m}"))
        .selectExpr("*", explode_expr)
        .select("country", "measure", "pct", "n", "estimate")
    )


def approx_distinct_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimates distinct track counts per country and month, with subtotals and a grand total.

    Writes one HyperLogLog sketch per country and month to ``track_sketches``. Totals are computed
    by merging these sketches and have a null country, month or both.
    """
    sketches = (
        filter_national_charts(read_table(spark, data_dir, "chart_entries"))
        .dropna(subset=["track_id", "chart_date"])
        .groupBy("country", *exprs("trunc(chart_date, 'month') AS month_start"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"hll_sketch_agg(xxhash64(track_id), {_SKETCH_BITS}) AS sketch",
            )
        )
    )
    stored = write_table(
        sketches, f"{resolve_output_dir(spark, output_dir)}/track_sketches"
    )
    return stored.cube("country", "month_start").agg(
        *exprs(
            "sum(n_rows) AS n_rows",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS n_tracks",
        )
    )


def sampled_country_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int = 1000,
) -> DataFrame:
    """Estimates the profile from a simple random sample per country, written to ``sample``."""
    entries = read_table(spark, data_dir, "chart_entries")
    # File path and row index distinguish duplicate entries, so each is sampled independently.
    relative_path_expr = (
        "substring_index(_metadata.file_path, 'chart_entries.parquet', -1)"
    )
    row_id_expr = f"xxhash64({relative_path_expr}, _metadata.row_index) AS copy"
    valid = filter_profile_entries(
        entries.selectExpr("*", row_id_expr, "country AS as_delivered")
    )
    sample = sample_per_group(valid, "country", ["entry_id", "copy"], sample_size)
    raw_sample = sample.withColumn("country", sample.as_delivered).select(
        entries.columns
    )
    write_table(raw_sample, f"{resolve_output_dir(spark, output_dir)}/sample")
    return sample.groupBy("country").agg(
        *exprs("max(group_size) AS n", "count(*) AS n_sampled", *MEAN_EXPRS)
    )


def bootstrap_profile_error(
    spark: SparkSession, data_dir: str, n_resamples: int = 200
) -> DataFrame:
    """Bootstraps standard errors and 95% confidence intervals for each market's means.

    Uses a cluster bootstrap by track: a track's measures repeat across many rows, so resampling
    rows would understate the error. Each resample draws as many tracks as the market has, with
    replacement, from all of its tracks.
    """
    entries = filter_profile_entries(
        read_table(spark, data_dir, "chart_entries")
    ).where("track_id IS NOT NULL")
    tracks = checkpoint(group_sum_count(entries, ["country", "track_id"]))
    per_country = tracks.groupBy("country").agg(
        *exprs(
            "count(*) AS n_tracks", *per_measure("sum(sum_{m}) / sum(n) AS mean_{m}")
        )
    )
    markets = materialize(
        filter_known_markets(per_country, read_table(spark, data_dir, "markets"))
    )
    block_expr = f"pmod(xxhash64(track_id), n_tracks div {_TRACKS_PER_BLOCK} + 1)"
    blocks = join_lookup(tracks, markets, ["country"]).selectExpr(
        *tracks.columns,
        f"shiftrightunsigned(xxhash64(country, {block_expr}), 1) AS block_seed",
    )
    return (
        merge_sum_count(_resample_blocks(blocks, n_resamples), ["country", "resample"])
        .join(markets.broadcast_if_small(), "country")
        .selectExpr("*", stack_measures(mean="mean_{m}", resampled="sum_{m} / n"))
        .groupBy("country", "measure", "n_tracks", "mean")
        .agg(
            *exprs(
                "stddev_samp(resampled) AS std_error",
                "percentile(resampled, 0.025) AS ci_low",
                "percentile(resampled, 0.975) AS ci_high",
            )
        )
    )


def _resample_blocks(blocks: DataFrame, n_resamples: int) -> DataFrame:
    """Computes the partial count and sums per resample for each block of a country's tracks.

    One multinomial per resample allocates the draws across blocks, then each block samples locally.
    This is equivalent to sampling from all tracks, regardless of how they are partitioned.
    """
    agg_cols = ["n", *per_measure("sum_{m}")]
    keys = ["country", "block_seed"]

    def allocate_draws(sizes: pd.DataFrame) -> pd.DataFrame:
        sizes = sizes.sort_values("block_seed")
        rng = np.random.default_rng([1, *sizes["block_seed"]])
        n_tracks = sizes["count"].sum()
        n_draws = rng.multinomial(n_tracks, sizes["count"] / n_tracks, n_resamples)
        return sizes[keys].assign(n_draws=list(n_draws.T))

    def resample(
        key: tuple, tracks: pd.DataFrame, allocation: pd.DataFrame
    ) -> pd.DataFrame:
        country, seed = key
        rng = np.random.default_rng(seed)
        size = len(tracks)
        draws = (
            rng.integers(size, size=n_draws)
            for n_draws in allocation["n_draws"].iloc[0]
        )
        draw_counts = np.stack(
            [np.bincount(indices, minlength=size) for indices in draws]
        )
        sums = draw_counts @ tracks.sort_values("track_id")[agg_cols].to_numpy(float)
        return pd.DataFrame(sums, columns=agg_cols).assign(
            country=country, resample=np.arange(n_resamples)
        )

    sizes = blocks.groupBy(*keys).count().groupBy("country")
    allocations = sizes.applyInPandas(
        allocate_draws, "country STRING, block_seed BIGINT, n_draws ARRAY<BIGINT>"
    )
    schema = ", ".join(
        ["country STRING", "resample INT", *(f"{name} DOUBLE" for name in agg_cols)]
    )
    return (
        blocks.groupBy(*keys)
        .cogroup(allocations.groupBy(*keys))
        .applyInPandas(resample, schema)
    )
