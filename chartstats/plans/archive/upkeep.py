"""Archive maintenance jobs: auditing, compaction, imputation and sharding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartstats.functions.sql import exprs, per_measure, stack_measures
from chartstats.functions.text import ascii_upper, trim
from chartstats.functions.values import all_finite, is_finite
from chartstats.operators.aggregation import MEAN_EXPRS
from chartstats.operators.entries import (
    current_entries,
    filter_finite_measures,
    filter_profile_entries,
)
from chartstats.operators.joins import join_lookup
from chartstats.operators.ordering import sort_and_number
from chartstats.operators.sharding import DEFAULT_SHARDS, assign_shards
from chartstats.schema import MEASURES
from chartstats.sources.sinks import write_table
from chartstats.sources.tables import read_table
from chartstats.workspace import checkpoint, materialize, resolve_output_dir


def country_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists each distinct raw country value and the market it maps to.

    Variants of the same market's key would be incorrectly split into separate profile groups.
    """
    raw_keys = (
        read_table(spark, data_dir, "chart_entries")
        .groupBy(*exprs("country AS raw_country"))
        .agg(*exprs("count(*) AS n_rows"))
        .selectExpr("*", f"{trim('raw_country')} AS trimmed")
    )
    candidates_expr = (
        f"posexplode(array(raw_country, trimmed, {ascii_upper('trimmed')}))"
    )
    best_match_expr = "min_by(struct(leniency, country, market_name), nvl2(market_name, leniency, NULL))"
    status_expr = """CASE
        WHEN raw_country IS NULL THEN 'missing'
        WHEN trimmed = '' THEN 'worldwide'
        ELSE coalesce(get(array('exact', 'padded', 'case'), market.leniency), 'unknown') END"""
    return (
        raw_keys.selectExpr("*", f"{candidates_expr} AS (leniency, country)")
        .join(read_table(spark, data_dir, "markets"), "country", "left")
        .groupBy(*raw_keys.columns)
        .agg(*exprs(f"if(trimmed != '', {best_match_expr}, NULL) AS market"))
        .selectExpr(
            "raw_country",
            "n_rows",
            f"{status_expr} AS verdict",
            "market.country",
            "market.market_name",
        )
    )


def current_entries_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicates to the latest row per slot, writes ``current_entries`` and profiles the result.

    Retried and restated loads are therefore counted once. If the latest row is invalid, there is no
    fallback to an older one.
    """
    entries = read_table(spark, data_dir, "chart_entries")
    current = current_entries(
        entries, also=["min(entry_id) < max(entry_id) AS is_restated"]
    )
    path = f"{resolve_output_dir(spark, output_dir)}/current_entries"
    stored = write_table(current.selectExpr(*entries.columns, "is_restated"), path)
    return (
        filter_profile_entries(stored)
        .groupBy("country")
        .agg(
            *exprs("count(*) AS n", "count_if(is_restated) AS n_restated", *MEAN_EXPRS)
        )
    )


def shard_sorted_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Sorts the archive by country, date and entry ID and writes equal-sized Parquet ``shards``."""
    entries = read_table(spark, data_dir, "chart_entries")
    numbered = sort_and_number(entries, ["country", "chart_date", "entry_id"])
    sharded = (
        assign_shards(numbered, n_shards)
        .drop("n_rows")
        .sortWithinPartitions("shard", "pos")
    )
    stored = write_table(
        sharded, f"{resolve_output_dir(spark, output_dir)}/shards", folders=["shard"]
    )
    return stored.select("pos", "shard", "entry_id", "country", "chart_date")


def fill_missing_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Imputes null, NaN and infinite measures, writes ``filled_entries`` and reports each one.

    Uses the track's mode, falling back to the country mean and then to null. Both statistics are
    computed from finite source values only, never from imputed ones.
    """
    entries = read_table(spark, data_dir, "chart_entries")
    keyed = entries.selectExpr("*", f"{trim('country')} AS country_key")
    incomplete_entries = checkpoint(keyed.filter(f"NOT {all_finite(MEASURES)}"))
    finite_mean_exprs = per_measure(
        f"avg(if({is_finite('{m}')}, {{m}}, NULL)) AS country_{{m}}"
    )
    country_means = materialize(
        keyed.groupBy("country_key").agg(*exprs(*finite_mean_exprs))
    )
    track_modes = materialize(_compute_track_modes(entries, incomplete_entries))
    enriched = join_lookup(incomplete_entries, track_modes, ["track_id"], "left")
    enriched = join_lookup(enriched, country_means, ["country_key"], "left")

    fill_expr = "coalesce(track_{m}, country_{m})"
    imputed_cols = exprs(*per_measure(f"if({is_finite('{m}')}, {{m}}, {fill_expr})"))
    imputed = enriched.withColumns(dict(zip(MEASURES, imputed_cols))).selectExpr(
        *entries.columns
    )
    path = f"{resolve_output_dir(spark, output_dir)}/filled_entries"
    write_table(filter_finite_measures(entries).unionByName(imputed), path)

    source_expr = "nvl2(track_{m}, 'track', nvl2(country_{m}, 'country', 'none'))"
    unpivot_expr = stack_measures(
        value="{m}", filled_value=fill_expr, filled_from=source_expr
    )
    return (
        enriched.selectExpr("entry_id", unpivot_expr)
        .filter(f"NOT {is_finite('value')}")
        .drop("value")
        .distinct()
    )


def _compute_track_modes(
    entries: DataFrame, incomplete_entries: DataFrame
) -> DataFrame:
    """Computes the mode ``track_<measure>`` for tracks with missing values (lowest on ties)."""
    mode_expr = (
        "min(if(measure = '{m}', struct(-n AS rarity, value), NULL)).value AS track_{m}"
    )
    return (
        entries.groupBy("track_id", *MEASURES)
        .count()
        .join(incomplete_entries.select("track_id").distinct(), "track_id")
        .selectExpr("track_id", "count", stack_measures(value="{m}"))
        .filter(is_finite("value"))
        .groupBy("track_id", "measure", "value")
        .agg(F.sum("count").alias("n"))
        .groupBy("track_id")
        .agg(*exprs(*per_measure(mode_expr)))
    )
