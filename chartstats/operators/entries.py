"""Filters and aggregations over archive rows, shared by the analyses.

Duplicate and restated rows are included unless a function says otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartstats.functions.sql import exprs, per_measure
from chartstats.functions.text import trim
from chartstats.functions.values import all_finite
from chartstats.operators.aggregation import latest_per_key
from chartstats.operators.columns import compute_once
from chartstats.schema import MEASURES, SLOT_KEY

# Rows with the same entry_id are identical, so all five aggregates select from the same row.
LATEST_MEASURE_EXPRS = per_measure("max_by({m}, entry_id) AS {m}")


def filter_finite_measures(entries: DataFrame) -> DataFrame:
    """Keep rows whose five measures are all finite."""
    return entries.filter(all_finite(MEASURES))


def filter_national_charts(entries: DataFrame) -> DataFrame:
    """Keep national chart rows (non-blank country) and trim the country, preserving case."""
    with_country_df = entries.filter("country != ''")
    return compute_once(with_country_df, {"country": trim("country")}).filter(
        "country != ''"
    )


def filter_profile_entries(entries: DataFrame) -> DataFrame:
    """Keep the rows used in country profiles: national chart entries with finite measures."""
    return filter_national_charts(filter_finite_measures(entries))


def filter_known_markets(
    country_aggregates: DataFrame, markets: DataFrame
) -> DataFrame:
    """Keep rows for known markets. Intended for aggregated data that is not skewed by country."""
    return country_aggregates.join(markets, "country", "semi")


def daily_means(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute ``n`` and each measure's mean per market and date, keeping the measure names."""
    dated_df = filter_profile_entries(entries).filter("chart_date IS NOT NULL")
    agg_exprs = exprs("count(*) AS n", *per_measure("avg({m}) AS {m}"))
    return filter_known_markets(
        dated_df.groupBy("country", "chart_date").agg(*agg_exprs), markets
    )


def latest_track_measures(entries: DataFrame) -> DataFrame:
    """Return each track's measures from its latest entry whose measures are all finite."""
    valid_df = filter_finite_measures(entries).filter("track_id IS NOT NULL")
    return valid_df.groupBy("track_id").agg(*exprs(*LATEST_MEASURE_EXPRS))


def current_entries(entries: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the most recently loaded row per slot, breaking ties by highest entry_id.

    Rows with a null in the slot key are dropped. ``also`` adds aggregates over each slot's rows.
    """
    return latest_per_key(
        entries.dropna(subset=list(SLOT_KEY)), SLOT_KEY, ["loaded_at", "entry_id"], also
    )
