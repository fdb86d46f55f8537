"""Track recommendations per country, based on chart co-occurrence with other countries."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from chartstats.operators.cooccurrence import gram_matrix
from chartstats.operators.entries import filter_national_charts
from chartstats.operators.joins import join_lookup
from chartstats.operators.ordering import top_per_group
from chartstats.sources.tables import read_table
from chartstats.workspace import materialize

# Smoothing term added to each country's track count, so that a misspelled country with only two
# tracks is not treated as a perfect predictor.
_PRIOR_TRACKS = 20

_CELLS_PER_BLOCK = 100_000
_MAX_DENSE_ENTRIES = 4_000_000
_SCORED_SCHEMA = "country STRING, track_id STRING, score DOUBLE, n_countries INT"


def recommend_tracks_for_country(
    spark: SparkSession, data_dir: str, n_tracks: int = 10
) -> DataFrame:
    """Recommend the tracks most likely to chart in each country that have not charted there yet.

    Each source country where a track charts contributes a weight: the share of its own tracks that
    also chart in the target country. ``score`` sums the weights and ``n_countries`` counts the
    contributing countries.
    """
    entries_df = filter_national_charts(read_table(spark, data_dir, "chart_entries"))
    return recommend_tracks(
        entries_df.select("country", "track_id").dropna().distinct(), n_tracks
    )


def recommend_tracks(country_tracks_df: DataFrame, n_tracks: int) -> DataFrame:
    """Recommend the top ``n_tracks`` tracks per country from distinct (country, track) pairs."""
    pairs = materialize(country_tracks_df.selectExpr("track_id", "country AS voter"))
    weights = materialize(
        gram_matrix(pairs, row="track_id", column="voter")
        .toDF("voter", "country", "n_shared")
        .join(pairs.rows.groupBy("voter").count(), "voter")
        .selectExpr("voter", "country", f"n_shared / (count + {_PRIOR_TRACKS}) AS vote")
    )
    n_blocks = pairs.n_rows // _CELLS_PER_BLOCK + 1
    blocks_df = pairs.rows.selectExpr(
        f"pmod(xxhash64(track_id), {n_blocks}) AS block", "*"
    )
    block_sources_df = (
        blocks_df.select("block", "voter").distinct().toDF("for_block", "voter")
    )
    block_weights_df = join_lookup(block_sources_df, weights, ["voter"])
    scored_df = (
        blocks_df.groupBy("block")
        .cogroup(block_weights_df.groupBy("for_block"))
        .applyInPandas(_make_top_n_scorer(n_tracks), _SCORED_SCHEMA)
    )
    top_df = top_per_group(
        scored_df, ["country"], [desc("score"), "track_id"], n_tracks, "track_id"
    )
    return top_df.select("country", "place", "track_id", "score", "n_countries")


def _make_top_n_scorer(
    n_tracks: int,
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build a scorer that multiplies a track block by its weights, keeping each country's top N."""

    def score_block(pairs: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        weights = weights[weights["voter"].isin(pairs["voter"])]
        track_idx, tracks = pd.factorize(pairs["track_id"], sort=True)
        country_idx, countries = pd.factorize(weights["country"], sort=True)
        source_idx, sources = pd.factorize(pairs["voter"], sort=True)
        if (
            len(tracks) > 1
            and max(len(tracks), len(sources)) * len(countries) > _MAX_DENSE_ENTRIES
        ):
            return pd.concat(
                [score_block(pairs[track_idx % 2 == i], weights) for i in (0, 1)]
            )
        incidence = np.zeros((len(tracks), len(sources)))
        incidence[track_idx, source_idx] = 1
        weight_matrix = np.zeros((len(sources), len(countries)))
        weight_matrix[sources.get_indexer(weights["voter"]), country_idx] = weights[
            "vote"
        ]
        scores = (incidence @ weight_matrix).round(9)
        n_sources = incidence @ (weight_matrix > 0)
        scores[n_sources == 0] = scores[
            track_idx, countries.get_indexer(pairs["voter"])
        ] = -1

        top_indices = np.argsort(-scores, axis=0, kind="stable")[:n_tracks]
        rank, country = np.nonzero(np.take_along_axis(scores, top_indices, axis=0) >= 0)
        track = top_indices[rank, country]
        cols = (
            countries[country],
            tracks[track],
            scores[track, country],
            n_sources[track, country],
        )
        return pd.DataFrame(dict(enumerate(cols)))

    return score_block
