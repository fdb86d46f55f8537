"""Market-level models.

Spark aggregates the archive to a few values per market or market pair. Two-letter market codes
bound the result size regardless of input size, so the models are solved on the driver with NumPy.
"""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from chartstats.functions.sql import exprs, per_measure
from chartstats.operators.aggregation import group_means
from chartstats.operators.cooccurrence import gram_matrix
from chartstats.operators.entries import (
    daily_means,
    filter_known_markets,
    filter_profile_entries,
)
from chartstats.schema import MEASURES
from chartstats.sources.tables import read_table
from chartstats.workspace import create_local_df, materialize

# Distances that are equal when rounded to this many decimals count as tied.
_TIE_DECIMALS = 9


def similar_countries(
    spark: SparkSession, data_dir: str, n_neighbours: int = 5
) -> DataFrame:
    """Find each market's nearest neighbours by standardised profile; ties go to the lower code."""
    codes, distances = _compute_profile_distances(spark, data_dir)
    rows = []
    for i, code in enumerate(codes):
        ranked = np.argsort(distances[i].round(_TIE_DECIMALS), kind="stable")
        for rank, j in enumerate(ranked[ranked != i][:n_neighbours], start=1):
            rows.append((code, rank, codes[j], distances[i, j]))
    return create_local_df(
        spark, rows, "country STRING, place INT, neighbour STRING, distance DOUBLE"
    )


def country_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 6
) -> DataFrame:
    """Group markets by profile using average-linkage agglomerative clustering.

    A cluster's ID is its lowest market code, and ties go to the pair with the lowest IDs.
    """
    codes, distance_sums = _compute_profile_distances(spark, data_dir)
    labels = np.arange(len(codes))
    for _ in range(len(codes) - max(n_clusters, 1)):
        cluster_ids, sizes = np.unique(labels, return_counts=True)
        mean_distances = distance_sums[np.ix_(cluster_ids, cluster_ids)] / np.outer(
            sizes, sizes
        )
        left, right = np.triu_indices(len(cluster_ids), 1)
        closest_pair = mean_distances[left, right].round(_TIE_DECIMALS).argmin()
        target = cluster_ids[left[closest_pair]]
        source = cluster_ids[right[closest_pair]]
        distance_sums[target] += distance_sums[source]
        distance_sums[:, target] += distance_sums[:, source]
        labels[labels == source] = target
    sizes = np.bincount(labels)
    rows = [
        (code, codes[cluster], sizes[cluster]) for code, cluster in zip(codes, labels)
    ]
    return create_local_df(
        spark, rows, "country STRING, cluster_id STRING, cluster_size INT"
    )


def date_adjusted_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market means adjusted for differences in chart date coverage.

    Fits a two-way fixed effects model (market and date) to each measure by least squares.
    Eliminating the date effects leaves one equation per market, so no iteration is needed. To make
    the solution unique, date effects average to 0 within each set of markets connected by shared
    dates.
    """
    daily_stats = daily_means(
        read_table(spark, data_dir, "chart_entries"),
        read_table(spark, data_dir, "markets"),
    )
    date_window = "OVER (PARTITION BY chart_date)"
    deviation = f"n * ({{m}} - sum(n * {{m}}) {date_window} / sum(n) {date_window}) AS excess_{{m}}"
    daily_stats = materialize(
        daily_stats.selectExpr(
            "*", f"n / sqrt(sum(n) {date_window}) AS weight", *per_measure(deviation)
        )
    )
    markets = _collect_markets(
        daily_stats.rows.groupBy("country").agg(
            *exprs(
                "sum(n) AS n",
                f"array({', '.join(per_measure('sum(n * {m}) / sum(n)'))}) AS means",
                f"array({', '.join(per_measure('sum(excess_{m})'))}) AS excess",
            )
        )
    )
    market_index = {market.country: i for i, market in enumerate(markets)}
    adjacency = np.zeros((len(markets), len(markets)))
    for a, b, edge_weight in gram_matrix(
        daily_stats, "chart_date", "country", "weight"
    ).collect():
        adjacency[market_index[a], market_index[b]] = edge_weight

    rows = [
        (market.country, measure, market.n, mean, level)
        for market, levels in zip(markets, _solve_market_levels(markets, adjacency))
        for measure, mean, level in zip(MEASURES, market.means, levels)
    ]
    schema = "country STRING, measure STRING, n BIGINT, raw_mean DOUBLE, adjusted_mean DOUBLE"
    return create_local_df(spark, rows, schema)


def _solve_market_levels(markets: list[Row], adjacency: np.ndarray) -> np.ndarray:
    """Solve for market levels, fixing each connected component's free constant by its mean."""
    if not markets:
        return np.zeros((0, len(MEASURES)))
    reachable = adjacency > 0
    for _ in range(len(markets).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    weights = reachable * np.array([market.n for market in markets])
    normalised_weights = weights / weights.sum(axis=1, keepdims=True)
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    centred = np.linalg.solve(
        laplacian + weights, np.array([market.excess for market in markets])
    )
    return centred + normalised_weights @ np.array([market.means for market in markets])


def _collect_markets(market_stats: DataFrame) -> list[Row]:
    """Collect and sort the rows. They must already be joined to ``markets`` to bound the count."""
    return sorted(market_stats.collect())


def _compute_profile_distances(
    spark: SparkSession, data_dir: str
) -> tuple[list[str], np.ndarray]:
    """Return sorted market codes and pairwise Euclidean distances of standardised profiles."""
    means = group_means(
        filter_profile_entries(read_table(spark, data_dir, "chart_entries")),
        ["country"],
    )
    markets = _collect_markets(
        filter_known_markets(means, read_table(spark, data_dir, "markets"))
    )
    squared_distances = np.zeros((len(markets), len(markets)))
    for values in np.array([market[1:] for market in markets]).T:
        # Skip constant measures: standardising would amplify floating-point noise in their means.
        if np.ptp(values) > 1e-12 * np.abs(values).max():
            squared_distances += (np.subtract.outer(values, values) / values.std()) ** 2
    return [market.country for market in markets], np.sqrt(squared_distances)
