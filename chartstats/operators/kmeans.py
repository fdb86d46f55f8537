"""k-means clustering that runs multiple restarts in each pass over the data.

Lloyd's algorithm can converge to a poor local optimum, hence the restarts. Each restart samples its
centres from all points with k-means++ and is scored on all points. Only per-cluster aggregates are
collected to the driver.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from chartstats.functions.sql import double_literal, exprs, sum_exprs
from chartstats.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESTARTS = 32
_CONVERGENCE_TOLERANCE = 0.01


def kmeans(
    points: DataFrame, columns: Sequence[str], k: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the points with ``cluster_no`` and ``distance`` added, and the cluster centres.

    Empty clusters are reseeded, so there are fewer than ``k`` clusters only if there are fewer than
    ``k`` distinct points. Each centre is the exact mean of its members. Iteration stops once at
    most 1% of the points would be reassigned in the lowest-cost restart.
    """
    features = [f"x{axis}" for axis in range(len(columns))]
    weighted_points = checkpoint(
        points.select(*columns).toDF(*features).groupBy(*features).count()
    )
    # Infinity marks an uninitialised centre: no point is nearest to it.
    centres = prev_centres = np.full((_RESTARTS, k, len(columns)), np.inf)
    centres_are_means = np.zeros(_RESTARTS, bool)
    for iteration in count():
        weights, feature_sums, n_reassigned, costs, candidates = _run_iteration(
            weighted_points, centres, prev_centres, iteration
        )
        is_empty = (weights == 0) | np.isinf(centres[:, :, 0])
        needs_seeding = is_empty.any(axis=1) & np.isfinite(candidates[:, 0])
        best = costs.argmin()
        has_converged = (
            n_reassigned[best] <= _CONVERGENCE_TOLERANCE * weights[best].sum()
        )
        if centres_are_means[best] and has_converged and not needs_seeding[best]:
            break
        means = feature_sums / weights[:, :, None].clip(1)
        prev_centres = centres
        centres_are_means = ~needs_seeding
        centres = np.where(centres_are_means[:, None, None], means, centres)
        centres[is_empty] = np.inf
        centres[needs_seeding, is_empty[needs_seeding].argmax(axis=1)] = candidates[
            needs_seeding
        ]

    is_used = np.isfinite(centres[best, :, 0])
    labelled_df = points.selectExpr(
        "*", f"{_nearest_centre(columns, prev_centres[best, is_used])} AS cluster_no"
    )
    return (
        _with_distance(labelled_df, columns, centres[best, is_used]),
        centres[best, is_used],
    )


def assign_clusters(
    points: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centre and the ``distance`` to it."""
    labelled_df = points.selectExpr(
        "*", f"{_nearest_centre(columns, centres)} AS cluster_no"
    )
    return _with_distance(labelled_df, columns, centres)


def _squared_distance(columns: Sequence[str], centre: np.ndarray) -> str:
    return f"({' + '.join(f'pow({name} - {double_literal(coord)}, 2)' for name, coord in zip(columns, centre))})"


def _squared_distances(columns: Sequence[str], centres: np.ndarray) -> str:
    distances = ", ".join(_squared_distance(columns, centre) for centre in centres)
    return f"CAST(array({distances}) AS ARRAY<DOUBLE>)"


def _nearest_centre(columns: Sequence[str], centres: np.ndarray) -> str:
    distances = _squared_distances(columns, centres)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _with_distance(
    labelled_df: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> DataFrame:
    distance = f"sqrt(get({_squared_distances(columns, centres)}, cluster_no))"
    return labelled_df.selectExpr("*", f"{distance} AS distance")


def _run_iteration(
    weighted_points: DataFrame,
    centres: np.ndarray,
    prev_centres: np.ndarray,
    iteration: int,
) -> tuple[np.ndarray, ...]:
    """Assign each point to its nearest centre in every restart.

    Returns the weight and coordinate sums per restart and cluster, followed by three values per
    restart: the weight of the points reassigned since ``prev_centres``, the total cost, and a
    candidate centre sampled with probability proportional to cost (infinite if all costs are 0).
    """
    n_restarts, k, n_features = centres.shape
    features = weighted_points.columns[:n_features]
    sum_columns = ["weight", "n_moved", "cost", *features]
    sample_columns = ["waiting_time", *(f"drawn_{feature}" for feature in features)]

    def assign_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            restart_stats = [
                _assign_batch(
                    batch, features, current, previous, iteration * n_restarts + restart
                )
                for restart, (current, previous) in enumerate(
                    zip(centres, prev_centres)
                )
            ]
            yield pd.DataFrame(
                np.vstack(restart_stats), columns=[*sum_columns, *sample_columns]
            ).reset_index()

    stats_df = (
        weighted_points.selectExpr("*", f"xxhash64({', '.join(features)}) AS hash")
        .mapInPandas(
            assign_partition,
            ", ".join(
                [
                    "index BIGINT",
                    *(f"{name} DOUBLE" for name in sum_columns + sample_columns),
                ]
            ),
        )
        .groupBy("index")
        .agg(
            *exprs(
                *sum_exprs(sum_columns),
                f"min(struct({', '.join(sample_columns)})) AS drawn",
            )
        )
        .select("index", *sum_columns, "drawn.*")
    )
    stats = np.zeros((n_restarts * k, len(sum_columns) + len(sample_columns)))
    stats[:, len(sum_columns) :] = np.inf
    for index, *values in stats_df.collect():
        stats[index] = values
    sums, samples = np.split(
        stats.reshape(n_restarts, k, -1), [len(sum_columns)], axis=2
    )
    candidates = samples[np.arange(n_restarts), samples[:, :, 0].argmin(axis=1), 1:]
    n_reassigned, costs = sums[:, :, 1:3].sum(axis=1).T
    return sums[:, :, 0], sums[:, :, 3:], n_reassigned, costs, candidates


def _assign_batch(
    batch: pd.DataFrame,
    features: list[str],
    centres: np.ndarray,
    prev_centres: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Return a row per cluster: partial sums, then the batch sample's waiting time and point."""
    points = batch[features].to_numpy()
    weights = batch["count"].to_numpy(float)

    def compute_sq_distances(targets: np.ndarray) -> np.ndarray:
        return sum(
            np.subtract.outer(coords, values) ** 2
            for coords, values in zip(targets.T, points.T)
        )

    sq_distances = compute_sq_distances(centres)
    labels = sq_distances.argmin(axis=0)
    costs = weights * np.nan_to_num(sq_distances.min(axis=0), posinf=1)
    reassigned_weights = weights * (
        labels != compute_sq_distances(prev_centres).argmin(axis=0)
    )
    point_stats = [weights, reassigned_weights, costs, *(weights * points.T)]

    # Weighted sampling: the minimum of Exp(rate=cost) waiting times picks in proportion to cost.
    hash_multiplier = np.random.default_rng(seed).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    uniforms = (
        (batch["hash"].to_numpy().view(np.uint64) * hash_multiplier >> np.uint64(12))
        + 0.5
    ) / 2**52
    sample = np.full(1 + len(features), np.inf)
    if costs.any():
        sample_idx = (costs / -np.log(uniforms)).argmax()
        sample = [
            -np.log(uniforms[sample_idx]) / costs[sample_idx],
            *points[sample_idx],
        ]
    cluster_sums = [np.bincount(labels, values, len(centres)) for values in point_stats]
    return np.column_stack([*cluster_sums, np.tile(sample, (len(centres), 1))])
