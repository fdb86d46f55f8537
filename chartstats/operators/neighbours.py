"""Exact k-nearest-neighbour search for every point in a low-dimensional space.

A k-d tree built from a sample partitions the space into cells with similar point counts. Each point
is first queried against its own cell. The k-th distance found there is an upper bound on the
distance to its true neighbours, so only other cells within that radius need to be searched.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData

from chartstats.functions.sql import double_literal, exprs
from chartstats.operators.joins import join_lookup
from chartstats.operators.ordering import top_per_group
from chartstats.operators.sampling import uniform
from chartstats.workspace import Materialized, checkpoint, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLE_PER_CELL = 32
_SAMPLE_PER_TASK = 1_000_000
_POINTS_PER_BOX = 128
_POINTS_PER_TASK = 200_000


def nearest_neighbours(
    points: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int,
    points_per_cell: int = 4096,
) -> DataFrame:
    """Return each point's ``k`` nearest other points as ``place``, ``neighbour`` and ``distance``.

    ``key`` must be a string column, and ties are broken by the lower key. ``points`` is read twice,
    so pass a checkpoint.
    """
    # Among points with identical coordinates, only the k + 1 lowest keys can be returned as
    # neighbours, and a single query covers all of them.
    candidates = materialize(
        top_per_group(points, columns, [key], k + 1, key).selectExpr(
            f"{key} AS id", "place = 1 AS is_query", *columns
        )
    )
    tree = _build_kd_tree(candidates, list(columns), points_per_cell)
    nearest = materialize(_search_cells(candidates, list(columns), tree, k + 1))
    neighbours_expr = f"slice(filter(nearest, found -> found.id != {key}), 1, {k})"
    return (
        join_lookup(points, nearest, columns)
        .selectExpr(key, f"posexplode({neighbours_expr}) AS (rank, found)")
        .selectExpr(key, "rank + 1 AS place", "found.id AS neighbour", "found.distance")
    )


def _build_kd_tree(
    candidates: Materialized, columns: list[str], points_per_cell: int
) -> "KdTree":
    """Split cells in parallel, at increasing sample rates, until they reach the target size."""
    sc = candidates.rows.sparkSession.sparkContext
    coord_schema = ", ".join(f"{name} DOUBLE" for name in columns)

    def split_cell(cell: pd.DataFrame) -> pd.DataFrame:
        subtree = KdTree.grow(cell[columns].to_numpy(), _SAMPLE_PER_CELL)
        return pd.DataFrame([(cell["cell"].iloc[0], *subtree)])

    def assign_cells(batches):
        for batch in batches:
            yield batch.assign(
                cell=KdTree(*broadcast_tree.value).locate(batch[columns].to_numpy())
            )

    tree = KdTree.grow(np.zeros((0, len(columns))), _SAMPLE_PER_CELL)
    sample_rate = 0
    target_rate = _SAMPLE_PER_CELL / points_per_cell
    while sample_rate < target_rate:
        cell_size = (
            _SAMPLE_PER_CELL / sample_rate if sample_rate else max(candidates.n_rows, 1)
        )
        sample_rate, broadcast_tree = min(
            target_rate, _SAMPLE_PER_TASK / cell_size
        ), sc.broadcast(tuple(tree))
        subtrees = (
            candidates.rows.where(f"{uniform('id')} < {double_literal(sample_rate)}")
            .select(*columns)
            .mapInPandas(assign_cells, f"{coord_schema}, cell BIGINT")
            .groupBy("cell")
            .applyInPandas(
                split_cell, "cell LONG, a ARRAY<LONG>, c ARRAY<DOUBLE>, l ARRAY<LONG>"
            )
        )
        tree = tree.graft(
            {row[0]: KdTree(*map(np.array, row[1:])) for row in subtrees.collect()}
        )
    return tree


def _search_cells(
    candidates: Materialized, columns: list[str], tree: "KdTree", k: int
) -> DataFrame:
    """Find the k ``nearest`` candidates to each location, including those at the location itself."""
    sc = candidates.rows.sparkSession.sparkContext
    broadcast_tree = sc.broadcast(tuple(tree))
    coord_schema = ", ".join(f"{name} DOUBLE" for name in columns)
    result_schema = f"{coord_schema}, distance ARRAY<DOUBLE>, id ARRAY<STRING>"

    def assign_cells(batches):
        for batch in batches:
            yield batch.assign(
                cell=KdTree(*broadcast_tree.value).locate(batch[columns].to_numpy())
            )

    def search_cell(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id")
        radii = queries["radius"].to_numpy() if "radius" in queries else None
        query_idx, point_idx, distances = _find_k_nearest(
            queries[columns].to_numpy(), cell[columns].to_numpy(), k, radii
        )
        return queries[columns].assign(
            distance=_group_into_lists(distances, query_idx, len(queries)),
            id=_group_into_lists(
                cell["id"].to_numpy()[point_idx], query_idx, len(queries)
            ),
        )

    def search_own_cell(cell: pd.DataFrame) -> pd.DataFrame:
        results = search_cell(cell[cell["is_query"]], cell)
        radii = np.array(
            [
                distances[-1] if len(distances) == k else np.inf
                for distances in results["distance"]
            ]
        )
        query_idx, cell_ids = KdTree(*broadcast_tree.value).reach(
            results[columns].to_numpy(), radii
        )
        is_other_cell = cell_ids != cell["cell"].iloc[0]
        return results.assign(
            radius=radii,
            visits=_group_into_lists(
                cell_ids[is_other_cell], query_idx[is_other_cell], len(results)
            ),
        )

    def group_by_cell(df: DataFrame) -> GroupedData:
        # The search is expensive relative to its input size, so size partitions by point count.
        n_partitions = max(sc.defaultParallelism, candidates.n_rows // _POINTS_PER_TASK)
        return df.repartition(n_partitions, "cell").groupBy("cell")

    cell_schema = f"id STRING, is_query BOOLEAN, {coord_schema}, cell BIGINT"
    cell_points = checkpoint(candidates.rows.mapInPandas(assign_cells, cell_schema))
    own_cell_results = checkpoint(
        group_by_cell(cell_points).applyInPandas(
            search_own_cell, f"{result_schema}, radius DOUBLE, visits ARRAY<BIGINT>"
        )
    )
    cross_cell_queries = own_cell_results.selectExpr(
        *columns, "radius", "explode(visits) AS cell"
    )
    cogrouped = group_by_cell(cross_cell_queries).cogroup(group_by_cell(cell_points))
    top_k_expr = (
        f"slice(sort_array(flatten(collect_list(arrays_zip(distance, id)))), 1, {k})"
    )
    return (
        own_cell_results.drop("radius", "visits")
        .unionByName(cogrouped.applyInPandas(search_cell, result_schema))
        .groupBy(*columns)
        .agg(*exprs(f"{top_k_expr} AS nearest"))
    )


class KdTree(NamedTuple):
    """A k-d tree stored as parallel arrays with one entry per node.

    Node i routes points below ``cuts[i]`` on ``axes[i]`` to child ``lower[i]``, and all others to
    child ``lower[i] + 1``. A node whose ``lower`` is 0 is a leaf cell.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lower: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, cell_size: int) -> "KdTree":
        """Split at the widest axis's median until each cell has at most ``cell_size`` points."""
        subsets, nodes = [points], []
        while len(nodes) < len(subsets):
            subset, subsets[len(nodes)] = subsets[len(nodes)], None
            if len(subset) <= cell_size or not np.ptp(subset, axis=0).any():
                nodes.append((0, 0.0, 0))
                continue
            sorted_coords = np.sort(subset, axis=0)
            # Choose the axis by interquartile range so that an outlier cannot cause a poor split.
            q1_idx = len(subset) // 4
            axis = np.lexsort(
                (
                    sorted_coords[-1] - sorted_coords[0],
                    sorted_coords[~q1_idx] - sorted_coords[q1_idx],
                )
            )[-1]
            split_indices = np.flatnonzero(np.diff(sorted_coords[:, axis])) + 1
            threshold = sorted_coords[
                split_indices[np.abs(split_indices - len(subset) / 2).argmin()], axis
            ]
            nodes.append((axis, threshold, len(subsets)))
            subsets += [
                subset[subset[:, axis] < threshold],
                subset[subset[:, axis] >= threshold],
            ]
        return cls(*map(np.array, zip(*nodes)))

    def graft(self, subtrees: dict[int, "KdTree"]) -> "KdTree":
        """Return a copy of this tree with the given leaf cells replaced by their subtrees."""
        trees = [self]
        roots = []
        n_nodes = len(self.lower)
        for _, (axes, cuts, lower) in sorted(subtrees.items()):
            trees.append((axes, cuts, np.where(lower > 0, lower + n_nodes, 0)))
            roots.append(n_nodes)
            n_nodes += len(lower)
        merged_tree = KdTree(*map(np.concatenate, zip(*trees)))
        for values in merged_tree:
            values[sorted(subtrees)] = values[roots]
        return merged_tree

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each point."""
        nodes = np.zeros(len(points), dtype=int)
        while (active_idx := np.flatnonzero(self.lower[nodes])).size:
            current = nodes[active_idx]
            nodes[active_idx] = self.lower[current] + (
                points[active_idx, self.axes[current]] >= self.cuts[current]
            )
        return nodes

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) pairs for cells within each point's radius, in point order."""
        point_idx = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=int)
        cell_offsets = np.zeros(points.shape)
        while (is_internal := self.lower[nodes] > 0).any():
            parent = np.repeat(np.arange(len(nodes)), 1 + is_internal)
            is_far_child = np.diff(parent, prepend=-1) == 0
            point_idx = point_idx[parent]
            current = nodes[parent]
            cell_offsets = cell_offsets[parent]
            split_offsets = points[point_idx, self.axes[current]] - self.cuts[current]
            nodes = np.where(
                is_internal[parent],
                self.lower[current] + ((split_offsets >= 0) ^ is_far_child),
                current,
            )
            cell_offsets[is_far_child, self.axes[current[is_far_child]]] = (
                split_offsets[is_far_child]
            )
            in_radius = np.linalg.norm(cell_offsets, axis=1) <= radii[point_idx] * (
                1 + 1e-9
            )
            point_idx = point_idx[in_radius]
            nodes = nodes[in_radius]
            cell_offsets = cell_offsets[in_radius]
        return point_idx, nodes


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int, radii: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's k nearest points within its radius.

    Returns query indices, point indices and distances. A local k-d tree subdivides the cell's
    points to avoid a quadratic search in large cells.
    """
    tree = KdTree.grow(points, _POINTS_PER_BOX)
    points_by_leaf = pd.RangeIndex(len(points)).groupby(tree.locate(points))

    def search_leaves(
        query_idx: np.ndarray, leaves: np.ndarray, max_distances: np.ndarray
    ) -> list[np.ndarray]:
        matches = [(query_idx[:0], query_idx[:0], max_distances[:0])]
        for leaf, leaf_query_idx in pd.Index(query_idx).groupby(leaves).items():
            leaf_query_idx = leaf_query_idx.to_numpy()
            leaf_point_idx = points_by_leaf[leaf].to_numpy()
            coords_by_axis = zip(queries[leaf_query_idx].T, points[leaf_point_idx].T)
            distances = np.sqrt(
                sum(np.subtract.outer(a, b) ** 2 for a, b in coords_by_axis)
            )
            kth_distances = np.sort(distances, axis=1)[
                :, min(k, len(leaf_point_idx)) - 1
            ]
            row, column = np.nonzero(
                distances
                <= np.minimum(kth_distances, max_distances[leaf_query_idx])[:, None]
            )
            matches.append(
                (leaf_query_idx[row], leaf_point_idx[column], distances[row, column])
            )
        query_idx, point_idx, distances = map(np.concatenate, zip(*matches))
        order = np.lexsort((point_idx, distances, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        return [values[order[rank < k]] for values in (query_idx, point_idx, distances)]

    if radii is None:
        radii = np.full(len(queries), np.inf)
        query_idx, _, distances = search_leaves(
            np.arange(len(queries)), tree.locate(queries), radii
        )
        n_found = np.bincount(query_idx, minlength=len(queries))
        radii = np.where(n_found == k, distances[n_found.cumsum() - 1], np.inf)
    return tuple(search_leaves(*tree.reach(queries, radii), radii))


def _group_into_lists(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Split ``values`` into one array per group. The input must be sorted by group ID."""
    bounds = np.searchsorted(group_ids, np.arange(n_groups + 1))
    groups = (values[start:end] for start, end in zip(bounds, bounds[1:]))
    return np.fromiter(groups, dtype=object, count=n_groups)
