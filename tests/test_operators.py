"""Test the large-scale operators against plain Python references, using skewed data."""

import random
from collections import Counter, defaultdict
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from chartstats import workspace
from chartstats.operators import cooccurrence, neighbours, sampling
from chartstats.operators.components import connected_components
from chartstats.operators.joins import join_lookup
from chartstats.operators.neighbours import nearest_neighbours
from chartstats.operators.ordering import running_totals, sort_and_number, top_per_group
from chartstats.operators.sampling import sample_per_group
from chartstats.workspace import collect_at_most, create_local_df, materialize
from tests.helpers import session_settings, collect_sorted_tuples


def max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of the rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id % 50 END AS key"
    return spark.range(4000, numPartitions=40).selectExpr("id", key_expr)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_totals(spark, either_plan, within):
    rows = [(max(i % 6 - 3, 0), i, i % 7) for i in range(300)]
    table = materialize(create_local_df(spark, rows[::-1], "key INT, id INT, w INT"))
    actual = running_totals(table, ["id"], ["w"], within).collect()
    assert len(actual) == len(rows)
    for key, row_id, _, prefix_sum, total in actual:
        group = [(i, w) for k, i, w in rows if k == key or not within]
        assert (prefix_sum, total) == (
            sum(w for i, w in group if i < row_id),
            sum(w for _, w in group),
        )


def test_sort_spreads_duplicate_rows_across_partitions(skewed, as_if_large):
    numbered_df = sort_and_number(skewed.select("key"), ["key"])
    keys = sorted(
        (row.key for row in skewed.collect()),
        key=lambda key: -1 if key is None else key,
    )
    assert sorted(collect_sorted_tuples(numbered_df, "pos", "key")) == list(
        enumerate(keys)
    )
    assert max_partition_fraction(numbered_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_plan, how):
    lookup_df = spark.range(40).selectExpr("id div 2 AS key", "id AS value")
    joined_df = join_lookup(skewed, materialize(lookup_df), ["key"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup = materialize(spark.range(50).selectExpr("id AS key"))
    assert (
        max_partition_fraction(join_lookup(skewed.filter("key = 0"), lookup, ["key"]))
        < 0.5
    )


def test_top_per_group(skewed):
    top_df = top_per_group(
        skewed.filter("key IN (0, 3)"), ["key"], [desc("id")], 2, "id"
    )
    expected = [(0, 1, 3998), (0, 2, 3996), (3, 1, 3953), (3, 2, 3903)]
    assert collect_sorted_tuples(top_df, "key", "place", "id") == expected


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(-4850, 150), 5000)
    edges = [*zip(chain, chain[1:]), *((999, i) for i in range(900, 960)), (500, 500)]
    actual_df = connected_components(
        create_local_df(spark, edges, "a BIGINT, b BIGINT"), "a", "b"
    )
    expected = dict.fromkeys(range(-4849, 150), -4850) | dict.fromkeys(
        [*range(901, 960), 999], 900
    )
    assert sorted(collect_sorted_tuples(actual_df)) == sorted(expected.items())


def test_connected_components_without_broadcasts(spark, as_if_large):
    edges_df = create_local_df(spark, [(3, 1), (3, 2), (9, 8)], "a BIGINT, b BIGINT")
    assert collect_sorted_tuples(connected_components(edges_df, "a", "b")) == [
        (2, 1),
        (3, 1),
        (9, 8),
    ]


def test_gram_matrix_with_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "_CELLS_PER_BLOCK", 50)
    monkeypatch.setattr(cooccurrence, "_MAX_DENSE_ENTRIES", 60)
    rng = random.Random(0)
    rows = [
        {f"c{c}": rng.randint(1, 4) for c in rng.sample(range(20), i % 12)}
        for i in range(40)
    ]
    expected = Counter()
    for row in rows:
        for a, b in product(row, row):
            expected[a, b] += row[a] * row[b]
    cells = [
        (i, column, weight)
        for i, row in enumerate(rows)
        for column, weight in row.items()
    ]
    table = materialize(create_local_df(spark, cells, "r INT, c STRING, w INT"))
    actual = cooccurrence.gram_matrix(table, "r", "c", "w").collect()
    assert {(a, b): value for a, b, value in actual} == expected


@pytest.mark.parametrize(
    ("n_points", "cell_size"), [(1, 64), (4, 64), (900, 64), (900, 5000)]
)
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, n_points, cell_size):
    monkeypatch.setattr(neighbours, "_SAMPLE_PER_TASK", 100)
    # A coarse grid produces many ties. A third of the points are identical, and one is an outlier.
    points = np.random.default_rng(0).integers(0, 12, (n_points, 3)).astype(float)
    points[::3], points[-1] = 4, 1e6
    keys = [f"p{i:04}" for i in range(n_points)]
    schema = "key STRING, x DOUBLE, y DOUBLE, z DOUBLE"
    points_df = create_local_df(
        spark, [(key, *point) for key, point in zip(keys, points)], schema
    )

    expected = []
    for query_idx, distances in enumerate(
        np.linalg.norm(points[:, None] - points, axis=2)
    ):
        nearest = [i for i in np.argsort(distances, kind="stable") if i != query_idx][
            :5
        ]
        expected += [
            (keys[query_idx], rank, keys[i], distances[i])
            for rank, i in enumerate(nearest, 1)
        ]
    actual_df = nearest_neighbours(points_df, "key", ["x", "y", "z"], 5, cell_size)
    assert sorted(collect_sorted_tuples(actual_df)) == expected


def test_sampling_with_duplicates_is_uniform_and_deterministic(spark, monkeypatch):
    # Each of the 300 groups has 30 duplicates of one row and 70 distinct rows.
    df = spark.range(30_000).selectExpr(
        "id div 100 AS key",
        "if(id % 100 < 30, -1 - id div 100, id) AS row_id",
        "id AS copy",
    )
    sample = collect_sorted_tuples(sample_per_group(df, "key", ["row_id", "copy"], 10))
    # Without oversampling, half the groups get too few candidates. The sample must not change.
    monkeypatch.setattr(sampling, "_SPARE_DEVIATIONS", 0)
    assert sample == collect_sorted_tuples(
        sample_per_group(df.repartition(7), "key", ["row_id", "copy"], 10)
    )
    assert set(Counter(key for key, *_ in sample).values()) == {10}

    duplicate_counts = defaultdict(int)
    for key, row_id, *_ in sample:
        duplicate_counts[key] += row_id < 0
    # Hypergeometric mean and variance for 10 draws from 100 rows, 30 of which are duplicates.
    assert np.mean(list(duplicate_counts.values())) == pytest.approx(3, abs=0.3)
    assert np.var(list(duplicate_counts.values())) == pytest.approx(1.91, abs=0.5)


def test_materialize_metrics_count_each_row_once(skewed):
    table = materialize(skewed.groupBy("key").count(), "sum(count) AS n_counted")
    assert (table.n_rows, table.totals.n_counted) == (table.rows.count(), 4000)


def test_size_estimate_includes_string_bytes(spark):
    with session_settings(spark, {workspace.SMALL_TABLE_SETTING: "1000"}):
        assert materialize(spark.range(10)).is_small
        assert not materialize(spark.range(1000)).is_small
        assert not materialize(
            spark.range(1).selectExpr("repeat('x', 2000) AS text")
        ).is_small


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    cluster_session = Mock()
    cluster_session.sparkContext.master = master
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)

    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert workspace.resolve_output_dir(cluster_session).startswith("hdfs:///shared/")
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_local_session_gets_default_checkpoint_dir():
    local_session = Mock()
    local_session.sparkContext.master = "local[2]"
    local_session.sparkContext.getCheckpointDir.return_value = None
    local_session.conf.get.return_value = None
    shared_dir = workspace.get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
