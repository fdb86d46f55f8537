"""Connected components of a graph given as an edge list.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The number of iterations grows logarithmically with path length, and the
number of edges never increases.
"""

from pyspark.sql import DataFrame

from chartstats.functions.sql import exprs
from chartstats.operators.joins import join_lookup
from chartstats.workspace import checkpoint, materialize, checkpoint_to_parquet


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no output row of their own.
    """
    current_edges = checkpoint(_canonicalize_edges(edges, src, dst))
    while True:
        symmetric_edges = current_edges.selectExpr(
            "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
        )
        # Converged on a star forest: each node is smaller than all its neighbours or has degree 1.
        node_stats = materialize(
            symmetric_edges.groupBy("node").agg(
                *exprs("least(node, min(other)) AS lowest", "count(*) AS degree")
            ),
            "count_if(lowest < node AND degree > 1) AS n_unsettled",
        )
        if not node_stats.totals.n_unsettled:
            return current_edges.selectExpr("high AS node", "low AS root")

        large_star_edges = join_lookup(
            current_edges.withColumnRenamed("low", "node"), node_stats, ["node"]
        )
        current_edges = checkpoint_to_parquet(
            _small_star(
                checkpoint(_canonicalize_edges(large_star_edges, "high", "lowest"))
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its smallest neighbour."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(*exprs("min(low) AS lowest"))
    )
    return _canonicalize_edges(
        join_lookup(edges, min_neighbours, ["high"]),
        "if(low = lowest, high, low)",
        "lowest",
    )


def _canonicalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    oriented_edges = edges.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    return oriented_edges.filter("high > low").distinct()
