"""Groups near-duplicate documents using MinHash LSH, odd sketch filtering and exact verification.

Only connected components are needed, so the pairs within a bucket are never fully enumerated:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket member is compared with the bucket's leader, the member with the most collisions
   overall. This connects nearly all duplicates at a cost linear in the bucket size.
3. Members of buckets that still span multiple components are resolved by prefix filtering (Xiao
   et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), which has no false
   negatives. Two documents are compared only if enough shingles follow a shared one, in order of
   increasing frequency, to meet the threshold. This keeps boilerplate and clusters of documents
   just below the threshold from generating candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    xxhash64,
)

from chartstats.functions.sql import exprs
from chartstats.llm.frames import to_valid_text, with_struct_fields
from chartstats.llm.minhash import MinHash
from chartstats.operators.components import connected_components
from chartstats.operators.joins import join_lookup, join_salted
from chartstats.workspace import (
    Materialized,
    checkpoint,
    materialize,
    checkpoint_to_parquet,
)

# Documents that share a shingle are joined in blocks of about this size, spread across tasks.
_BLOCK_MEMBERS = 256

# Number of top candidates to verify first per document, when the average count exceeds this.
_LIKELIEST = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    scheme: MinHash = MinHash(),
) -> DataFrame:
    """Returns the id, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Texts are split on ASCII whitespace, and A-Z are lowercased. Each document is represented by
    the 64-bit hashes of its distinct shingles; a text shorter than the shingle size yields one
    shingle. Documents are linked if their exact Jaccard similarity meets the threshold.
    ``component_id`` is the lowest id in the connected component, and that document is ``kept``.

    Null texts and texts with no words are never linked. Rows that share an id are treated as one
    document, linked through any of their texts, and are all returned. Rows with a null id are never
    linked and always kept. Other columns are ignored, and empty input produces no rows.
    """
    texts = docs.select(col(id_column).alias("id"), to_valid_text(text).alias("text"))
    sketches = checkpoint_to_parquet(
        with_struct_fields(texts, scheme.sketch(col("text"))).drop("text")
    )
    canonical_ids = materialize(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(*exprs("min(id) AS original", "max(id) AS last"))
        .filter("original < last")
        .drop("last")
    )
    with_canonical_id = join_lookup(
        sketches.filter("size > 0"), canonical_ids, ["digest"], "left"
    )
    exact_duplicates = with_canonical_id.filter("id != original").select(
        "id", "original"
    )
    components = _CandidateLinker(
        with_canonical_id.filter("id = coalesce(original, id)"), texts, scheme
    ).roots(exact_duplicates)
    return _with_component(sketches.select("id", "size"), components).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
    )


class _CandidateLinker:
    """Links near duplicates among the documents that share an LSH bucket with another document."""

    def __init__(self, sketches: DataFrame, texts: DataFrame, scheme: MinHash) -> None:
        self._scheme = scheme
        doc_buckets = sketches.select("id", explode("buckets").alias("bucket"))
        shared_buckets = materialize(
            doc_buckets.groupBy("bucket").count().filter("count > 1")
        )
        self._suspects = materialize(
            join_lookup(doc_buckets, shared_buckets, ["bucket"])
            .groupBy("id")
            .agg(*exprs("sum(count) AS collisions", "collect_set(bucket) AS buckets"))
            .join(sketches.select("id", "sketch"), "id")
            .distinct()
        )
        self._members = self._suspects.rows.withColumn("bucket", explode("buckets"))
        candidate_ids = self._suspects.bounding(self._suspects.rows.select("id"))
        self._texts = checkpoint(
            join_lookup(texts, candidate_ids, ["id"], "semi").distinct()
        )

    def roots(self, known_edges: DataFrame) -> Materialized:
        """Maps each ``id`` to its ``component``, omitting the lowest id in each component."""
        components = _compute_components(
            self._confirmed(self._pairs_with_leaders()).union(known_edges)
        )
        unresolved = self._unsettled(components)
        if not unresolved.n_rows:
            return components
        pairs = self._pairs_across(self._prefixes(unresolved))
        if pairs.n_rows > _LIKELIEST * unresolved.n_rows:
            # Verify the top pairs first: merging their components lets us skip most of the rest.
            rank_window = Window.partitionBy("id").orderBy(desc("estimate"), "other")
            is_top_candidate = row_number().over(rank_window) <= _LIKELIEST
            flagged_pairs = checkpoint(
                pairs.rows.withColumn("is_likely", is_top_candidate)
            )
            components = self._joined(components, flagged_pairs.filter("is_likely"))
            return self._joined(components, flagged_pairs.filter("NOT is_likely"))
        return self._joined(components, pairs.rows)

    def _pairs_with_leaders(self) -> Materialized:
        leader_sql = (
            "min(struct(-collisions, id AS other, sketch AS other_sketch)) AS leader"
        )
        leaders = self._members.groupBy("bucket").agg(expr(leader_sql))
        leaders = leaders.select("bucket", "leader.other", "leader.other_sketch")
        return self._screened(
            join_lookup(self._members, materialize(leaders), ["bucket"])
        )

    def _screened(self, candidates: DataFrame) -> Materialized:
        """Returns the distinct pairs whose odd sketch estimate warrants exact verification."""
        estimate = self._scheme.estimate("sketch", "other_sketch")
        return materialize(
            candidates.filter("id != other")
            .select("id", "other", estimate.alias("estimate"))
            .filter(col("estimate") >= self._scheme.least_estimate())
            .distinct()
        )

    def _confirmed(self, pairs: Materialized) -> DataFrame:
        """Returns the pairs that pass exact verification. The ``other`` join key may be skewed."""
        texts = self._texts
        if pairs.is_small:
            required_ids = pairs.rows.selectExpr("explode(array(id, other)) AS id")
            texts = texts.join(broadcast(required_ids), "id", "semi")
        return (
            join_salted(pairs.rows, texts.toDF("other", "other_text"), ["other"])
            .join(texts, "id")
            .filter(self._scheme.is_link(col("text"), col("other_text")))
            .drop("text", "other_text", "estimate")
        )

    def _unsettled(self, components: Materialized) -> Materialized:
        """Returns the members of buckets that span multiple components."""
        members = _with_component(self._members.select("bucket", "id"), components)
        unresolved_buckets = (
            members.groupBy("bucket")
            .agg(_has_multiple_components())
            .filter("is_contested")
        )
        unresolved = join_lookup(members, materialize(unresolved_buckets), ["bucket"])
        return materialize(unresolved.select("id", "component").distinct())

    def _prefixes(self, unresolved: Materialized) -> DataFrame:
        """Returns the shingles that could be the rarest a text shares with another component.

        ``n_left`` counts that shingle and the more frequent ones, an upper bound on the overlap.
        """
        shingle_sets = checkpoint(
            self._texts.join(unresolved.broadcast_if_small(), "id").select(
                "id",
                "component",
                xxhash64("text").alias("version"),
                self._scheme.shingles(col("text")).alias("shingles"),
            )
        )
        doc_shingles = shingle_sets.selectExpr(
            "*", "bigint(size(shingles)) AS size"
        ).selectExpr("* EXCEPT (shingles)", "explode(shingles) AS shingle")
        shared_shingles = checkpoint(
            doc_shingles.groupBy("shingle")
            .agg(_has_multiple_components(), count("*").alias("count"))
            .filter("is_contested")
        )
        return checkpoint(
            join_salted(
                doc_shingles, shared_shingles, ["shingle"], counts=shared_shingles
            )
            .groupBy("id", "component", "version", "size")
            .agg(
                expr(
                    "sort_array(collect_list(struct(count, shingle))).shingle AS by_rarity"
                )
            )
            .selectExpr("*", "size(by_rarity) AS n_shared")
            .selectExpr(
                "* EXCEPT (by_rarity)", "posexplode(by_rarity) AS (place, shingle)"
            )
            .selectExpr(
                "id",
                "component",
                "size",
                "shingle",
                "bigint(n_shared - place) AS n_left",
            )
            .filter(self._scheme.suffices("n_left", "size", "n_left"))
        )

    def _pairs_across(self, prefixes: DataFrame) -> Materialized:
        """Returns the cross-component candidate pairs that pass the prefix and sketch filters.

        For each shingle, the largest component is excluded from the probe side of the join.
        """
        shingle_stats = materialize(
            prefixes.groupBy("shingle", "component")
            .agg(*exprs("count(*) AS n", "min(size) AS smallest"))
            .groupBy("shingle")
            .agg(
                _has_multiple_components(),
                *exprs(
                    f"ceil(sum(n) / {_BLOCK_MEMBERS}) AS n_blocks",
                    "max_by(component, n) AS largest",
                    "min(smallest) AS smallest",
                ),
            )
            .filter("is_contested")
        )
        sketches = self._suspects.bounding(self._suspects.rows.select("id", "sketch"))
        postings = (
            join_lookup(prefixes, shingle_stats, ["shingle"])
            .filter(self._scheme.suffices("n_left", "size", "smallest"))
            .join(sketches.broadcast_if_small(), "id")
        )
        probe_side = postings.filter("component != largest").selectExpr(
            "*", "explode(sequence(0, n_blocks - 1)) AS block"
        )
        index_side = postings.selectExpr(
            "shingle",
            "pmod(xxhash64(id), n_blocks) AS block",
            "id AS other",
            *(
                f"{name} AS other_{name}"
                for name in ("component", "size", "n_left", "sketch")
            ),
        )
        return self._screened(
            probe_side.join(index_side.hint("shuffle_merge"), ["shingle", "block"])
            .filter("other_component = largest OR other_component < component")
            .filter(
                self._scheme.suffices(
                    "least(n_left, other_n_left)", "size", "other_size"
                )
            )
        )

    def _joined(self, components: Materialized, pairs: DataFrame) -> Materialized:
        """Verifies ``pairs`` and merges linked components, skipping already connected pairs."""
        labelled_pairs = _with_component(pairs.select("id", "other"), components)
        cross_component_pairs = materialize(
            _with_component(
                labelled_pairs, components, "other", "other_component"
            ).filter("component != other_component")
        )
        if not cross_component_pairs.n_rows:
            return components
        merges = _compute_components(
            self._confirmed(cross_component_pairs).select(
                "component", "other_component"
            )
        )
        relabelled = _with_component(
            components.rows, merges, "component", "merged"
        ).select("id", "merged")
        return materialize(merges.rows.union(relabelled))


def _has_multiple_components() -> Column:
    return expr("min(component) < max(component) AS is_contested")


def _compute_components(edges: DataFrame) -> Materialized:
    return materialize(
        connected_components(edges, *edges.columns).toDF("id", "component")
    )


def _with_component(
    rows: DataFrame, components: Materialized, key: str = "id", name: str = "component"
) -> DataFrame:
    lookup = components.bounding(components.rows.toDF(key, name))
    return join_lookup(rows, lookup, [key], "left").withColumn(
        name, coalesce(name, key)
    )
