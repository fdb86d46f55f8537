"""Score texts with a word-level probabilistic suffix tree.

Follows Ron, Singer and Tishby, "The Power of Amnesia" (1996). A context is retained if it is
frequent and its next-word distribution diverges from that of its shorter suffix. Each token is then
predicted by the longest retained suffix of the preceding text.

The context tree is bounded by ``min_share`` and is broadcast. The next-word counts grow with the
corpus, so they stay in a table. Sharding it by next word lets a single shard smooth a word's
probability along a whole backoff path. Tokens are shuffled to their word's shard for scoring. To
handle skew, shards with frequent words are salted into several shuffle keys, called lanes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from chartstats.functions.sql import exprs, sum_exprs
from chartstats.llm.arrays import (
    factorize,
    lengths_to_offsets,
    run_offsets,
    struct_array,
)
from chartstats.llm.contexts import (
    BLOCK_BYTES,
    ROOT,
    ContextTree,
    Tokens,
    find_frequent_contexts,
)
from chartstats.llm.followers import FollowerLookup, Followers
from chartstats.llm.frames import (
    map_batches,
    broadcast_model,
    get_shuffle_partitions,
    to_valid_text,
)
from chartstats.llm.texts import chunk_slices
from chartstats.workspace import checkpoint

# Use at least this many shards, even for a small corpus, to balance uneven shards across tasks.
_MIN_SHARDS = 64

# Partial scores are shuffled as fixed-point integers, so their sum is independent of order.
_FIXED_POINT_SCALE = 1 << 30

_NULL_ID = -(1 << 63)
_PACKED_SCHEMA = "lane bigint, entries binary"
_CONTEXT_STATS_COLUMNS = ("n", "n_distinct", "n_once", "log_ratio")


@dataclass(frozen=True)
class _Lanes:
    """Hash-partitions words into salted shards. The lanes of shard s start at ``offsets[s]``."""

    offsets: np.ndarray

    @staticmethod
    def plan(tree: ContextTree, counts: np.ndarray, tokens_per_shard: int) -> "_Lanes":
        n_shards = max(_MIN_SHARDS, int(counts[ROOT]) // tokens_per_shard)
        is_unigram = tree.depths == 1
        shards = (tree.hashes[is_unigram] % n_shards).view(np.int64)
        shares = np.bincount(shards, counts[is_unigram], n_shards) / max(
            counts[ROOT], 1
        )
        return _Lanes(
            lengths_to_offsets(np.ceil(shares * n_shards).astype(int).clip(1))
        )

    def shard_of(self, lane: int) -> int:
        return int(np.searchsorted(self.offsets, lane, "right")) - 1

    def deal(self, entries: Followers) -> pa.RecordBatch:
        """Pack one row per shard, salted by partition id so that retries pick the same lane."""
        words, word_ids = factorize(entries.words)
        shards = (words % (len(self.offsets) - 1)).view(np.int64)
        word_ranks = np.argsort(np.lexsort((words, shards)))
        order = np.argsort(word_ranks[word_ids] << 32 | entries.nodes)
        entries, shards = entries[order], shards[word_ids[order]]
        bounds = run_offsets(shards)
        shards = shards[bounds[:-1]]
        salt = TaskContext.get().partitionId()
        lanes = self.offsets[shards] + salt % np.diff(self.offsets)[shards]
        packed = [entries[start:end].pack() for start, end in zip(bounds, bounds[1:])]
        return pa.record_batch(
            {"lane": lanes, "entries": pa.array(packed, pa.binary())}
        )


@dataclass(frozen=True)
class _States:
    """Retained contexts with each node's table id (``numbers``), token and distinct word counts."""

    tree: ContextTree
    numbers: np.ndarray
    n: np.ndarray
    n_distinct: np.ndarray
    lanes: _Lanes


@dataclass(frozen=True)
class SuffixTreeModel:
    """The retained contexts and their table of next-word counts."""

    states: _States
    followers: DataFrame

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.states.n[ROOT])

    @property
    def n_contexts(self) -> int:
        """The number of retained contexts, excluding the empty context."""
        return len(self.states.tree) - 1


def train_suffix_tree(
    docs: DataFrame,
    text_column: str = "text",
    max_depth: int = 3,
    min_share: float = 2e-5,
    min_count: int = 5,
    min_gain: float = 5.0,
    tokens_per_shard: int = 1 << 21,
) -> SuffixTreeModel:
    """Train on all tokens in ``docs``: ASCII-lowercased words plus an end token for each text.

    A context of up to ``max_depth`` tokens is a candidate if it precedes at least ``min_count``
    tokens and ``min_share`` of all tokens. It is retained, with its suffixes, if its count times
    its Kullback-Leibler divergence from its suffix reaches ``min_gain`` nats. This uses a
    leave-one-out estimate, since with a large vocabulary the plug-in estimate accepts any context.
    Words and contexts are identified by 64-bit hashes.

    Null text is treated as empty and so has one token. Duplicate rows are counted each time. Empty
    input yields a model that assigns probability 1 to every token.
    """
    spark = docs.sparkSession
    texts = docs.select(to_valid_text(text_column).alias("text"))
    candidates, approx_counts = find_frequent_contexts(
        texts, max_depth, min_share, min_count
    )
    lanes = _Lanes.plan(candidates, approx_counts, tokens_per_shard)
    plan_bc = broadcast_model(spark, (candidates, lanes))
    stats_schema = ", ".join(f"{name}: double" for name in _CONTEXT_STATS_COLUMNS)
    partial_counts = map_batches(
        texts,
        lambda batches: _count_context_tokens(batches, *plan_bc.value),
        _PACKED_SCHEMA,
    )
    lane_counts = map_batches(
        _partition_and_sort_by_lane(partial_counts),
        lambda batches: _merge_lane_counts(batches, plan_bc.value[1]),
        _PACKED_SCHEMA,
    )
    shards = checkpoint(
        map_batches(
            _partition_and_sort_by_lane(lane_counts),
            lambda batches: _finalize_shards(batches, *plan_bc.value),
            f"{_PACKED_SCHEMA}, last_lane bigint, evidence array<struct<node: bigint, {stats_schema}>>",
        )
    )

    totals = (
        shards.selectExpr("inline(evidence)")
        .groupBy("node")
        .agg(*exprs(*sum_exprs(_CONTEXT_STATS_COLUMNS)))
    )
    nodes, *columns = (column.to_numpy() for column in totals.toArrow().columns)
    n, n_distinct, n_once, log_ratio = node_stats = np.zeros(
        (len(_CONTEXT_STATS_COLUMNS), len(candidates))
    )
    node_stats[:, nodes] = columns
    # Under leave-one-out, a word seen once gets only the backoff mass assigned to the suffix.
    gain = (
        log_ratio
        + (n - n_once) * np.log((n[candidates.parents] - 1).clip(1) / (n - 1).clip(1))
        + n_once * np.log(n_distinct.clip(1) / n.clip(1))
    )
    tree, retained_nodes = candidates.pruned(
        (n >= max(min_count, min_share * n[ROOT])) & (gain >= min_gain)
    )
    states = _States(
        tree, retained_nodes, n[retained_nodes], n_distinct[retained_nodes], lanes
    )
    return SuffixTreeModel(states, shards.drop("evidence"))


def score_texts(
    docs: DataFrame,
    model: SuffixTreeModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's integer id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text. With N training tokens and vocabulary
    size V, the unigram baseline and the empty context give a token seen c times the probability
    (c + 0.5) / (N + 0.5 (V + 1)). Other contexts use absolute discounting: they subtract one from
    each observed word's count and redistribute that mass according to their suffix's distribution.
    ``n_known`` counts the tokens with c > 0.

    Null text is treated as empty and so has one token. Rows that share an id, including a null id,
    form one document and their metrics are summed. Other columns are ignored, and empty input
    returns no rows.
    """
    states_bc = broadcast_model(docs.sparkSession, model.states)
    doc_ids = coalesce(col(id_column).cast("long"), lit(_NULL_ID))
    texts = docs.select(doc_ids.alias("id"), to_valid_text(text_column).alias("text"))
    tokens = map_batches(
        texts,
        lambda batches: _route_tokens_to_shards(batches, states_bc.value),
        _PACKED_SCHEMA,
    )
    replicated_shards = model.followers.selectExpr(
        "explode(sequence(lane, last_lane)) AS lane", "entries"
    )
    combined = replicated_shards.selectExpr("*", "false AS is_text").union(
        tokens.selectExpr("*", "true")
    )
    metric_columns = ("n_tokens", "n_known", "base_score", "score")
    return (
        map_batches(
            _partition_and_sort_by_lane(combined, "is_text"),
            lambda batches: _score_lanes(batches, states_bc.value),
            ", ".join(f"{name} bigint" for name in ("id", *metric_columns)),
        )
        .groupBy("id")
        .agg(*exprs(*sum_exprs(metric_columns)))
        .select(
            nullif("id", lit(_NULL_ID)).alias(id_column),
            *metric_columns[:2],
            *(
                (col(name) / -_FIXED_POINT_SCALE).alias(name)
                for name in metric_columns[2:]
            ),
        )
    )


def _partition_and_sort_by_lane(packed: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition and sort by lane. Unlike grouping, this lets a task stream a lane of any size."""
    n_partitions = get_shuffle_partitions(packed.sparkSession)
    return packed.repartition(n_partitions, "lane").sortWithinPartitions(
        "lane", *sort_columns
    )


def _group_sorted_entries(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[list, Iterator[bytes]]]:
    rows = (row for batch in batches for row in batch.to_struct_array())
    for key, group in groupby(rows, lambda row: [row[name].as_py() for name in keys]):
        yield key, (row["entries"].as_py() for row in group)


def _count_context_tokens(
    batches: Iterator[pa.RecordBatch], tree: ContextTree, lanes: _Lanes
) -> Iterator[pa.RecordBatch]:
    """Count each token at its longest candidate context only. Shorter ones are derived later."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], BLOCK_BYTES):
            tokens = Tokens(batch["text"][row_slice])
            nodes = tree.longest_suffixes(tokens)
            yield lanes.deal(
                Followers(tokens.hashes, nodes, np.ones_like(nodes)).summed()
            )


def _merge_lane_counts(
    batches: Iterator[pa.RecordBatch], lanes: _Lanes
) -> Iterator[pa.RecordBatch]:
    """Sum each lane's counts and re-key them to the first lane of their shard."""
    for (lane,), packed in _group_sorted_entries(batches, "lane"):
        first_lane = lanes.offsets[lanes.shard_of(lane)]
        yield pa.record_batch(
            {"lane": [first_lane], "entries": [Followers.total(packed).pack()]}
        )


def _finalize_shards(
    batches: Iterator[pa.RecordBatch], tree: ContextTree, lanes: _Lanes
) -> Iterator[pa.RecordBatch]:
    """Roll up each shard's counts to ancestor contexts and compute partial divergence stats."""
    for (lane,), packed in _group_sorted_entries(batches, "lane"):
        deepest_counts = Followers.total(packed)
        entry_idx, nodes = tree.with_ancestors(deepest_counts.nodes)
        counts = Followers(
            deepest_counts.words[entry_idx], nodes, deepest_counts.values[entry_idx]
        ).summed()
        # Discounting subtracts one from every non-root count, so those equal to 1 can be dropped.
        stored = counts[(counts.values > 1) | (counts.nodes == ROOT)]
        repeated = stored[stored.values > 1]
        lookup = FollowerLookup(stored)
        parent_counts = lookup.values_of(
            lookup.numbers_of(repeated.words), tree.parents[repeated.nodes]
        )
        log_ratios = repeated.values * np.log(
            (repeated.values - 1) / (parent_counts - 1)
        )
        context_stats = struct_array(
            node=np.arange(len(tree)),
            n=np.bincount(counts.nodes, counts.values, len(tree)),
            n_distinct=np.bincount(counts.nodes, counts.values > 0, len(tree)),
            n_once=np.bincount(counts.nodes, counts.values == 1, len(tree)),
            log_ratio=np.bincount(repeated.nodes, log_ratios, len(tree)).astype(float),
        ).take(np.unique(counts.nodes))
        yield pa.record_batch(
            {
                "lane": [lane],
                "entries": [stored.pack()],
                "last_lane": [lanes.offsets[lanes.shard_of(lane) + 1] - 1],
                "evidence": pa.ListArray.from_arrays(
                    [0, len(context_stats)], context_stats
                ),
            }
        )


def _route_tokens_to_shards(
    batches: Iterator[pa.RecordBatch], states: _States
) -> Iterator[pa.RecordBatch]:
    """Route each token, with its context node and document id, to its word's shard."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], BLOCK_BYTES):
            tokens = Tokens(batch["text"][row_slice])
            doc_ids = np.repeat(batch["id"][row_slice].to_numpy(), tokens.lengths)
            nodes = states.tree.longest_suffixes(tokens)
            yield states.lanes.deal(Followers(tokens.hashes, nodes, doc_ids))


def _score_lanes(
    batches: Iterator[pa.RecordBatch], states: _States
) -> Iterator[pa.RecordBatch]:
    loaded_lane = None
    for (lane, is_text), packed in _group_sorted_entries(batches, "lane", "is_text"):
        if lane != loaded_lane:
            shard_counts = Followers.concat(
                Followers.unpack_all([] if is_text else packed)
            )
            loaded_lane, lookup = lane, FollowerLookup(shard_counts)
        if is_text:
            yield from (
                _score_tokens(tokens, lookup, states)
                for tokens in Followers.unpack_all(packed)
            )


def _score_tokens(
    tokens: Followers, lookup: FollowerLookup, states: _States
) -> pa.RecordBatch:
    """Return partial sums per document, with scores as fixed-point negative log10 probabilities."""
    word_ids = lookup.numbers_of(tokens.words)
    unigram_counts = lookup.values_of(word_ids, ROOT)
    base_probs = (unigram_counts + 0.5) / (
        states.n[ROOT] + 0.5 * (states.n_distinct[ROOT] + 1)
    )
    discounted_probs = np.zeros(len(tokens))
    backoff_weights = np.ones(len(tokens))
    active_idx = np.flatnonzero(tokens.nodes != ROOT)
    nodes = tokens.nodes[active_idx]
    while len(active_idx):
        counts = lookup.values_of(word_ids[active_idx], states.numbers[nodes])
        discounted_probs[active_idx] += (
            backoff_weights[active_idx] * (counts - 1).clip(0) / states.n[nodes]
        )
        backoff_weights[active_idx] *= states.n_distinct[nodes] / states.n[nodes]
        nodes = states.tree.parents[nodes]
        active_idx = active_idx[nodes != ROOT]
        nodes = nodes[nodes != ROOT]

    doc_ids, doc_idx = factorize(tokens.values)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.rint(np.bincount(doc_idx, values)).astype(np.int64)

    return pa.record_batch(
        {
            "id": doc_ids,
            "n_tokens": np.bincount(doc_idx),
            "n_known": sum_by_document(unigram_counts > 0),
            "base_score": sum_by_document(np.log10(base_probs) * -_FIXED_POINT_SCALE),
            "score": sum_by_document(
                np.log10(discounted_probs + backoff_weights * base_probs)
                * -_FIXED_POINT_SCALE
            ),
        }
    )
