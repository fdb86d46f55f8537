"""Tokenization, n-gram contexts, and a context tree of the frequent contexts in a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chartstats.llm.arrays import factorize, mix_hashes, lookup_indices, concat_ranges
from chartstats.llm.frames import map_batches
from chartstats.llm.texts import Texts, chunk_slices
from chartstats.workspace import materialize

# End-of-text token. It also precedes the first word, and contexts never extend past it.
END = 1
ROOT = 0

# Bytes of text per block when counting tokens. Larger blocks reduce the shuffle size.
BLOCK_BYTES = 1 << 23


class Tokens:
    """Word hashes for a batch of texts, with ``END`` appended to each text."""

    def __init__(self, texts: pa.Array) -> None:
        hashes, lengths = [], []
        for row_slice in chunk_slices(texts):
            words = Texts(texts[row_slice]).spaced_words()
            hashes.append(np.insert(words.hashes(), words.offsets[1:], END))
            lengths.append(np.diff(words.offsets) + 1)
        self.hashes = np.concatenate(hashes)
        self.lengths = np.concatenate(lengths)

    def extend(
        self, positions: np.ndarray, contexts: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend the hashed ``contexts`` preceding ``positions`` to ``depth`` tokens.

        Returns the positions that can be extended without crossing a text boundary, along with
        their original and extended context hashes.
        """
        if depth > 1:
            can_extend = self.hashes[positions - depth + 1] != END
            positions = positions[can_extend]
            contexts = contexts[can_extend]
        return (
            positions,
            contexts,
            mix_hashes(contexts) + self.hashes[positions - depth],
        )


@dataclass(frozen=True)
class ContextTree:
    """A tree with one node per context, stored in ascending order of depth.

    A node's parent is the same context without its oldest token. A single-token context has the
    same hash as the token itself.
    """

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def longest_suffixes(self, tokens: Tokens) -> np.ndarray:
        """Return the deepest node whose context immediately precedes each token."""
        nodes = np.full(len(tokens.hashes), ROOT)
        positions = np.arange(len(nodes))
        contexts = np.zeros(len(nodes), np.uint64)
        for depth in range(1, self.depths[-1] + 1):
            level_nodes = np.flatnonzero(self.depths == depth)
            positions, _, contexts = tokens.extend(positions, contexts, depth)
            indices = lookup_indices(contexts, self.hashes[level_nodes])
            matched = np.flatnonzero(indices >= 0)
            positions = positions[matched]
            contexts = contexts[matched]
            nodes[positions] = level_nodes[indices[matched]]
        return nodes

    def with_ancestors(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand each node into its path to the root, as (index in ``nodes``, path node) arrays."""
        paths = [np.arange(len(self))]
        for _ in range(self.depths[-1]):
            paths.append(self.parents[paths[-1]])
        lengths = self.depths[nodes] + 1
        path_nodes = np.stack(paths, axis=1).ravel()[
            concat_ranges(nodes * len(paths), lengths)
        ]
        return np.repeat(np.arange(len(nodes)), lengths), path_nodes

    def pruned(self, keep_mask: np.ndarray) -> tuple["ContextTree", np.ndarray]:
        """Return the subtree of selected nodes and their ancestors, plus their original indices."""
        retained = np.union1d([ROOT], self.with_ancestors(np.flatnonzero(keep_mask))[1])
        parents = np.searchsorted(retained, self.parents[retained])
        return (
            ContextTree(self.hashes[retained], parents, self.depths[retained]),
            retained,
        )


def find_frequent_contexts(
    texts: DataFrame, max_depth: int, min_support: float, min_count: int
) -> tuple[ContextTree, np.ndarray]:
    """Build a tree containing every context that meets both ``min_support`` and ``min_count``.

    ``min_support`` is a fraction of all tokens. Each block emits counts for the contexts that reach
    half that support locally, so a context is undercounted by less than half the support. Keeping
    those whose summed counts reach the other half therefore retains every frequent context, and at
    most 2 / ``min_support`` contexts per depth. Also returns the summed counts, which are lower
    bounds; the root's count is exact.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], BLOCK_BYTES):
                yield from _find_block_contexts(
                    Tokens(batch["text"][row_slice]), max_depth, min_support / 2
                )

    context_counts = materialize(
        map_batches(
            texts,
            count_contexts,
            "depth bigint, context bigint, shorter bigint, n bigint",
        )
        .groupBy("depth", "context", "shorter")
        .agg(F.sum("n").alias("n")),
        "coalesce(max(n), 0) AS n_tokens",
    )
    max_undercount = context_counts.totals.n_tokens * min_support / 2
    threshold = max(max_undercount, min_count - max_undercount)
    candidates = context_counts.rows.filter(
        (col("depth") > 0) & (col("n") >= threshold)
    ).toArrow()
    candidates = candidates.sort_by([("depth", "ascending"), ("context", "ascending")])
    depths, hashes, parent_hashes, counts = (
        np.append(0, column.to_numpy()) for column in candidates.columns
    )
    counts[ROOT] = context_counts.totals.n_tokens
    parents = lookup_indices(parent_hashes, hashes).astype(np.int64)
    return ContextTree(hashes.view(np.uint64), parents, depths), counts


def _find_block_contexts(
    tokens: Tokens, max_depth: int, min_support: float
) -> Iterator[pa.RecordBatch]:
    n_tokens = len(tokens.hashes)
    yield pa.record_batch(
        {"depth": [0], "context": [0], "shorter": [0], "n": [n_tokens]}
    )
    positions = np.arange(n_tokens)
    contexts = np.zeros(n_tokens, np.uint64)
    for depth in range(1, max_depth + 1):
        positions, parent_contexts, contexts = tokens.extend(positions, contexts, depth)
        unique_contexts, codes = factorize(contexts)
        counts = np.bincount(codes)
        parent_hashes = np.zeros_like(unique_contexts)
        parent_hashes[codes] = parent_contexts
        is_frequent = counts >= min_support * n_tokens
        yield pa.record_batch(
            {
                "depth": np.full(len(unique_contexts), depth),
                "context": unique_contexts.view(np.int64),
                "shorter": parent_hashes.view(np.int64),
                "n": counts,
            }
        ).filter(is_frequent)
        frequent_indices = np.flatnonzero(is_frequent[codes])
        positions = positions[frequent_indices]
        contexts = contexts[frequent_indices]
