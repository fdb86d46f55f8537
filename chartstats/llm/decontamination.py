"""Detect and remove benchmark contamination in training text.

Each task builds an FM-index per shard of its documents, runs a backward search for every benchmark
window (word n-gram), and merges the matches into spans. The documents are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from chartstats.llm.arrays import (
    distinct_pairs,
    factorize,
    grouped_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    lookup_indices,
    concat_ranges,
    run_offsets,
    struct_array,
)
from chartstats.llm.fm_index import FMIndex
from chartstats.llm.frames import (
    let,
    broadcast_model,
    to_valid_text,
    with_struct_fields,
)
from chartstats.llm.texts import CHUNK_BYTES, Texts, Words, map_chunks
from chartstats.workspace import checkpoint

# Separator appended to each document. It never appears in a window, and word ids start after it.
_TEXT_SEPARATOR_ID = 1
_FIRST_WORD_ID = 2

_BLOCK_BYTES = 1 << 24

_SPAN_FIELDS = ("word_start", "word_end", "start", "end", "byte_start", "byte_end")
_SPANS_SCHEMA = (
    f"array<struct<{', '.join(f'{field}: bigint' for field in _SPAN_FIELDS)}>>"
)
_HITS_SCHEMA = f"n_words bigint, item_ids array<string>, hit_spans {_SPANS_SCHEMA}"


@dataclass(frozen=True)
class _WindowIndex:
    """Distinct benchmark windows, stored as slices of ``word_ids`` and mapped to their items."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window_words: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns ``n_words``, ``item_ids``, ``hit_spans`` and ``n_hit``.

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item in ``benchmark`` (item_id, text), or the entire
    item if it is shorter. Every word inside a matching window is a hit. ``hit_spans`` contains the
    runs of consecutive hits, with offsets in words [word_start, word_end), code points [start, end)
    and UTF-8 bytes [byte_start, byte_end). ``item_ids`` lists the matched items, sorted as strings.

    Documents are indexed in shards of ``shard_bytes`` and are never split, even if they are larger.
    The benchmark is broadcast in blocks of about ``block_bytes``, with one pass over the documents
    per block. Neither size affects the result.

    In both tables, null text has no words, and either table may be empty. An item with a null id
    produces hits but is omitted from ``item_ids``, and duplicate ids are listed once. All rows of
    ``docs`` are preserved.
    """
    blocks = _broadcast_window_blocks(benchmark, window_words, block_bytes)
    return _with_hits(docs, blocks, text_col, shard_bytes, across_cuts=False)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window_words: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Replace each benchmark passage with a newline, repeating until no window matches.

    Removing a span can join the surrounding text into a new match, for example when one item is
    quoted inside another, so the words around each removed span are searched again. Adds or
    replaces ``n_removed`` and ``n_left``, the numbers of removed and remaining words, and drops any
    columns named like the outputs of ``find_contamination``. Nulls, duplicates and empty tables are
    handled as in that function. Text with no hits, including null, is left unchanged.
    """
    blocks = list(_broadcast_window_blocks(benchmark, window_words, block_bytes))
    pending_df = docs.withColumn("n_removed", lit(0))
    completed_dfs = []
    while True:
        cleaned_df = _with_hits(
            pending_df, blocks, text_col, shard_bytes, across_cuts=True
        ).withColumns(
            {
                text_col: replace_hit_spans(text_col),
                "n_removed": expr("n_removed + n_hit"),
                "n_left": expr("n_words - n_hit"),
            }
        )
        # Tasks process one block at a time, so any remaining match must come from another block.
        if len(blocks) == 1:
            completed_dfs.append(cleaned_df)
            break
        cleaned_df = checkpoint(cleaned_df)
        completed_dfs.append(cleaned_df.filter("n_hit = 0"))
        pending_df = cleaned_df.filter("n_hit > 0")
        if pending_df.isEmpty():
            break
    return reduce(DataFrame.unionByName, completed_dfs).drop(
        "n_words", "item_ids", "hit_spans", "n_hit"
    )


def replace_hit_spans(text_col: str = "text", replacement: str = "\n") -> Column:
    """Replace each of the text's ``hit_spans`` with ``replacement``; a no-op if it has none."""

    def replace_spans(text_bytes: Column) -> Column:
        starts = array_prepend("hit_spans.byte_end", 0)
        ends = array_append("hit_spans.byte_start", length(text_bytes).cast("long"))

        def extract_segment(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, end - start).cast("string")

        return array_join(zip_with(starts, ends, extract_segment), replacement)

    cleaned_text = let(to_valid_text(text_col).cast("binary"), replace_spans)
    return when(size("hit_spans") > 0, cleaned_text).otherwise(col(text_col))


def _with_hits(
    docs: DataFrame,
    blocks: Iterable[Broadcast],
    text_col: str,
    shard_bytes: int,
    across_cuts: bool,
) -> DataFrame:
    for block_index, windows in enumerate(blocks):
        hits = _search(to_valid_text(text_col), windows, shard_bytes, across_cuts)
        if block_index:
            docs = checkpoint(docs)
            combined_cols = (
                concat(name, hits[name]).alias(name)
                for name in ("item_ids", "hit_spans")
            )
            hits = struct(hits.n_words.alias("n_words"), *combined_cols)
        docs = with_struct_fields(docs, hits)
        item_ids = array_sort(array_distinct(array_compact("item_ids"))).alias(
            "item_ids"
        )
        docs = with_struct_fields(
            docs, struct(item_ids, _merge_hit_spans().alias("hit_spans"))
        )
    n_hit_sql = (
        "aggregate(hit_spans, 0L, (n, span) -> n + span.word_end - span.word_start)"
    )
    return docs.withColumn("n_hit", expr(n_hit_sql))


def _broadcast_window_blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Yield a broadcast window index per benchmark block. Always yields at least one."""
    items = benchmark.select(
        col("item_id").cast("string"), to_valid_text("text").alias("text")
    )
    items = checkpoint(items.distinct())
    total_bytes_sql = "sum(8 + octet_length(text) + coalesce(octet_length(item_id), 0))"
    n_blocks = 1 + (items.selectExpr(total_bytes_sql).first()[0] or 0) // block_bytes
    for block_index in range(n_blocks):
        block = items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_index}"
        ).toArrow()
        yield broadcast_model(
            benchmark.sparkSession, _build_window_index(block, window_words)
        )


def _build_window_index(items: pa.Table, window_words: int) -> _WindowIndex:
    words = Texts(items["text"].combine_chunks()).bare_words()
    n_words = np.diff(words.offsets)
    n_windows = (n_words - window_words + 1).clip(n_words > 0)
    item_indices = offsets_to_row_indices(lengths_to_offsets(n_windows))
    starts = concat_ranges(words.offsets[:-1], n_windows)
    lengths = n_words.clip(0, window_words)[item_indices]

    # Deduplicate windows by factorizing one word at a time, so each is searched only once.
    window_codes = lengths
    for offset in range(window_words):
        next_words = words.ids[starts + np.minimum(offset, lengths - 1)]
        _, window_codes = factorize(window_codes.astype(np.int64) << 32 | next_words)
    _, first_indices = np.unique(window_codes, return_index=True)
    window_codes, item_indices = distinct_pairs(window_codes, item_indices)
    return _WindowIndex(
        words.vocabulary,
        words.ids,
        starts[first_indices],
        lengths[first_indices],
        lengths_to_offsets(np.bincount(window_codes)),
        item_indices,
        items["item_id"].combine_chunks(),
    )


def _search(
    text_col: Column, windows: Broadcast, shard_bytes: int, across_cuts: bool
) -> Column:
    @arrow_udf(_HITS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        def process_shard(shard: pa.Array) -> pa.Array:
            return _search_shard(shard, windows.value, across_cuts)

        return map_chunks(process_shard, texts, shard_bytes)

    return search(text_col)


def _search_shard(
    shard: pa.Array, windows: _WindowIndex, across_cuts: bool
) -> pa.Array:
    """Find a shard's hits. With ``across_cuts``, spans also cover matches created by removals."""
    texts = Texts(shard)
    words = texts.bare_words()
    word_to_doc = offsets_to_row_indices(words.offsets)
    is_hit = np.zeros(len(words.ids), bool)
    window_word_ids = lookup_indices(windows.vocabulary, words.vocabulary)[
        windows.word_ids
    ]
    matched_windows, match_starts = _find_occurrences(
        words.ids, words.offsets, windows, window_word_ids
    )
    new_hits = concat_ranges(match_starts, windows.lengths[matched_windows])
    is_hit[new_hits] = True
    while across_cuts and len(new_hits):
        nearby_positions, offsets = _find_words_near_cuts(
            is_hit, new_hits, word_to_doc, windows.lengths.max() - 1
        )
        new_windows, new_starts = _find_occurrences(
            words.ids[nearby_positions], offsets, windows, window_word_ids
        )
        new_hits = nearby_positions[
            concat_ranges(new_starts, windows.lengths[new_windows])
        ]
        is_hit[new_hits] = True

    doc_indices, matched_windows = distinct_pairs(
        word_to_doc[match_starts], matched_windows
    )
    n_items = np.diff(windows.item_offsets)[matched_windows]
    item_indices = windows.items[
        concat_ranges(windows.item_offsets[matched_windows], n_items)
    ]
    doc_indices, item_indices = distinct_pairs(
        np.repeat(doc_indices, n_items), item_indices
    )
    return struct_array(
        n_words=np.diff(words.offsets),
        item_ids=grouped_array(
            doc_indices, len(shard), windows.item_ids.take(item_indices)
        ),
        hit_spans=_build_hit_spans(texts, words, is_hit, word_to_doc),
    )


def _find_occurrences(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    windows: _WindowIndex,
    window_word_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window and start position of every match within the segments of ``word_ids``.

    ``window_word_ids`` encodes the windows with the same vocabulary, using -1 for unknown words.
    """
    index = FMIndex(
        np.insert(word_ids + _FIRST_WORD_ID, offsets[1:], _TEXT_SEPARATOR_ID)
    )
    n_missing = lengths_to_offsets(~np.isin(window_word_ids, word_ids, kind="table"))
    candidates = np.flatnonzero(
        n_missing[windows.starts + windows.lengths] == n_missing[windows.starts]
    )
    matched, positions = index.find(
        window_word_ids + _FIRST_WORD_ID,
        windows.starts[candidates],
        windows.lengths[candidates],
    )
    n_separators = (
        np.searchsorted(offsets + np.arange(len(offsets)), positions, "right") - 1
    )
    return candidates[matched], positions - n_separators


def _find_words_near_cuts(
    is_hit: np.ndarray, new_hits: np.ndarray, word_to_doc: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and segment offsets of the words left within ``radius`` of a new removal."""
    remaining = np.flatnonzero(~is_hit)
    cut_points = np.unique(np.searchsorted(remaining, new_hits))
    nearby = np.unique(np.add.outer(cut_points, np.arange(-radius, radius)))
    nearby = nearby[(nearby >= 0) & (nearby < len(remaining))]
    n_skipped = nearby - np.arange(len(nearby))
    return remaining[nearby], run_offsets(n_skipped + word_to_doc[remaining[nearby]])


def _build_hit_spans(
    texts: Texts, words: Words, is_hit: np.ndarray, word_to_doc: np.ndarray
) -> pa.Array:
    run_bounds = run_offsets(2 * word_to_doc + is_hit)
    hit_runs = np.flatnonzero(is_hit[run_bounds[:-1]])
    starts = run_bounds[hit_runs]
    ends = run_bounds[hit_runs + 1]
    doc_indices = word_to_doc[starts]
    char_offsets = texts.characters_before()
    spans = struct_array(
        word_start=starts - words.offsets[doc_indices],
        word_end=ends - words.offsets[doc_indices],
        start=char_offsets[words.byte_starts[starts]]
        - char_offsets[texts.offsets[doc_indices]],
        end=char_offsets[words.byte_ends[ends - 1]]
        - char_offsets[texts.offsets[doc_indices]],
        byte_start=words.byte_starts[starts] - texts.offsets[doc_indices],
        byte_end=words.byte_ends[ends - 1] - texts.offsets[doc_indices],
    )
    return grouped_array(doc_indices, len(texts.offsets) - 1, spans)


def _merge_hit_spans() -> Column:
    """Merge overlapping or adjacent ``hit_spans``.

    Starts and ends are sorted independently, so a gap is a start greater than the previous end.
    """

    def merge(sorted_bounds: Column) -> Column:
        def is_gap_before(i: Column) -> Column:
            has_gap = get(sorted_bounds.word_start, i) > get(
                sorted_bounds.word_end, i - 1
            )
            return coalesce(has_gap, lit(True))

        def get_merged_bounds(field: str) -> Column:
            shift = int(field.endswith("end"))
            return F.filter(sorted_bounds[field], lambda _, i: is_gap_before(i + shift))

        return arrays_zip(*map(get_merged_bounds, _SPAN_FIELDS))

    sorted_bounds = struct(
        *(sort_array(f"hit_spans.{field}").alias(field) for field in _SPAN_FIELDS)
    )
    return let(sorted_bounds, merge).cast(_SPANS_SCHEMA)
