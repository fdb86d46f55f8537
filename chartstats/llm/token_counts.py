"""Count the tokens in each section of a document without encoding the sections separately.

BPE merges cross section boundaries, so encoding sections separately would count tokens that never
occur in training. Each full text is encoded once, and its token spans are interval-joined with its
sections. Both sides of the join come from the same row, so it runs in the task without a shuffle.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    struct,
    transform,
    when,
    zeroifnull,
)

from chartstats.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    struct_array,
)
from chartstats.llm.bpe import Tokenizer
from chartstats.llm.frames import (
    let,
    running_sums,
    broadcast_model,
    to_valid_text,
    with_struct_fields,
)
from chartstats.llm.texts import Texts

# Fraction of the token [first, last] allocated to the overlapping section [start, end).
ALLOCATION_RULES: dict[str, Callable[..., np.ndarray]] = {
    "first": lambda first, last, start, end: first >= start,
    "last": lambda first, last, start, end: last < end,
    "middle": lambda first, last, start, end: (
        (2 * start <= first + last) & (first + last < 2 * end)
    ),
    "proportional": lambda first, last, start, end: (
        (np.minimum(last + 1, end) - np.maximum(first, start)) / (last + 1 - first)
    ),
}

_SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, end: bigint>>"
_COUNTS_SCHEMA = """doc_tokens bigint, sections array<struct<section: string, start: bigint, end: bigint,
    n_tokens: double, n_inside: bigint, n_crossing: bigint>>"""


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: str | Column,
    rule: str = "middle",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and section, with the token count allocated to that section.

    ``sections`` is an array of (name, start, end) in zero-based code points, with ``end``
    exclusive. Sections may overlap, coincide or leave gaps, and are clipped to the text. See
    ``paragraph_sections`` and ``concat_fields``.

    ``rule`` assigns a token that crosses a boundary to the section containing its "first", "last"
    or "middle" character (the earlier of two), or splits it "proportional" to its characters. Under
    every rule, ``n_tokens`` sums to ``doc_tokens`` if the sections cover the text without overlap.
    ``n_inside`` counts tokens fully inside the section and ``n_crossing`` those partly inside.

    Null text, null sections and sections with a null bound are treated as empty. A document without
    sections gets one row with a null ``section_no`` and no tokens allocated. Duplicate rows and
    null ids are counted as usual, other columns are ignored, and empty input returns no rows.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)
    allocate = ALLOCATION_RULES[rule]

    @arrow_udf(_COUNTS_SCHEMA)
    def count_section_tokens(texts: pa.Array, intervals: pa.Array) -> pa.Array:
        token_byte_lengths = pc.binary_length(tokenizer_bc.value.tokens).to_numpy()
        results = []
        for chunk, token_ids, offsets in tokenizer_bc.value.encode_chunks(texts):
            chunk_intervals = intervals[: len(offsets) - 1]
            intervals = intervals[len(offsets) - 1 :]
            counts = _join_intervals(
                chunk,
                lengths_to_offsets(token_byte_lengths[token_ids]),
                chunk_intervals,
                allocate,
            )
            results.append(struct_array(doc_tokens=np.diff(offsets), sections=counts))
        return pa.concat_arrays(results)

    intervals = struct(
        coalesce(sections, array()).cast(_SECTIONS_SCHEMA).alias("intervals")
    )
    counts = count_section_tokens(to_valid_text(text_column), "intervals").alias(
        "counts"
    )
    metric_columns = ("n_tokens", "n_inside", "n_crossing")
    return (
        with_struct_fields(docs, intervals)
        .select(col(id_column).alias("id"), counts)
        .select("id", "counts.doc_tokens", posexplode_outer("counts.sections"))
        .select(
            col("id").alias(id_column),
            col("pos").alias("section_no"),
            *(f"col.{name}" for name in ("section", "start", "end")),
            *(zeroifnull(f"col.{name}").alias(name) for name in metric_columns),
            "doc_tokens",
        )
    )


def paragraph_sections(text_column: str = "text") -> Column:
    """Build one section per line, including trailing newlines: first "lead", then "body"."""

    def build_sections(ends: Column) -> Column:
        def build_section(end: Column, i: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            return struct(when(i == 0, "lead").otherwise("body"), start, end)

        return transform(ends, build_section)

    lines = regexp_extract_all(to_valid_text(text_column), lit(r"[^\n]++\n*+|\n++"), 0)
    return let(running_sums(transform(lines, length)), build_sections).cast(
        _SECTIONS_SCHEMA
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text``, with their spans (and separators) in ``sections``."""
    parts = [concat(to_valid_text(field), lit(separator)) for field in fields[:-1]]
    parts.append(to_valid_text(fields[-1]))
    bounds = list(accumulate(map(length, parts), initial=lit(0)))
    sections = array(*map(struct, map(lit, fields), bounds, bounds[1:])).cast(
        _SECTIONS_SCHEMA
    )
    return with_struct_fields(
        df, struct(concat(*parts).alias("text"), sections.alias("sections"))
    )


def _join_intervals(
    texts: Texts, token_offsets: np.ndarray, sections: pa.ListArray, allocate: Callable
) -> pa.ListArray:
    """Count tokens per section by joining on overlap, using chunk-relative character offsets."""
    char_offsets = texts.characters_before()
    # A token may contain only part of a multi-byte character, so a character can span tokens.
    first_chars = char_offsets[token_offsets[:-1] + 1] - 1
    last_chars = char_offsets[token_offsets[1:]] - 1
    offsets = lengths_to_offsets(sections.value_lengths().to_numpy())
    text_offsets = char_offsets[texts.offsets]
    text_idx = offsets_to_row_indices(offsets)
    names, raw_starts, raw_ends = sections.flatten().flatten()
    raw_ends = pc.if_else(raw_starts.is_valid(), raw_ends, None)
    clipped_starts = (
        raw_starts.fill_null(0).to_numpy().clip(0, np.diff(text_offsets)[text_idx])
    )
    clipped_ends = (
        raw_ends.fill_null(0)
        .to_numpy()
        .clip(clipped_starts, np.diff(text_offsets)[text_idx])
    )
    starts = clipped_starts + text_offsets[text_idx]
    ends = clipped_ends + text_offsets[text_idx]

    first_token_idx = np.searchsorted(last_chars, starts)
    n_overlapping = (np.searchsorted(first_chars, ends) - first_token_idx) * (
        ends > starts
    )
    token_idx = concat_ranges(first_token_idx, n_overlapping)
    section_idx = offsets_to_row_indices(lengths_to_offsets(n_overlapping))
    first = first_chars[token_idx]
    last = last_chars[token_idx]
    start = starts[section_idx]
    end = ends[section_idx]
    n_crossing = np.bincount(
        section_idx[(first < start) | (last >= end)], minlength=len(starts)
    )
    counts = struct_array(
        section=names,
        start=clipped_starts,
        end=clipped_ends,
        n_tokens=np.bincount(
            section_idx, allocate(first, last, start, end), len(starts)
        ).astype(float),
        n_inside=n_overlapping - n_crossing,
        n_crossing=n_crossing,
    )
    return list_array(offsets, counts)
