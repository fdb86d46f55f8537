"""Byte-level BPE encoding and decoding, with merges vectorized across texts.

Each task pre-tokenizes its texts into pieces and concatenates the distinct pieces. An inverted
index maps each adjacent symbol pair to its positions. Merges are applied in ascending rank order,
each at all of its positions at once, and newly created pairs are added to the index.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers.pre_tokenizers import ByteLevel

from chartstats.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    run_offsets,
    struct_array,
)
from chartstats.llm.frames import broadcast_model, to_valid_text
from chartstats.llm.texts import Texts, build_character_mask, chunk_slices, split_bytes

# Bytes of a partition's text covered by each pair index. This bounds task memory usage.
_INDEX_BYTES = 1 << 24
_DECODE_BATCH_SIZE = 1 << 18

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that are pre-tokenized as separate pieces.
_CONTRACTIONS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Settings a tokenizer file must have for this encoder to reproduce its token IDs.
_PRE_TOKENIZER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer.

    ``tokens`` holds the bytes for each token ID, followed by an empty placeholder for unknown IDs.
    ``merges`` holds (left, right, merged) token IDs ordered by rank.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]
    character_classes: np.ndarray

    @staticmethod
    def load(name: str = "byte_bpe_50k.json", folder: str | None = None) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to $TOKENIZER_DIR."""
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )
        _require_plain_byte_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _bytes_to_unicode()
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {id_: content for content, id_ in specials.items()}
        for token, id_ in vocab.items():
            if id_ not in tokens:
                tokens[id_] = token.translate(byte_decoder).encode("latin-1")
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return Tokenizer(
            pa.array(
                [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)],
                pa.large_binary(),
            ),
            np.array([vocab[char] for char in alphabet], np.int32),
            np.array(merges, np.int64).reshape(-1, 3),
            specials,
            _build_character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs. Texts must be non-null."""
        chunks = self.encode_chunks(texts)
        return pa.concat_arrays(
            [list_array(offsets, ids) for _, ids, offsets in chunks]
        )

    def encode_chunks(
        self, texts: pa.Array
    ) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
        """Yield successive chunks of ``texts`` with their token IDs and per-text offsets."""
        for rows in chunk_slices(texts, _INDEX_BYTES):
            chunks = [Texts(texts[rows][part]) for part in chunk_slices(texts[rows])]
            pieces, piece_offsets = zip(*map(self._pieces, chunks))
            distinct = pa.concat_arrays(
                [part.dictionary for part in pieces]
            ).dictionary_encode()
            ids, offsets = _PairIndex(self, distinct.dictionary).merge_all()
            bases = lengths_to_offsets([len(part.dictionary) for part in pieces])
            for chunk, part, text_offsets, base in zip(
                chunks, pieces, piece_offsets, bases
            ):
                piece_ids = distinct.indices.to_numpy()[base:][part.indices.to_numpy()]
                lengths = np.diff(offsets)[piece_ids]
                yield chunk, ids[
                    concat_ranges(offsets[piece_ids], lengths)
                ], lengths_to_offsets(lengths)[text_offsets]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. Lists must be non-null."""
        starts = lengths_to_offsets(id_lists.value_lengths().to_numpy())[:-1]
        bounds = run_offsets(starts // _DECODE_BATCH_SIZE).tolist()
        return pa.concat_arrays(
            [self._decode_chunk(id_lists[a:b]) for a, b in zip(bounds, bounds[1:])]
        )

    def _decode_chunk(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = Texts(self.tokens.take(np.minimum(ids, len(self.tokens) - 1)))
        text_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        texts = split_bytes(tokens.data, tokens.offsets[text_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _pieces(self, texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize ``texts`` and return the pieces with their per-text offsets.

        Merges never cross piece boundaries. A piece is a special token, a contraction, a run of
        whitespace, or a run of letters, numbers or other characters with at most one leading space.
        A whitespace run followed by more text is split before its last character.
        """
        classes = texts.classify(self.character_classes)
        special_spans = list(self._special_spans(texts))
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[texts.offsets] = True
        is_boundary[np.array(special_spans, np.int64).ravel()] = True

        is_split = is_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        is_space = classes == _SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        is_split[last_spaces[texts.data[last_spaces] == ord(" ")] + 1] = False
        starts_character = texts.starts_character()
        while not (is_start := starts_character[last_spaces]).all():
            last_spaces = last_spaces - ~is_start
        is_split[last_spaces] = True

        for match in _CONTRACTIONS.finditer(texts.data):
            start, end = match.span()
            if is_split[start] and not is_boundary[start + 1 : end].any():
                is_split[start + 1], is_split[end] = False, True
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        splits = np.flatnonzero(is_split)
        return split_bytes(texts.data, splits).dictionary_encode(), np.searchsorted(
            splits, texts.offsets
        )

    def _special_spans(self, texts: Texts) -> Iterator[tuple[int, int]]:
        longest_first = sorted(self.specials, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        if self.specials and pattern.search(texts.data):
            for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
                yield from (
                    match.span() for match in pattern.finditer(texts.data, start, end)
                )


def encode(
    df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Tokenize ``text_col`` without truncation, adding or replacing ``output_col`` with the IDs.

    No special tokens are added, but those already in the text map to their own IDs. Null or empty
    text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. When identical pairs overlap,
    the leftmost is merged first. All rows are preserved, including duplicates, with no shuffle.
    """
    broadcast_tokenizer = broadcast_model(df.sparkSession, tokenizer)

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.encode(texts)

    return df.withColumn(output_col, encode_udf(to_valid_text(text_col)))


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token IDs in ``ids_col``, adding or replacing ``output_col`` with the text.

    Special tokens are included in the output. Null arrays are treated as empty, null and unknown
    IDs are skipped, and invalid UTF-8 is replaced with U+FFFD. All rows are preserved.
    """
    broadcast_tokenizer = broadcast_model(df.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(id_lists)

    return df.withColumn(
        output_col, decode_udf(coalesce(ids_col, array()).try_cast("array<int>"))
    )


def round_trip(
    spark: SparkSession, tokenizer: Tokenizer, text_col: str = "text"
) -> Column:
    """Encode and decode in a single UDF, returning a struct of ``token_ids`` and ``decoded``."""
    broadcast_tokenizer = broadcast_model(spark, tokenizer)

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        return struct_array(
            token_ids=ids, decoded=broadcast_tokenizer.value.decode(ids)
        )

    return round_trip_udf(to_valid_text(text_col))


class _PairIndex:
    """An index from merge rank to pair positions, storing each piece as a linked list of symbols.

    A pair is indexed by the position of its left symbol. Entries invalidated by a later merge are
    removed lazily when their rank is processed.
    """

    def __init__(self, tokenizer: Tokenizer, pieces: pa.Array) -> None:
        self._merges = tokenizer.merges
        self._gone = len(tokenizer.tokens)
        keys = self._key(self._merges[:, 0], self._merges[:, 1])
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

        flat_pieces = Texts(pieces)
        self._offsets = flat_pieces.offsets
        # A sentinel node, whose symbol never merges, terminates both ends of every piece.
        sentinel = len(flat_pieces.data)
        self._symbols = np.append(
            tokenizer.byte_ids[flat_pieces.data], np.int32(self._gone)
        )
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._next[self._offsets - 1] = self._previous[self._offsets] = sentinel

        special_indices = lookup_indices(
            pa.array(list(tokenizer.specials), pieces.type), pieces
        )
        for piece_id, id_ in zip(special_indices, tokenizer.specials.values()):
            if piece_id >= 0:
                self._symbols[self._offsets[piece_id] : self._offsets[piece_id + 1]] = (
                    self._gone
                )
                self._symbols[self._offsets[piece_id]] = id_

        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for batch in np.array_split(
            np.arange(sentinel, dtype=np.int32), 1 + (sentinel >> 19)
        ):
            self._enter(batch)

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in rank order and return the token IDs with their per-piece offsets."""
        symbols, next_pos = self._symbols, self._next
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = self._merges[rank].tolist()
            pos = np.concatenate(self._positions.pop(rank))
            pos = pos[(symbols[pos] == left) & (symbols[next_pos[pos]] == right)]
            if not len(pos):
                continue
            if left == right:
                pos = self._without_overlaps(np.unique(pos))
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = merged, self._gone
            next_pos[pos] = next_pos[right_pos]
            self._previous[next_pos[pos]] = pos
            self._enter(np.concatenate([self._previous[pos], pos]))
        keep_mask = symbols != self._gone
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[self._offsets]

    def _enter(self, pos: np.ndarray) -> None:
        keys = self._key(self._symbols[pos], self._symbols[self._next[pos]])
        key_indices = self._keys.searchsorted(keys)
        is_mergeable = self._keys[key_indices] == keys
        ranks = self._ranks[key_indices[is_mergeable]]
        order = ranks.argsort()
        ranks = ranks[order]
        pos = pos[is_mergeable][order]
        bounds = run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(pos[start:end])

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Keep every other position in each run of a repeated symbol, starting from the left."""
        indices = np.arange(len(pos))
        continues_run = np.append(False, self._next[pos[:-1]] == pos[1:])
        run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return pos[(indices - run_starts) % 2 == 0]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Libraries disagree on recent Unicode additions, so defer to ``tokenizers``, which defines the
    file format.
    """
    classes = np.zeros_like(build_character_mask(r"\p{L}"), np.uint8)
    for class_id, unicode_property in (
        (_LETTER, "L"),
        (_NUMBER, "N"),
        (_SPACE, "White_Space"),
    ):
        classes[build_character_mask(rf"\p{{{unicode_property}}}")] = class_id
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for class_id, example in ((_LETTER, "a"), (_NUMBER, "1")):
        for character in map(chr, np.flatnonzero(classes == class_id).tolist()):
            if (
                not character.isprintable()
                and len(pre_tokenize(example + character)) > 1
            ):
                classes[ord(character)] = _OTHER
    return classes


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character. Non-visible bytes are remapped from U+0100 up."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    if (
        model.get("type", "BPE") != "BPE"
        or config["normalizer"]
        or any(
            pre_tokenizer.get(option) != value
            for option, value in _PRE_TOKENIZER.items()
        )
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token.get(o)
            for token in config["added_tokens"]
            for o in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation or affixes is supported"
        )
