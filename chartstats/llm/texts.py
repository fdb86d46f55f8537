"""Vectorized word tokenization within a task, over a batch of texts held in one UTF-8 buffer."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from chartstats.llm.arrays import lengths_to_offsets, release_memory, run_offsets

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in chunks.
CHUNK_BYTES = 1 << 21


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice rows into chunks. A chunk may exceed ``max_bytes`` by less than its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = run_offsets(starts // max_bytes).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def map_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``func`` to each chunk of texts, concatenate the results and release unused memory."""
    result = pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in chunk_slices(texts, max_bytes)]
    )
    release_memory()
    return result


def build_character_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points that match a regex character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A batch's ASCII-lowercased words, dictionary-encoded as ``ids`` into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.ids
        ]

    def folded_vocabulary(self) -> pa.Array:
        """Return the vocabulary as Unicode-lowercased strings."""
        return pc.utf8_lower(self.vocabulary.cast(pa.string()))


class Texts:
    """Non-null string or binary values stored as one byte array, ``data``, with ``offsets``."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def code_points(self) -> np.ndarray:
        """Decode the buffer into Unicode code points."""
        return _decode(self.data)

    def starts_character(self) -> np.ndarray:
        """Return a boolean mask of the bytes that start a UTF-8 character."""
        return self.data & 0xC0 != 0x80

    def characters_before(self) -> np.ndarray:
        """Return the number of characters that start before each byte offset."""
        return lengths_to_offsets(self.starts_character())

    def classify(self, class_table: np.ndarray) -> np.ndarray:
        """Look up each byte's character class in a table with one byte per code point."""
        byte_classes = np.frombuffer(
            bytearray(self.data).translate(class_table[:256].tobytes()), np.uint8
        )
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        encoded = self.data[non_ascii_idx]
        byte_classes[non_ascii_idx] = class_table[_decode(encoded)][
            np.cumsum(encoded >= 0xC0) - 1
        ]
        return byte_classes

    def words(self, byte_classes: np.ndarray) -> Words:
        """Tokenize each text into maximal runs of same-class bytes, dropping class 0."""
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[bounds[:-1]] != 0)
        words = (
            split_bytes(self.data.tobytes().lower(), bounds)
            .take(word_runs)
            .dictionary_encode()
        )
        starts = bounds[word_runs]
        offsets = np.searchsorted(starts, self.offsets)
        return Words(
            words.dictionary,
            words.indices.to_numpy(),
            offsets,
            starts,
            bounds[1:][word_runs],
        )

    def spaced_words(self) -> Words:
        """Split the texts on ASCII whitespace."""
        data = self.data
        return self.words(
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        )

    def bare_words(self) -> Words:
        """Split the texts on non-alphanumeric ASCII characters."""
        data, lower = self.data, self.data | 0x20
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        return self.words(
            is_digit | (lower >= ord("a")) & (lower <= ord("z")) | (data >= 0x80)
        )


def _decode(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
