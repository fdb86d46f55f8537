"""Column expressions for shingle sets, MinHash LSH bands and odd sketches.

Odd sketches follow Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using
Odd Sketches" (2014). Each MinHash sample flips one bit of a bitmap. Samples shared by two sets
cancel out in the XOR of their bitmaps, so the estimate gets more precise as similarity increases.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from chartstats.llm.arrays import (
    list_array,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    struct_array,
)
from chartstats.llm.texts import Texts, chunk_slices, map_chunks

# Compute MinHash samples in chunks small enough to fit in the CPU cache.
_SAMPLING_BYTES = 1 << 19

# A pair is pruned only if its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6

_SKETCH_SCHEMA = (
    "size bigint, digest binary, buckets array<bigint>, sketch array<bigint>"
)


@dataclass(frozen=True)
class MinHash:
    """Defines the near-duplicate threshold and how candidate pairs are generated and filtered.

    With the defaults, the probability that a pair shares no band is about 2e-6 at the threshold
    and 5e-9 at a similarity of 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_samples: int = 5
    sketch_words: int = 16

    @property
    def n_samples(self) -> int:
        """The number of MinHash samples per set."""
        return self.n_bands * self.band_samples

    def shingles(self, text: Column) -> Column:
        """Returns the 64-bit hashes of a text's distinct shingles."""

        @arrow_udf("array<bigint>")
        def shingles(texts: pa.Array) -> pa.Array:
            def shingle_chunk(chunk: pa.Array) -> pa.Array:
                hashes, offsets = self._shingle_sets(chunk)
                return list_array(offsets, hashes.view(np.int64))

            return map_chunks(shingle_chunk, texts)

        return shingles(text)

    def sketch(self, text: Column) -> Column:
        """Returns the shingle set's ``size``, ``digest``, LSH ``buckets`` and odd ``sketch``."""

        @arrow_udf(_SKETCH_SCHEMA)
        def sketch(texts: pa.Array) -> pa.Array:
            return map_chunks(self._sketch, texts, _SAMPLING_BYTES)

        return sketch(text)

    def estimate(self, left_sketch: str, right_sketch: str) -> Column:
        """Estimates Jaccard similarity from the popcount of the XOR of two sketch columns."""
        n_bits = 64 * self.sketch_words
        word_indices = range(self.sketch_words)
        popcount_sql = " + ".join(
            f"bit_count({left_sketch}[{i}] ^ {right_sketch}[{i}])" for i in word_indices
        )
        parity_bias_sql = f"greatest(1 - 2 * ({popcount_sql}) / {n_bits}, 1 / {n_bits})"
        return expr(
            f"greatest(0, 1 + {n_bits / (4 * self.n_samples)}D * ln({parity_bias_sql}))"
        )

    def least_estimate(self) -> float:
        """Returns the minimum estimated similarity a pair needs to go on to exact verification."""
        threshold = self.min_percent / 100
        n_bits = 64 * self.sketch_words
        load = 8 * self.n_samples * (1 - threshold) / n_bits
        sampling_variance = threshold * (1 - threshold) / self.n_samples
        sketch_variance = n_bits * (math.expm1(load) - load) / (2 * self.n_samples) ** 2
        return threshold - _STANDARD_ERRORS * math.sqrt(
            sampling_variance + sketch_variance
        )

    def suffices(self, n_common: str, size: str, other_size: str) -> str:
        """Builds a SQL predicate for whether an overlap of ``n_common`` meets the threshold."""
        return f"100 * {n_common} >= {self.min_percent} * ({size} + {other_size} - {n_common})"

    def is_link(self, left_text: Column, right_text: Column) -> Column:
        """Checks whether exact Jaccard similarity meets the threshold. Empty sets never match."""

        @arrow_udf("boolean")
        def is_link(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
                n_common = len(np.intersect1d(left, right, assume_unique=True))
                return (
                    0
                    < 100 * n_common
                    >= self.min_percent * (len(left) + len(right) - n_common)
                )

            return pa.array(
                map(
                    meets_threshold,
                    self._each_set(left_texts),
                    self._each_set(right_texts),
                ),
                pa.bool_(),
            )

        return is_link(left_text, right_text)

    def _each_set(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for row_slice in chunk_slices(texts):
            hashes, offsets = self._shingle_sets(texts[row_slice])
            yield from np.split(hashes, offsets[1:-1])

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Returns each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = Texts(texts).spaced_words()
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that one shorter than the shingle size still produces a shingle.
        n_padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n_padding), 0)
        window_hashes = np.zeros(len(padded) - n_padding, np.uint64)
        for shift in range(self.shingle_words):
            window_hashes = mix_hashes(
                window_hashes + padded[shift : shift + len(window_hashes)]
            )
        n_shingles = (n_words - n_padding).clip(n_words > 0)
        hashes = window_hashes[
            concat_ranges(
                words.offsets[:-1] + n_padding * np.arange(len(texts)), n_shingles
            )
        ]

        offsets = lengths_to_offsets(n_shingles)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]

    def _sketch(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = self._shingle_sets(texts)
        sizes = np.diff(offsets)
        row_offsets = np.arange(len(texts) + 1)
        seeds = mix_hashes(np.arange(1, self.n_samples + 1, dtype=np.uint64))
        min_hashes = np.zeros((self.n_samples, len(texts)), np.uint32)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        odd_hashes = hashes.astype(np.uint32) | 1
        nonempty_rows = np.flatnonzero(sizes)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[nonempty_rows] = np.minimum.reduceat(
                odd_hashes * multiplier, offsets[nonempty_rows]
            )
        samples = mix_hashes(min_hashes.T + seeds)

        bands = samples.reshape(len(texts), self.n_bands, self.band_samples)
        n_bits = 64 * self.sketch_words
        bit_indices = (samples % n_bits).view(
            np.int64
        ).ravel() + n_bits * offsets_to_row_indices(row_offsets * self.n_samples)
        is_odd = np.bincount(bit_indices, minlength=n_bits * len(texts)) & 1 == 1
        digests = map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
        return struct_array(
            size=sizes,
            digest=pa.array(digests, pa.binary()),
            buckets=list_array(
                row_offsets * self.n_bands, bands.sum(axis=2).view(np.int64).ravel()
            ),
            sketch=list_array(
                row_offsets * self.sketch_words, np.packbits(is_odd).view(np.int64)
            ),
        )
