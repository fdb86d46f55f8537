"""Next-word statistics per context, serialized into a small number of rows for the shuffle.

Shuffling one row per token would cost more than the text itself. Instead, each task serializes its
entries into one row per vocabulary shard, and Spark shuffles and groups those rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard

from chartstats.llm.arrays import factorize, run_offsets

# Packed rows are deserialized and processed in batches of about this many entries.
_ENTRY_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Followers:
    """Columnar entries of (word hash, tree node of the preceding context, value)."""

    words: np.ndarray
    nodes: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.words)

    def __getitem__(self, index: np.ndarray | slice) -> "Followers":
        return Followers(self.words[index], self.nodes[index], self.values[index])

    @staticmethod
    def concat(parts: Iterable["Followers"]) -> "Followers":
        """Concatenate the entries of ``parts``, which may be empty."""
        empty = np.zeros(0, np.int64)
        columns = [(empty.view(np.uint64), empty, empty)]
        columns += [(part.words, part.nodes, part.values) for part in parts]
        return Followers(*map(np.concatenate, zip(*columns)))

    def summed(self) -> "Followers":
        """Sum the values by (word, node). Each word's entries are contiguous in the result."""
        _, word_codes = factorize(self.words)
        keys = word_codes.astype(np.int64) << 32 | self.nodes
        order = np.argsort(keys)
        group_starts = run_offsets(keys[order])[:-1]
        first_indices = order[group_starts]
        sums = np.add.reduceat(self.values[order], group_starts)
        return Followers(self.words[first_indices], self.nodes[first_indices], sums)

    def pack(self) -> bytes:
        """Serialize the entries: run-length encode the words, split into byte planes, compress."""
        run_bounds = run_offsets(self.words)
        words = self.words[run_bounds[:-1]].view(np.int64)
        payload = np.concatenate(
            [[len(words)], words, np.diff(run_bounds), self.nodes, self.values]
        )
        return zstandard.compress(payload.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)

    @staticmethod
    def unpack(packed: bytes) -> "Followers":
        """Deserialize the output of ``pack``."""
        byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
            8, -1
        )
        payload = np.stack(byte_planes, axis=1).view(np.int64).ravel()
        words, run_lengths, nodes_and_values = np.split(
            payload[1:], [payload[0], 2 * payload[0]]
        )
        return Followers(
            np.repeat(words.view(np.uint64), run_lengths),
            *nodes_and_values.reshape(2, -1)
        )

    @staticmethod
    def unpack_all(packed_rows: Iterable[bytes]) -> Iterator["Followers"]:
        """Deserialize any number of packed rows, yielding entries in batches of bounded size."""
        buffer, n_entries = [], 0
        for packed in packed_rows:
            buffer.append(Followers.unpack(packed))
            n_entries += len(buffer[-1])
            if n_entries >= _ENTRY_BATCH_SIZE:
                yield Followers.concat(buffer)
                buffer, n_entries = [], 0
        if buffer:
            yield Followers.concat(buffer)

    @staticmethod
    def total(packed_rows: Iterable[bytes]) -> "Followers":
        """Sum packed rows incrementally, so memory scales with distinct entries, not row count."""
        total = Followers.concat([])
        for batch in Followers.unpack_all(packed_rows):
            total = Followers.concat([total, batch]).summed()
        return total


class FollowerLookup:
    """A lookup table from (word, node) to value, defaulting to 0. Entries must be distinct."""

    def __init__(self, entries: Followers) -> None:
        self._words, word_codes = np.unique(entries.words, return_inverse=True)
        keys = word_codes << 32 | entries.nodes
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._values = np.append(entries.values[order], 0)

    def numbers_of(self, words: np.ndarray) -> np.ndarray:
        """Return each word's code for ``values_of``, or -1 if the word is unknown."""
        run_bounds = run_offsets(words)
        low, high = (
            np.searchsorted(self._words, words[run_bounds[:-1]], side)
            for side in ("left", "right")
        )
        return np.repeat(np.where(low < high, low, -1), np.diff(run_bounds))

    def values_of(self, word_codes: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return the value for each (word code, node) pair, or 0 if it is missing."""
        keys = word_codes << 32 | nodes
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._values[indices], 0)
