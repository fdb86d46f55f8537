"""An FM-index over one shard's word ids, with vectorized search for many phrases at once.

Follows Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

import numpy as np

from chartstats.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets


class _BitVector:
    """A packed bit vector with constant-time rank (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class _WaveletTree:
    """A pointerless wavelet tree stored level by level, least significant bit first.

    Each level stably partitions the symbols by one bit, zeros first. Mapping a position through all
    levels therefore gives the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._size, self._levels = len(symbols), []
        symbols = symbols.astype(np.min_scalar_type(symbols.max()))
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & 1 << level != 0
            self._levels.append(_BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def follow(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position through all levels using the given symbol, or else the stored one."""
        for level, bits in enumerate(self._levels):
            is_set = (
                bits.get(positions) if symbols is None else symbols >> level & 1 == 1
            )
            ranks = bits.rank(positions)
            positions = np.where(is_set, bits.n_zeros + ranks, positions - ranks)
        if symbols is None:
            return positions
        # A symbol with more bits than the tree has levels is greater than every stored symbol.
        return np.where(symbols >> len(self._levels) == 0, positions, self._size)


class FMIndex:
    """A phrase index over positive symbols, sampling the suffix array every ``step`` symbols."""

    def __init__(self, symbols: np.ndarray, step: int = 8) -> None:
        symbols = np.append(symbols, 0)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % step == 0
        self._size = len(symbols)
        self._preceding = _WaveletTree(symbols[suffixes - 1])
        self._is_sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of each match of the given slices of ``symbols``."""
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1] = self._size
        active_phrases = np.arange(len(starts))
        n_matched = 0
        while len(active_phrases):
            n_matched += 1
            next_symbols = symbols[
                starts[active_phrases] + lengths[active_phrases] - n_matched
            ]
            bounds[:, active_phrases] = self._preceding.follow(
                bounds[:, active_phrases], next_symbols
            )
            low, high = bounds[:, active_phrases]
            active_phrases = active_phrases[
                (low < high) & (lengths[active_phrases] > n_matched)
            ]
        counts = bounds[1] - bounds[0]
        return np.repeat(np.arange(len(starts)), counts), self._locate(
            concat_ranges(bounds[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        positions = np.empty_like(rows)
        pending, n_steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.follow(rows[~is_sampled])
            n_steps += 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end with a unique 0 sentinel.

    Only suffixes that are still tied are re-sorted, so only repeated text needs extra passes.
    """
    ranks = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        group_offsets = run_offsets(keys[key_order])
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied.compress(np.repeat(group_sizes > 1, group_sizes))
        prefix_length *= 2
    return order
