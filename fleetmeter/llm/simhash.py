"""SimHash fingerprints of sliding windows, and multi-index hashing for Hamming distance search."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from fleetmeter.llm.batches import concat_ranges

# The bit offset and width of each block of a fingerprint.
_BIT_BLOCKS = ((0, 21), (21, 21), (42, 22))
# Number of windows fingerprinted per chunk, chosen so that the bit counters fit in the CPU cache.
_CHUNK_SIZE = 8192


def window_fingerprints(
    words: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(size, start, fingerprints)`` for the sliding windows of each size, chunk by chunk.

    A fingerprint bit is set if it is set in the majority of the window's 64-bit word hashes. Bit
    counts come from a prefix sum, so each window costs one subtraction regardless of its size.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes))
    for start in range(0, len(words), _CHUNK_SIZE):
        chunk = words[start : start + _CHUNK_SIZE + max(window_sizes) - 1]
        bits = (
            np.unpackbits(chunk.view(np.uint8))
            .astype(counter_dtype, copy=False)
            .reshape(-1, 64)
        )
        # Several counters are packed into one 64-bit integer and added together. Carries between
        # them cancel out on subtraction, because no counter overflows within a window.
        prefix_sums = np.zeros((len(chunk) + 1, 8 * counter_dtype.itemsize), np.uint64)
        np.cumsum(bits.view(np.uint64), axis=0, out=prefix_sums[1:])
        for size in window_sizes:
            if size <= len(chunk):
                counts = (
                    prefix_sums[size : size + _CHUNK_SIZE]
                    - prefix_sums[:-size][:_CHUNK_SIZE]
                ).view(counter_dtype)
                yield size, start, np.packbits(counts > size // 2).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints of a given kind within ``radius`` bits of a query.

    In any match, at least one of the three blocks differs by at most ``radius // 3`` bits (Norouzi,
    Punjani and Fleet, 2012). Queries far outnumber stored fingerprints, so each fingerprint is
    indexed under every block value within that distance, and a query needs three direct lookups.
    """

    def __init__(self, fingerprints: np.ndarray, kinds: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._kinds = kinds
        self._radius = radius
        self._tables = []
        for shift, width in _BIT_BLOCKS:
            flip_masks = _bit_flip_masks(width, radius // len(_BIT_BLOCKS))
            keys = (_block(fingerprints, shift, width)[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            offsets = np.cumsum(
                np.bincount(keys + 1, minlength=2**width + 1), dtype=np.int32
            )
            # Prefilter with one bit per kind (mod 8), small enough to reject most queries cheaply.
            kind_bitmap = np.zeros(2**width, np.uint8)
            np.bitwise_or.at(
                kind_bitmap, keys, np.repeat(np.uint8(1 << kinds % 8), len(flip_masks))
            )
            self._tables.append((kind_bitmap, offsets, entries))

    def search(self, queries: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching queries and stored fingerprints. Pairs may repeat."""
        matches = []
        for (shift, width), (kind_bitmap, offsets, entries) in zip(
            _BIT_BLOCKS, self._tables
        ):
            keys = _block(queries, shift, width)
            query_idx = np.flatnonzero(kind_bitmap.take(keys) & (1 << kind % 8) != 0)
            starts = offsets[keys[query_idx]]
            counts = offsets[keys[query_idx] + 1] - starts
            query_idx = np.repeat(query_idx, counts)
            stored_idx = entries[concat_ranges(starts, counts)]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
                <= self._radius
            )
            matches.append(np.stack([query_idx[in_radius], stored_idx[in_radius]]))
        pairs = np.concatenate(matches, axis=1)
        return tuple(pairs[:, self._kinds[pairs[1]] == kind])


def _block(fingerprints: np.ndarray, shift: int, width: int) -> np.ndarray:
    return (fingerprints >> shift & 2**width - 1).view(np.int64)


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return every ``width``-bit mask with at most ``max_flips`` bits set."""
    bits = [1 << position for position in range(width)]
    return np.array(
        [
            sum(subset)
            for count in range(max_flips + 1)
            for subset in combinations(bits, count)
        ]
    )
