"""Exact similarity search for the text passages that best match a set of items.

A passage can meet a weighted Jaccard threshold only if it contains that fraction of the item's
weight. The items' shingles are therefore looked up at every word position, and all passages around
sufficiently dense clusters of hits are scored using prefix sums.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from fleetmeter.llm.batches import lengths_to_offsets, concat_ranges, segment_sums
from fleetmeter.llm.words import shingle_hashes

# Weights are summed as fixed-point integers so that equally similar passages tie exactly.
_FIXED_POINT_SCALE = 1 << 32
# The low bits of a hash index a prefilter table that cheaply rejects most unindexed shingles.
_LOW_BITS_MASK = (1 << 21) - 1


class PassageIndex:
    """Index of one or more items, each defined by its word count, sorted shingles and weights."""

    def __init__(
        self,
        lengths: Sequence[int],
        shingles: Sequence[np.ndarray],
        weights: Sequence[np.ndarray],
        width: int,
        threshold: float,
    ):
        self._widths = np.minimum(lengths, width)
        self._spans = lengths - self._widths + 1
        self._bounds = lengths_to_offsets(list(map(len, shingles)))
        self._known, self._numbers = np.unique(
            np.concatenate(shingles), return_inverse=True
        )
        self._weights = np.ceil(np.concatenate(weights) * _FIXED_POINT_SCALE).astype(
            np.int64
        )
        self._totals = segment_sums(self._weights, self._bounds)
        # Allow for rounding error: each weight was rounded up by less than 1.
        self._needed = threshold * (self._totals - np.diff(self._bounds))
        self._present = np.zeros(_LOW_BITS_MASK + 1, bool)
        self._present[self._known & _LOW_BITS_MASK] = True

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text, item, start)`` for the best passage of each candidate text-item pair.

        A pair is a candidate if it could meet the threshold. Ties go to the earliest passage.
        """
        for width in np.unique(self._widths).tolist():
            shingles = shingle_hashes(words, width)
            positions, posting_starts, counts = self._occurrences(
                shingles, offsets, width
            )
            matched_weights = segment_sums(self._weights * (counts > 0), self._bounds)
            for item in np.flatnonzero(
                (self._widths == width) & (matched_weights >= self._needed)
            ).tolist():
                item_slice = slice(*self._bounds[item : item + 2])
                hits = positions[
                    concat_ranges(posting_starts[item_slice], counts[item_slice])
                ]
                order = np.argsort(hits)
                weights = np.repeat(self._weights[item_slice], counts[item_slice])[
                    order
                ]
                yield from self._best_passages(
                    item, hits[order], weights, shingles, offsets
                )

    def _occurrences(
        self, shingles: np.ndarray, offsets: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hit positions and the start and length of each item shingle's posting list."""
        positions = np.flatnonzero(self._present.take(shingles & _LOW_BITS_MASK))
        positions = positions[
            positions + width <= offsets[np.searchsorted(offsets, positions, "right")]
        ]
        shingle_ids = np.searchsorted(self._known, shingles[positions])
        is_indexed = self._known.take(shingle_ids, mode="clip") == shingles[positions]
        positions = positions[is_indexed]
        shingle_ids = shingle_ids[is_indexed]
        counts = np.bincount(shingle_ids, minlength=len(self._known))
        return (
            positions[np.argsort(shingle_ids)],
            lengths_to_offsets(counts)[self._numbers],
            counts[self._numbers],
        )

    def _best_passages(
        self,
        item: int,
        hits: np.ndarray,
        weights: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
    ) -> list[tuple[int, int, int]]:
        """Return each text's best passage, given the positions and weights of the item's hits."""
        span = self._spans[item]
        prefix_sums = lengths_to_offsets(weights)
        window_weights = (
            prefix_sums[np.searchsorted(hits, hits + span)] - prefix_sums[:-1]
        )
        # Any passage that meets the threshold has one of these anchors as its first hit.
        anchors = hits[window_weights >= self._needed[item]]
        if not len(anchors):
            return []
        text_indices = _find_text_indices(anchors, offsets)
        range_starts = np.maximum(anchors - span + 1, offsets[text_indices])
        range_stops = np.minimum(
            anchors + span, offsets[text_indices + 1] - self._widths[item] + 1
        )
        starts = _union_ranges(range_starts, anchors + 1)
        positions = _union_ranges(range_starts, range_stops)

        # Deduplicate shingles within each passage by counting only the first occurrence.
        min_starts = np.maximum(
            positions - span + 1, offsets[_find_text_indices(positions, offsets)]
        )
        min_starts = np.maximum(
            min_starts, _find_previous_occurrences(shingles[positions], positions) + 1
        )
        enter_idx = np.searchsorted(starts, min_starts)
        exit_idx = np.searchsorted(starts, positions, "right")

        def sum_per_passage(values: np.ndarray) -> np.ndarray:
            deltas = np.zeros(len(starts) + 1, np.int64)
            np.add.at(deltas, enter_idx, values)
            np.subtract.at(deltas, exit_idx, values)
            return np.cumsum(deltas[:-1])

        hit_idx = np.searchsorted(hits, positions).clip(max=len(hits) - 1)
        is_hit = hits[hit_idx] == positions
        union_weights = self._totals[item] + sum_per_passage(
            _FIXED_POINT_SCALE * ~is_hit
        )
        similarities = sum_per_passage(weights[hit_idx] * is_hit) / union_weights
        passage_text_indices = _find_text_indices(starts, offsets)
        text_indices, group_starts = np.unique(passage_text_indices, return_index=True)
        best_starts = starts[
            np.lexsort((-similarities, passage_text_indices))[group_starts]
        ]
        return [
            (text_idx, item, start)
            for text_idx, start in zip(text_indices.tolist(), best_starts.tolist())
        ]


def _find_text_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _union_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the distinct integers covered by the ranges. Starts and stops must both be sorted."""
    starts = np.maximum(starts, np.concatenate([[0], stops[:-1]]))
    return concat_ranges(starts, stops - starts)


def _find_previous_occurrences(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the position of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    duplicate_idx = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    previous = np.full(len(values), -1)
    previous[order[duplicate_idx + 1]] = positions[order[duplicate_idx]]
    return previous
