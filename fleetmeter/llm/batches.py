"""Helpers for size-bounded text batches in Python workers and for ragged NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
ROW_BYTES = 128


def to_valid_utf8(col_name: str) -> Column:
    """Make a text column safe to decode in Python: replace invalid UTF-8 and map null to empty."""
    return make_valid_utf8(coalesce(col(col_name), lit(""))).alias(col_name)


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split rows into slices holding one text of any length plus at most ``max_bytes`` more."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    split_points = np.flatnonzero(
        np.diff(end_offsets // max_bytes, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*split_points, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the size of its ``text`` column, using ``iter_slices``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], max_bytes)
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers modulo 2**64. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))
