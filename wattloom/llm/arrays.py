"""NumPy helpers for ragged arrays, stored as flat values with group offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first element is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Reduce each run and broadcast the result to all of its elements."""
    starts, lengths = runs(is_start)
    return np.repeat(reduction.reduceat(values, starts), lengths)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts, lengths = runs(changes(sorted_values))
    return sorted_values[starts], lengths


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices by weight. Each may exceed ``limit`` by less than its last item's weight."""
    starts, lengths = runs(changes(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group, and sort them by group and start."""
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = np.cumsum(changes(group_ids)) << 32
    is_start = np.ones(len(group_ids), bool)
    is_start[1:] = (starts + group_offsets)[1:] > np.maximum.accumulate(
        ends + group_offsets
    )[:-1]
    first_indices = np.flatnonzero(is_start)
    return (
        group_ids[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def to_lists(values, lengths) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and lengths of a list column. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )
