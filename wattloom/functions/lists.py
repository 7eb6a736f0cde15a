"""Convert between Arrow list columns and zero-padded matrices, so NumPy can process many series at once."""

import numpy as np
import pyarrow as pa


def list_lengths(list_array: pa.Array) -> np.ndarray:
    return list_array.value_lengths().fill_null(0).to_numpy()


def to_matrix(
    list_array: pa.Array, min_width: int, align_end: bool = False
) -> np.ndarray:
    """Build a matrix with one row per list, zero-padded on the right, or on the left if ``align_end`` is set."""
    lengths = list_lengths(list_array)
    value_mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask[:, ::-1] if align_end else value_mask] = (
        list_array.flatten().to_numpy(zero_copy_only=False)
    )
    return matrix


def to_lists(matrix: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the first ``lengths[i]`` values of each row ``i``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    )
