"""Conversions between Arrow batches and NumPy arrays, for code that runs inside tasks."""

import io
from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def stack_columns(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a matrix with one row per input column. Nulls become NaN."""
    return np.array([column.to_numpy(zero_copy_only=False) for column in columns])


def from_lists(lists: pa.ListArray) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. Requires one or more lists of equal length."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray, is_null: np.ndarray | None = None) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if is_null is None else pa.array(is_null)
    )


def to_bytes(array: np.ndarray) -> bytes:
    """Serialize an array with its shape and dtype into one binary value, avoiding per-element processing in Spark."""
    buffer = io.BytesIO()
    np.save(buffer, np.ascontiguousarray(array))
    return buffer.getvalue()


def from_bytes(value: pa.BinaryScalar) -> np.ndarray:
    return np.load(pa.BufferReader(value.as_buffer()))


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can represent them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
