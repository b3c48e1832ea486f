"""Cosines of blocks of vectors inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fitwright.operators.batches import to_matrix

_MAX_PRODUCT_CELLS = 2**20


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of non-zero vectors as a matrix whose rows have length 1."""
    matrix = to_matrix(vectors).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def row_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, so that a pair gets the same value wherever and whichever way it is met."""
    return np.clip((left * right).sum(axis=1), -1, 1)


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Ranges of rows whose product with ``n_columns`` vectors stays small."""
    step = max(_MAX_PRODUCT_CELLS // n_columns, 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))
