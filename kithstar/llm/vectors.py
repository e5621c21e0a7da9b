"""Helpers for validating vector columns and converting between Arrow arrays and matrices."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector_col: str) -> Column:
    """Return whether the vector is non-null and contains only finite values."""
    # Unlike a lambda, array_contains supports codegen. It returns null if there is no match and the
    # vector contains a null.
    doubles = F.col(vector_col).cast("array<double>")
    nan, pos_inf, neg_inf = (
        F.array_contains(doubles, x) for x in (math.nan, math.inf, -math.inf)
    )
    return (nan | pos_inf | neg_inf).eqNullSafe(False)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to zero-padded rows of doubles. No vector may be longer than `dimension`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def split_by_length(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by its `length` column, yielding (length, sub-batch) pairs."""
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            yield length, batch.filter(lengths == length)
