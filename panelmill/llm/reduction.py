"""Distributed sums of fixed-size arrays over a DataFrame, used to compute the statistics for fitting models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Arrays are shuffled as rows of this many columns, so Spark can sum them across many tasks with code generation.
_WIDTH = 16


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `batch_fn` over all batches of `df`. Each task computes a partial sum, and only the total is collected."""
    size = math.prod(shape)
    value_cols = [f"lane_{i}" for i in range(_WIDTH)]
    padded_shape = (-(-size // _WIDTH), _WIDTH)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(padded_shape)
        for batch in batches:
            partial_sum.ravel()[:size] += batch_fn(batch).ravel()
        nonzero_rows = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *partial_sum[nonzero_rows].T], ["place", *value_cols]
        )

    partial_sums_df = df.mapInArrow(
        sum_partition,
        ", ".join(["place long", *[f"{name} double" for name in value_cols]]),
    )
    row_indices, *sums = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("place")
        .sum(*value_cols)
        .toArrow()
        .columns
    )
    total = np.zeros(padded_shape)
    total[row_indices] = np.column_stack(sums)
    return total.ravel()[:size].reshape(shape)


def vectors_to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert an Arrow array of length-`dim` lists, with no nulls, to a float64 matrix with one row per list."""
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), dim)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of `vectors_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
