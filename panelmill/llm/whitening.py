"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

Spark computes the means first and the centred cross-products second, so a large common offset causes no loss of
precision. Vectors are never shuffled. Only the covariance matrix, whose size depends on the dimension alone, is
collected to the driver, where `spectrum` computes its leading eigenpairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    desc,
    size,
    sort_array,
    struct,
    try_sum,
)

from panelmill.llm.reduction import (
    vectors_to_matrix,
    matrix_to_vectors,
    sum_over_batches,
)
from panelmill.llm.spectrum import leading_eigenpairs


class Moments(NamedTuple):
    """Count, sums, means and population covariance of a set of vectors. Integer sums are exact, or None on overflow."""

    n: int
    sums: list
    means: np.ndarray
    covariance: np.ndarray


class WhiteningModel(NamedTuple):
    """Principal `components` (one per row) in descending order of `variances`, and the moments they were fitted on."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def fit_whitening(
    df: DataFrame, n_components: int = 8, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on the vectors that `measure` includes. The covariance matrix must fit in memory.

    Zero-variance directions cannot be whitened, so the number of components is capped at the rank of the covariance.
    There are none for an empty input, a single vector or identical vectors. Components with equal variance form an
    arbitrary orthonormal basis of their eigenspace.
    """
    moments = measure(df, column)
    if not np.isfinite(moments.covariance).all():
        raise OverflowError(f"the covariance of {column} exceeds the range of doubles")
    return WhiteningModel(
        moments, *leading_eigenpairs(moments.covariance, n_components)
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add the whitened vector as `output_column`, keeping only rows whose vector is finite and of the model's dimension.

    Duplicate rows are preserved, and an existing `output_column` is overwritten.
    """
    means = model.moments.means
    projection = model.components.T / np.sqrt(model.variances)

    def project(batch: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            (vectors_to_matrix(batch, len(means)) - means) @ projection
        )

    whitened = arrow_udf(project, "array<double>")(col(column))
    return df.where(_is_finite(column) & (size(column) == len(means))).withColumn(
        output_column, whitened
    )


def measure(df: DataFrame, column: str) -> Moments:
    """Compute the moments of an array column in two passes. Vectors are not deduplicated.

    Vectors that are null or empty, or contain a null, NaN or infinite element, are excluded. Only vectors of the most
    common dimension are used, with ties going to the largest dimension.
    """
    finite_df = df.where(_is_finite(column)).select(col(column).alias("vector"))
    elements = finite_df.selectExpr(
        "size(vector) AS width", "posexplode(vector) AS (place, entry)"
    )
    position_stats = elements.groupBy("width", "place").agg(
        count("*").alias("n"), struct(try_sum("entry"), avg("entry")).alias("totals")
    )
    stats_by_dim = position_stats.groupBy("n", "width").agg(
        sort_array(collect_list(struct("place", "totals")))["totals"]
    )
    n, dim, stats = stats_by_dim.orderBy(desc("n"), desc("width")).first() or (0, 0, [])
    if not n:
        return Moments(0, [], np.empty(0), np.empty((0, 0)))
    means = np.array([mean for _, mean in stats])

    def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = vectors_to_matrix(batch["vector"], dim) - means
        return centred.T @ centred

    scatter = sum_over_batches(
        finite_df.where(size("vector") == dim), compute_scatter, (dim, dim)
    )
    return Moments(n, [total for total, _ in stats], means, scatter / n)


def identity_error(whitened_df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix, or 0 with no vectors."""
    covariance = measure(whitened_df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _is_finite(column: str) -> Column:
    elements = col(column).cast("array<double>")
    # array_contains returns null if there is no match and an element is null, so such vectors are filtered out too.
    return (
        ~array_contains(elements, np.nan)
        & (array_min(elements) > -np.inf)
        & (array_max(elements) < np.inf)
    )
