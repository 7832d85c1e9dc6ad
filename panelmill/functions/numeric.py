"""Null-preserving arithmetic that never raises, with or without ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    covar_samp,
    exp,
    lit,
    log,
    nanvl,
    sequence,
    stddev_samp,
    transform,
    try_divide,
    try_multiply,
    when,
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity keeps finite values and makes the rest NaN, and it evaluates `value` only once.
    return nanvl(value % math.inf, lit(None))


def log_ratio(current: Column, previous: Column) -> Column:
    """Return ln(current / previous), or null if the ratio is undefined, non-positive or infinite."""
    return finite_or_null(log(try_divide(current, previous)))


def clip(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clip `value` to the given bounds. Null values are preserved, and null bounds are ignored."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def safe_percent(
    numerator: Column | str, denominator: Column | str, of_nothing: float | None = 0.0
) -> Column:
    """Return 100 * numerator / denominator, or `of_nothing` if the denominator is 0 or either input is null."""
    return coalesce(
        try_divide(try_multiply(lit(100.0), numerator), denominator), lit(of_nothing)
    )


def sum_columns(columns: Sequence[Column]) -> Column:
    """Sum `columns` row-wise, using pairwise addition to keep the expression tree shallow for wide tables."""
    if len(columns) < 2:
        return columns[0] if columns else lit(0)
    mid = len(columns) // 2
    return sum_columns(columns[:mid]) + sum_columns(columns[mid:])


def sample_std(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation.

    Constant input gives exactly 0, avoiding the floating-point error from merging partial aggregates.
    """
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def pearson_corr(a: Column | str, b: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    return try_divide(covar_samp(a, b), sample_std(a) * sample_std(b))


def normal_density(x: Column, mean: Column, std: Column) -> Column:
    """Evaluate the normal probability density function at `x`."""
    z = try_divide(x - mean, std)
    return try_divide(exp(-0.5 * z * z), std * math.sqrt(2 * math.pi))


def kolmogorov_sf(t: Column) -> Column:
    """Evaluate the survival function of the limiting Kolmogorov distribution at `t`."""
    terms = transform(
        sequence(lit(1), lit(100)),
        lambda k: F.pow(-1.0, k - 1) * exp(-2 * F.pow(k * t, 2)),
    )
    # Below 0.2 the series converges too slowly, and the tail probability is 1 to twelve decimal places.
    return when(t < 0.2, 1.0).otherwise(
        2 * aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    )
