"""Exact quantiles and quantile-based winsorization for columns of any size."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, posexplode

from panelmill.functions.numeric import clip
from panelmill.operators.value_cells import MAX_SORT_ROWS, coarse_bin, refine_bin
from panelmill.storage.scratch import create_local_df

Name = TypeVar("Name", bound=Hashable)
Quantiles = tuple[float | None, ...]

_BUCKET_SCHEMA = (
    "column_no int, total bigint, below bigint, n bigint, lo double, hi double"
)


class QuantileBucket(NamedTuple):
    """A bucket of `n` values in [`lo`, `hi`]. `below` of the column's `total` values are less than `lo`."""

    column_no: int
    total: int
    below: int
    n: int
    lo: float
    hi: float


def exact_quantiles(
    df: DataFrame,
    columns: Mapping[Name, Column] | Sequence[str],
    probabilities: Sequence[float],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> dict[Name, Quantiles]:
    """Compute each quantile q of each column's non-null values, interpolating linearly at position q * (n - 1).

    Spark's `percentile` would collect all distinct values in one task. Instead, this iteratively refines the buckets
    containing the target ranks (see `value_cells`), for all columns at once. It scans `df` twice, plus once for every
    4,000-fold increase in bucket size beyond `max_sort_rows`, so `df` should be cheap to rescan. Each scan returns at
    most two rows per quantile. A column with no non-null values has None for every quantile.
    """
    if not isinstance(columns, Mapping):
        columns = {name: col(name) for name in columns}
    if not columns:
        return {}
    exploded = posexplode(array(*columns.values()).cast("array<double>")).alias(
        "column_no", "value"
    )
    values_df = df.select(exploded).dropna()

    counts_df = _count_per_bucket(values_df.withColumn("skipped", lit(0)), coarse_bin())
    total = F.sum("n").over(Window.partitionBy("column_no", "skipped"))
    buckets = _select_quantile_buckets(
        counts_df.withColumn("total", total), probabilities
    )
    resolved = refine_buckets(values_df, buckets, probabilities, max_sort_rows)
    return {
        name: tuple(
            interpolate([b for b in resolved if b.column_no == column_no], q)
            for q in probabilities
        )
        for column_no, name in enumerate(columns)
    }


def refine_buckets(
    df: DataFrame,
    buckets: Sequence[QuantileBucket],
    probabilities: Sequence[float],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> list[QuantileBucket]:
    """Split `buckets` of (column_no, value) rows until those adjacent to a quantile each hold one distinct value."""
    resolved = [bucket for bucket in buckets if bucket.lo == bucket.hi]
    while unresolved := [bucket for bucket in buckets if bucket.lo < bucket.hi]:
        ranges_df = broadcast(
            create_local_df(df.sparkSession, unresolved, _BUCKET_SCHEMA)
        )
        in_range = (
            df.join(ranges_df, "column_no")
            .where("value BETWEEN lo AND hi")
            .withColumnRenamed("below", "skipped")
        )
        buckets = _select_quantile_buckets(
            _count_per_bucket(in_range, refine_bin(max_sort_rows), "total"),
            probabilities,
        )
        resolved += [bucket for bucket in buckets if bucket.lo == bucket.hi]
    return resolved


def interpolate(buckets: Sequence[QuantileBucket], q: float) -> float | None:
    """Interpolate quantile `q` from one column's buckets, as returned by `refine_buckets`."""
    if not buckets:
        return None
    position = q * (buckets[0].total - 1)
    lower, upper = (
        next(
            bucket.lo
            for bucket in buckets
            if bucket.below <= rank < bucket.below + bucket.n
        )
        for rank in (math.floor(position), math.ceil(position))
    )
    return (
        lower
        if lower == upper
        else lower + (upper - lower) * (position - math.floor(position))
    )


def exact_median(df: DataFrame, column: str) -> float | None:
    return exact_quantiles(df, [column], [0.5])[column][0]


def winsorize(df: DataFrame, bounds: Mapping[str, Quantiles]) -> DataFrame:
    """Clip each column that has (lower, upper) `bounds`. Nulls are preserved, and a bound of None is ignored."""
    df_columns = set(df.columns)
    return df.withColumns(
        {
            name: clip(col(name), *limits)
            for name, limits in bounds.items()
            if name in df_columns
        }
    )


def bounds_to_df(spark: SparkSession, bounds: Mapping[str, Quantiles]) -> DataFrame:
    """Convert clipping bounds to a DataFrame of (metric, lower_bound, upper_bound)."""
    rows = [(metric, *limits) for metric, limits in bounds.items()]
    return create_local_df(
        spark, rows, "metric string, lower_bound double, upper_bound double"
    )


def bounds_from_df(df: DataFrame) -> dict[str, Quantiles]:
    """Collect clipping bounds from a DataFrame created by `bounds_to_df`."""
    return {metric: (lower, upper) for metric, lower, upper in df.collect()}


def _count_per_bucket(df: DataFrame, bucket: Column, *extra_keys: str) -> DataFrame:
    """Count the values in each bucket. `skipped` is the number of values below the range being split."""
    return df.groupBy("column_no", "skipped", *extra_keys, bucket.alias("cell")).agg(
        expr("count(*) AS n"), expr("min(value) AS lo"), expr("max(value) AS hi")
    )


def _select_quantile_buckets(
    counts_df: DataFrame, probabilities: Sequence[float]
) -> list[QuantileBucket]:
    """Collect the buckets that contain a rank adjacent to any quantile's position."""
    below_sql = "skipped + sum(n) OVER (PARTITION BY column_no, skipped ORDER BY lo) - n AS below"
    positions = [f"{float(q)!r}D * (total - 1)" for q in probabilities]
    predicate = " OR ".join(
        f"({position} > below - 1 AND {position} < below + n)" for position in positions
    )
    buckets_df = counts_df.selectExpr(
        "column_no", "total", below_sql, "n", "lo", "hi"
    ).where(predicate)
    return [QuantileBucket(*row) for row in buckets_df.collect()]
