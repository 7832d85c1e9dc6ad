"""Ordinal and one-hot encoding of categorical columns."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from panelmill.storage.scratch import create_local_df, materialize

# Columns with at most this many distinct values are indexed on the driver and the mapping is broadcast.
LOW_CARDINALITY_THRESHOLD = 2_000


def assign_ordinal_ids(
    df: DataFrame,
    column: str,
    id_column: str,
    max_local_values: int = LOW_CARDINALITY_THRESHOLD,
) -> tuple[DataFrame, int]:
    """Assign consecutive zero-based ids to the distinct strings in a column, in code-point order.

    Returns:
        The (column, id_column) mapping table and its row count.
    """
    spark = df.sparkSession
    distinct_df = df.select(column).dropna().distinct()
    local_values = [value for (value,) in distinct_df.take(max_local_values + 1)]
    if len(local_values) <= max_local_values:
        mapping = [(value, index) for index, value in enumerate(sorted(local_values))]
        return broadcast(
            create_local_df(spark, mapping, f"{column} string, {id_column} bigint")
        ), len(local_values)

    # Too many values to collect: sort globally, index within each partition, then offset by earlier partitions' sizes.
    index_columns = {
        "task": spark_partition_id(),
        "slot": monotonically_increasing_id(),
    }
    sorted_df = materialize(distinct_df.orderBy(column).withColumns(index_columns))
    partition_stats = sorted(
        sorted_df.groupBy("task").agg(F.min("slot"), count("*")).collect()
    )
    *starts, total = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(
            partition_stats, starts, strict=True
        )
    ]
    with_offsets = sorted_df.join(
        broadcast(create_local_df(spark, offsets, "task int, shift bigint")), "task"
    )
    return (
        with_offsets.select(column, (col("slot") + col("shift")).alias(id_column)),
        total,
    )


def one_hot(index: Column, size: int) -> Column:
    """Return an array of `size` doubles with 1 at `index` and 0 elsewhere. A null index gives all zeros."""
    n_leading, zero = index.cast("int"), lit(0.0)
    vector = concat(
        array_repeat(zero, n_leading),
        array(lit(1.0)),
        array_repeat(zero, size - 1 - n_leading),
    )
    return coalesce(vector, array_repeat(zero, size))
