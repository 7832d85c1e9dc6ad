"""Per-entity time series operators.

All expect at most one row per entity and `date`. This bounds each window partition by the number of calendar days,
regardless of skew in the raw data. Operators partitioned by the same entity share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    first,
    isnull,
    lag,
    last,
    lit,
    row_number,
    try_divide,
    when,
)

from panelmill.functions.numeric import log_ratio


def entity_window(*entity: str) -> WindowSpec:
    """Return a window partitioned by the `entity` columns (`ticker` by default) and ordered by date."""
    return Window.partitionBy(*entity or ["ticker"]).orderBy("date")


def expanding_window(*entity: str) -> WindowSpec:
    """Return a window over an entity's rows up to and including the current row."""
    return entity_window(*entity).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def running_count(*entity: str) -> Column:
    """Count an entity's rows up to and including the current row."""
    return row_number().over(entity_window(*entity)).cast("bigint")


def forward_fill(value: Column | str, *entity: str) -> Column:
    """Return the latest non-null `value` at or before each row, with no lookback limit."""
    return last(value, ignorenulls=True).over(expanding_window(*entity))


def previous_value(value: Column | str, *entity: str) -> Column:
    """Return the latest non-null `value` strictly before each row."""
    return last(value, ignorenulls=True).over(
        entity_window(*entity).rowsBetween(Window.unboundedPreceding, -1)
    )


def with_log_return(df: DataFrame) -> DataFrame:
    """Add `return`, ln(close / the ticker's previous close), across any date gap. Null closes are skipped."""
    return df.withColumn("return", log_ratio(col("close"), previous_value("close")))


def log_returns(prices_df: DataFrame) -> DataFrame:
    """Compute (date, ticker, return), dropping each ticker's first price and any non-finite returns."""
    return with_log_return(prices_df).select("date", "ticker", "return").dropna()


def cumulative_returns(prices_df: DataFrame) -> DataFrame:
    """Compute simple returns and the growth factor since the first price. Both are null in a ticker's first row."""
    simple_return = try_divide("close", lag("close").over(entity_window())) - 1
    first_close = first("close").over(
        entity_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    growth = try_divide("close", first_close)
    return prices_df.select(
        "date",
        "ticker",
        simple_return.alias("simple_return"),
        growth.alias("cumulative"),
    )


def with_date_gaps(df: DataFrame, entity: str = "ticker") -> DataFrame:
    """Add `prev_date` and `gap_days`, the number of calendar days since that date."""
    with_prev_date = df.withColumn("prev_date", lag("date").over(entity_window(entity)))
    return with_prev_date.withColumn("gap_days", datediff("date", "prev_date"))


def with_rolling_sums(
    df: DataFrame, values: Mapping[str, Column], window_size: int, *entity: str
) -> DataFrame:
    """Add the sum of each of `values` over the last `window_size` rows, or all rows so far if there are fewer.

    Spark recomputes a sliding frame for every row. Differencing cumulative sums costs the same for any window size.
    """
    cumsum_df = df.withColumns(
        {
            name: F.sum(value).over(expanding_window(*entity))
            for name, value in values.items()
        }
    )
    return cumsum_df.withColumns(
        {
            name: col(name) - lag(name, window_size, 0).over(entity_window(*entity))
            for name in values
        }
    )


def rolling_mean(
    value: Column | str, window: WindowSpec, window_size: int, min_periods: int
) -> Column:
    """Average the non-null values in the last `window_size` rows; null if there are fewer than `min_periods`."""
    frame = window.rowsBetween(1 - window_size, Window.currentRow)
    return when(count(value).over(frame) >= min_periods, avg(value).over(frame))


def interpolate_linear(
    df: DataFrame, column: str, limit: int, entity: str
) -> DataFrame:
    """Fill the first `limit` rows of each run of nulls by linear interpolation on row position.

    Trailing nulls are forward-filled, up to the same limit. Leading nulls stay null.
    """
    numbered_df = df.withColumn("_row", running_count(entity))
    points = numbered_df.withColumn(
        "_point",
        expr(f"IF(`{column}` IS NULL, NULL, struct(_row AS x, `{column}` AS y))"),
    )
    next_point = expr(
        f"lead(_point) IGNORE NULLS OVER (PARTITION BY `{entity}` ORDER BY date)"
    )
    with_endpoints = points.withColumns(
        {"_from": forward_fill("_point", entity), "_to": next_point}
    )
    delta_sql = "coalesce((_to.y - _from.y) / (_to.x - _from.x) * (_row - _from.x), 0)"
    filled = expr(
        f"coalesce(`{column}`, IF(_row - _from.x <= {int(limit)}, _from.y + {delta_sql}, NULL))"
    )
    return with_endpoints.withColumn(column, filled).select(df.columns)


def find_null_runs(df: DataFrame, column: str, entity: str) -> DataFrame:
    """Find every maximal run of consecutive nulls in `column`: (entity, first_date, last_date, n_rows)."""
    nulls_df = df.withColumn(
        "_run", count(column).over(expanding_window(entity))
    ).where(isnull(column))
    aggregates = [
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_rows"),
    ]
    return nulls_df.groupBy(entity, "_run").agg(*aggregates).drop("_run")


def asof_join(
    left: DataFrame, right: DataFrame, columns: Sequence[str], entity: str = "ticker"
) -> DataFrame:
    """Add to each `left` row the entity's latest non-null `right` value of each column at or before its date.

    Both sides are unioned and forward-filled in one window, which avoids the row explosion of a range join.
    """
    tagged_right = right.select(entity, "date", *columns, lit(False).alias("_is_left"))
    combined_df = left.withColumn("_is_left", lit(True)).unionByName(
        tagged_right, allowMissingColumns=True
    )
    window = Window.partitionBy(entity).orderBy("date", "_is_left")
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_df = combined_df.withColumns(
        {column: last(column, ignorenulls=True).over(frame) for column in columns}
    )
    return filled_df.where("_is_left").drop("_is_left")


def merge_intervals(
    intervals_df: DataFrame, max_gap_days: int, entity: str = "ticker"
) -> DataFrame:
    """Merge an entity's (first_date, last_date, n_days) intervals that overlap or are at most `max_gap_days` apart."""
    window = Window.partitionBy(entity).orderBy("first_date", "last_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "_starts", datediff("first_date", prev_max_end) > max_gap_days
    )
    numbered_df = flagged_df.withColumn("_spell", count_if("_starts").over(window))
    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    return (
        numbered_df.groupBy(entity, "_spell")
        .agg(*date_bounds, F.sum("n_days").alias("n_days"))
        .drop("_spell")
    )
