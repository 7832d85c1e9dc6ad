"""Build the trading calendar and align irregular observations to it.

A calendar has one row per date, so at most 366 rows per year regardless of the number of tickers. That makes it safe
for these operators to broadcast it and to sort it in a single partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    explode,
    greatest,
    lead,
    least,
    sequence,
    sort_array,
    unix_date,
)

from panelmill.operators.temporal import entity_window
from panelmill.storage.scratch import materialize


def build_trading_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct dates in `df` with a zero-based index, as (day_no, date, next_date)."""
    day_struct_expr = (
        "(date, i) -> struct(i AS day_no, date AS date, get(dates, i + 1) AS next_date)"
    )
    return materialize(
        _collect_sorted_dates(df).selectExpr(
            f"inline(transform(dates, {day_struct_expr}))"
        )
    )


def floor_to_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the latest `trading_date` on or before `date`, and its `day_no`. Rows before the calendar are dropped."""
    # Mapping every calendar day to its trading date turns the as-of join into an equi-join.
    explode_days_expr = "explode(sequence(unix_date(date), unix_date(coalesce(next_date - 1, date)))) AS _day"
    lookup = calendar.selectExpr(explode_days_expr, "date AS trading_date", "day_no")
    last_date = calendar.agg(F.max("date")).scalar()
    keyed_df = df.withColumn("_day", unix_date(least("date", last_date)))
    return keyed_df.join(broadcast(lookup), "_day").drop("_day")


def ceil_to_calendar(df: DataFrame, date_col: Column, calendar: DataFrame) -> DataFrame:
    """Add the first `trading_date` on or after `date_col`, and its `day_no`. Rows after the calendar are dropped."""
    explode_days_expr = (
        "explode(sequence(unix_date(date) + 1, unix_date(next_date))) AS _day"
    )
    later_days = calendar.where("next_date IS NOT NULL").selectExpr(
        explode_days_expr, "next_date AS trading_date", "day_no + 1"
    )
    first_day = calendar.where("day_no = 0").selectExpr(
        "unix_date(date) AS _day", "date AS trading_date", "day_no"
    )
    keyed_df = df.withColumn(
        "_day", unix_date(greatest(date_col, calendar.agg(F.min("date")).scalar()))
    )
    return keyed_df.join(broadcast(first_day.union(later_days)), "_day").drop("_day")


def forward_fill_to_calendar(
    df: DataFrame, calendar: DataFrame, columns: Sequence[str], every_day: bool = True
) -> DataFrame:
    """Forward-fill `columns` to produce one row per ticker for every trading date in its date range.

    Each observation is aligned to the latest trading date on or before its own date. If several align to the same
    date, the latest non-null value is used. Observations aligned outside the range are dropped. The window runs over
    observed rows only, and each is then exploded up to the next observation, which avoids building or joining a
    ticker-by-date grid.

    Args:
        df: (date, ticker, first_date, last_date, *columns), with a row on the first and last date of each range.
        every_day: If false, omit trading dates that have no aligned row.

    Returns:
        (date, ticker, *columns), plus `<column>_age`: the number of trading days since each value's aligned date.
    """
    aligned_df = floor_to_calendar(df, calendar).where(
        "trading_date BETWEEN first_date AND last_date"
    )
    running_window = "OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING)"
    filled_df = aligned_df.selectExpr(
        "ticker",
        "day_no",
        "coalesce(lead(day_no) OVER (PARTITION BY ticker ORDER BY date) - 1, day_no) AS _until",
        *[
            f"last(`{column}`, true) {running_window} AS `{column}`"
            for column in columns
        ],
        *[
            f"max(IF(`{column}` IS NULL, NULL, day_no)) {running_window} AS `{column}_landed`"
            for column in columns
        ],
    )
    daily_df = filled_df.where("day_no <= _until")
    daily_df = (
        daily_df.withColumn("day_no", explode(sequence("day_no", "_until")))
        if every_day
        else daily_df
    )
    return daily_df.join(broadcast(calendar), "day_no").selectExpr(
        "date",
        "ticker",
        *[f"`{column}`" for column in columns],
        *[f"day_no - `{column}_landed` AS `{column}_age`" for column in columns],
    )


def nullify_stale_values(
    filled_df: DataFrame, max_ages: Mapping[str, int]
) -> DataFrame:
    """Return (date, ticker, *max_ages) from `forward_fill_to_calendar`, with values past their maximum age set to null."""
    value_exprs = [
        f"IF(`{column}_age` <= {int(max_age)}, `{column}`, NULL) AS `{column}`"
        for column, max_age in max_ages.items()
    ]
    return filled_df.selectExpr("date", "ticker", *value_exprs)


def find_calendar_gaps(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return (date, ticker) for each trading date with no price between a ticker's first and last price."""
    indexed_prices = prices.join(broadcast(calendar), "date")
    gaps = indexed_prices.withColumn(
        "next_no", lead("day_no").over(entity_window())
    ).where("next_no > day_no + 1")
    missing_days = gaps.selectExpr(
        "ticker", "explode(sequence(day_no + 1, next_no - 1)) AS day_no"
    )
    return missing_days.join(broadcast(calendar), "day_no").select("date", "ticker")


def select_evenly_spaced_dates(df: DataFrame, count: int) -> DataFrame:
    """Return a `date` column of up to `count` distinct dates from `df`, evenly spaced from the first to the last."""
    index_expr = (
        f"int(least(bigint(size(dates)) * i DIV {max(count - 1, 1)}, size(dates) - 1))"
    )
    dates_expr = f"array_distinct(transform(sequence(0, {count - 1}), i -> get(dates, {index_expr})))"
    return (
        _collect_sorted_dates(df).selectExpr(f"explode({dates_expr}) AS date").dropna()
    )


def _collect_sorted_dates(df: DataFrame) -> DataFrame:
    return (
        df.select("date")
        .distinct()
        .agg(sort_array(collect_list("date")).alias("dates"))
    )
