"""Date expressions, including train/validation/test periods and weekdays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    get,
    lit,
    pmod,
    unix_micros,
    weekday,
    when,
)

from panelmill.settings import Settings

PERIODS = ("train", "val", "test")

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def day(value: date | None) -> Column:
    """Return a date literal without any time zone conversion."""
    return expr(f"DATE '{value.isoformat()}'" if value else "CAST(NULL AS DATE)")


def next_utc_date(timestamp: Column | str) -> Column:
    """Return the day after a timestamp's UTC date, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int")
        + 1
    )


def is_in_training_period(settings: Settings) -> Column:
    """Return whether a row's `date` falls in the training period."""
    return col("date") <= day(settings.train_end)


def period(date_col: Column, settings: Settings) -> Column:
    """Return the period a date falls in: 'train', 'val' or 'test'."""
    train, val, test = PERIODS
    return (
        when(date_col <= day(settings.train_end), train)
        .when(date_col <= day(settings.val_end), val)
        .otherwise(test)
    )


def is_weekend(date_col: Column | str) -> Column:
    return weekday(date_col) >= 5


def day_name(date_col: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    return get(lit(names), weekday(date_col))
