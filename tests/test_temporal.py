"""Tests for time-series operators, using hand-computed cases and comparisons with pandas on random panels."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from panelmill.operators import calendar, temporal
from panelmill.plans.series import with_series_returns
from panelmill.storage.scratch import create_local_df
from tests.support.tables import collect_by_date, day, collect_sorted_rows, series

_ = None


@pytest.fixture(scope="module")
def panel(spark) -> DataFrame:
    """Return a panel of 40 tickers on irregular dates, ranging from all-null to fully populated."""
    rng = random.Random(5)
    rows = [
        (
            day(offset),
            f"T{ticker:02}",
            rng.uniform(-9, 9) if rng.random() < ticker / 39 else None,
        )
        for ticker in range(40)
        for offset in rng.sample(range(90), rng.randrange(1, 60))
    ]
    return create_local_df(spark, rows, "date date, ticker string, value double")


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas(date_as_object=False)
        .sort_values(["ticker", "date"], ignore_index=True)
    )


def test_log_returns_span_gaps_and_drop_non_finite_values(spark):
    returns_df = temporal.log_returns(
        series(spark, [10.0, _, 20.0, 10.0, 10.0, 1e-200, 1e200], "close")
    )
    assert collect_by_date(returns_df, "return") == pytest.approx(
        [math.log(2), -math.log(2), 0, math.log(1e-201)]
    )


def test_series_returns_do_not_span_gaps(spark):
    levels_df = series(
        spark, [1.0, 0.0, 2.0, _, 4.0, 8.0, -1.0, -2.0], "level"
    ).withColumnRenamed("ticker", "series")
    returns_df = with_series_returns(levels_df).where("prev_date IS NOT NULL")
    assert collect_by_date(returns_df, "return") == pytest.approx(
        [_, _, _, _, math.log(2), _, math.log(2)]
    )


def test_cumulative_returns_start_as_null(spark):
    returns_df = temporal.cumulative_returns(
        series(spark, [100.0, 110.0, 99.0], "close")
    )
    assert collect_by_date(returns_df, "simple_return") == pytest.approx([_, 0.1, -0.1])
    assert collect_by_date(returns_df, "cumulative") == pytest.approx([_, 1.1, 0.99])


def test_interpolation_fills_only_start_of_gap_up_to_limit(spark):
    filled_df = temporal.interpolate_linear(
        series(spark, [_, 10, _, _, _, _, _, 70, _, _, _, _]), "value", 3, "ticker"
    )
    assert collect_by_date(filled_df, "value") == [
        _,
        10,
        20,
        30,
        40,
        _,
        _,
        70,
        70,
        70,
        70,
        _,
    ]


def test_null_runs_include_leading_and_trailing_nulls(spark):
    runs_df = temporal.find_null_runs(
        series(spark, [_, 1, _, _, 2, _]), "value", "ticker"
    )
    expected = [(day(0), day(0), 1), (day(2), day(3), 2), (day(5), day(5), 1)]
    assert collect_sorted_rows(runs_df, "first_date", "last_date", "n_rows") == expected


def test_window_operators_match_pandas(panel):
    windowed_df = temporal.with_rolling_sums(
        panel, {"total": coalesce("value", lit(0.0))}, 5
    ).withColumns(
        {
            "filled": temporal.forward_fill("value"),
            "mean": temporal.rolling_mean("value", temporal.entity_window(), 7, 3),
            "line": col("value"),
        }
    )
    actual = to_sorted_pandas(
        temporal.interpolate_linear(windowed_df, "line", 3, "ticker")
    )
    reference_fns = {
        "total": lambda values: values.fillna(0).rolling(5, min_periods=1).sum(),
        "filled": lambda values: values.ffill(),
        "mean": lambda values: values.rolling(7, min_periods=3).mean(),
        "line": lambda values: values.interpolate(limit=3),
    }
    for column, reference_fn in reference_fns.items():
        np.testing.assert_allclose(
            actual[column],
            actual.groupby("ticker")["value"].transform(reference_fn),
            atol=1e-12,
        )


def test_asof_join_matches_pandas(panel):
    left_df = panel.where("dayofmonth(date) % 3 > 0").drop("value")
    right_df = panel.dropna()
    pandas_inputs = (
        to_sorted_pandas(df).sort_values("date") for df in (left_df, right_df)
    )
    expected = pd.merge_asof(*pandas_inputs, on="date", by="ticker").sort_values(
        ["ticker", "date"], ignore_index=True
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(temporal.asof_join(left_df, right_df, ["value"])), expected
    )


def test_merge_intervals_combines_nearby_and_nested_intervals(spark):
    intervals = [(0, 30, 9), (2, 2, 1), (37, 37, 1), (45, 50, 2)]
    rows = [("A", day(start), day(end), n_days) for start, end, n_days in intervals]
    intervals_df = create_local_df(
        spark, rows, "ticker string, first_date date, last_date date, n_days bigint"
    )
    assert collect_sorted_rows(temporal.merge_intervals(intervals_df, 7)) == [
        ("A", day(0), day(37), 11),
        ("A", day(45), day(50), 2),
    ]


def make_trading_calendar(spark, offsets) -> DataFrame:
    return calendar.build_trading_calendar(
        create_local_df(spark, [(day(offset),) for offset in offsets], "date date")
    )


def carried(
    spark,
    values: dict[int, float | None],
    date_range: tuple[int, int],
    calendar_df: DataFrame,
    fill_limit: int,
) -> list:
    rows = [
        (day(offset), "A", *map(day, date_range), value)
        for offset, value in (dict.fromkeys(date_range) | values).items()
    ]
    df = create_local_df(
        spark,
        rows,
        "date date, ticker string, first_date date, last_date date, value double",
    )
    return collect_by_date(
        calendar.nullify_stale_values(
            calendar.forward_fill_to_calendar(df, calendar_df, ["value"]),
            {"value": fill_limit},
        ),
        "value",
    )


def test_forward_fill_stops_at_limit(spark):
    assert (
        carried(spark, {0: 1.0}, (0, 75), make_trading_calendar(spark, range(80)), 70)
        == [1.0] * 71 + [_] * 5
    )


def test_values_align_to_previous_trading_date_keeping_latest(spark):
    calendar_df = make_trading_calendar(spark, [0, 4, 7, 8])
    assert carried(
        spark, {-1: 9.0, 4: 1.0, 5: 2.0, 6: _, 99: 3.0}, (0, 8), calendar_df, 0
    ) == [_, 2.0, _, 3.0]


def test_values_aligned_outside_ticker_date_range_are_dropped(spark):
    assert carried(
        spark, {3: 1.0, 8: 2.0}, (4, 7), make_trading_calendar(spark, [0, 4, 7, 8]), 70
    ) == [_, _]


def test_calendar_gaps_are_unpriced_trading_dates_within_ticker_date_range(spark):
    prices_df = series(spark, [_, 1, _, _, _, 1, _]).dropna()
    gaps_df = calendar.find_calendar_gaps(
        prices_df, make_trading_calendar(spark, [0, 1, 2, 4, 5, 6])
    )
    assert collect_by_date(gaps_df, "date") == [day(2), day(4)]


@pytest.mark.parametrize(
    ("n_dates", "positions"), [(23, range(0, 23, 2)), (3, range(3)), (0, [])]
)
def test_selects_evenly_spaced_dates(spark, n_dates, positions):
    selected_df = calendar.select_evenly_spaced_dates(
        series(spark, [1.0] * n_dates), 12
    )
    assert collect_by_date(selected_df, "date") == list(map(day, positions))
