"""Tests for point-in-time report values and classifications, using small hand-computed cases."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime, time

import pytest

from panelmill.plans import tables
from panelmill.plans.manifest import scales_from_manifest
from panelmill.queries import stages
from panelmill.settings import DEFAULTS
from panelmill.storage.store import Store
from tests.support.market import list_weekdays
from tests.support.tables import make_timestamp, collect_sorted_rows, write_raw_tables

TRADING_DAYS = list_weekdays(date(2019, 1, 7), date(2019, 1, 25))


def test_report_value_is_available_from_delivery_date_until_fill_limit(spark, tmp_path):
    def make_report(
        ticker: str, quarter_end: date, value: int, delivered: date
    ) -> tuple:
        return (
            ticker,
            "roa",
            quarter_end,
            str(value),
            datetime.combine(delivered, time(), UTC),
        )

    quote_keys = [("AAAA3", day) for day in TRADING_DAYS] + [
        ("LATE3", day) for day in TRADING_DAYS[3:6]
    ]
    raw = write_raw_tables(
        tmp_path / "raw",
        daily_quotes=[
            (ticker, day, str(day.day), "5000", None, None, None, make_timestamp(0))
            for ticker, day in quote_keys
        ],
        quarterly_reports=[
            make_report("AAAA3", TRADING_DAYS[1], 3, delivered=TRADING_DAYS[4]),
            make_report("AAAA3", TRADING_DAYS[0], 9, delivered=TRADING_DAYS[5]),
            make_report("AAAA3", TRADING_DAYS[1], 2, delivered=TRADING_DAYS[9]),
            make_report("LATE3", TRADING_DAYS[0], 5, delivered=TRADING_DAYS[1]),
        ],
    )
    settings = replace(DEFAULTS.only("roa"), fill_limit=2, winsor_quantiles=(0, 1))
    output_dir = str(tmp_path / "output")
    stages.assemble_features(spark, raw, output_dir, settings)
    store_before = Store(spark, output_dir)
    rows = sorted(
        stages.point_in_time_features(spark, raw, output_dir, settings).collect(),
        key=lambda row: row[1::-1],
    )

    store = Store(spark, output_dir)
    _, scale = scales_from_manifest(store.read(tables.POINT_IN_TIME_MANIFEST).first())
    unscaled_roa = [
        row.roa * scale.std + scale.mean if row.roa_obs else 0 for row in rows
    ]
    assert unscaled_roa == pytest.approx(
        [0, 0, 0, 0, 3, 3, 3, 0, 0, 2, 2, 2, 0, 0] + [0, 0]
    )
    assert [row.n_changed for row in rows] == [
        1,
        1,
        1,
        0,
        1,
        1,
        1,
        0,
        0,
        1,
        1,
        1,
        0,
        0,
    ] + [0, 0]
    assert collect_sorted_rows(store.read(tables.POINT_IN_TIME_CHANGES)) == [
        ("(total)", 9),
        ("roa", 9),
    ]
    assert (
        store.read(tables.POINT_IN_TIME_X_TS).columns == store.read(tables.X_TS).columns
    )
    assert all(
        store.folders(name) == store_before.folders(name)
        for name in (tables.X_TS, tables.MANIFEST)
    )
