"""Tests that training statistics do not process dates after the training period."""

from __future__ import annotations

from dataclasses import replace

import pytest

from panelmill.functions.dates import is_in_training_period
from panelmill.plans.layers import Layers
from panelmill.queries import distributions
from panelmill.settings import DEFAULTS
from tests.support.expected import assert_same_rows
from tests.support.tables import day, make_timestamp, write_raw_tables
from tests.support.work import stages_run


@pytest.fixture
def raw(tmp_path) -> str:
    """Write raw tables with no trading on days 30 to 33, so the report dated day 32 is aligned to day 29."""
    offsets = [n for n in range(400) if not 30 <= n <= 33]
    quotes = [
        (f"{issuer}3", day(n), str(n + 1), "5000", "1", "1", "1", make_timestamp(0))
        for issuer in "ABC"
        for n in offsets
    ]
    reports = [
        ("A3", "roa", day(n), str(value), make_timestamp(0))
        for n, value in [(2, 1), (9, 5), (32, 3), (34, 4)]
    ]
    return write_raw_tables(
        tmp_path / "raw", daily_quotes=quotes, quarterly_reports=reports
    )


@pytest.mark.parametrize("last", [30, 500])
def test_training_panel_matches_panel_filtered_to_training_period(spark, raw, last):
    layers = Layers.of(spark, raw, replace(DEFAULTS.only("roa"), train_end=day(last)))
    assert_same_rows(
        layers.training_panel,
        layers.panel.where(is_in_training_period(layers.settings)),
    )


def test_training_correlations_materialize_later_dates_only_as_observations(spark, raw):
    with stages_run(spark) as stages:
        distributions.pairwise_correlation(
            spark, raw, None, replace(DEFAULTS.only("roa"), train_end=day(30))
        ).collect()
    assert sum(stage.rows_written > 1000 for stage in stages) == 1
