"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import pytest

from panelmill.operators import joins
from panelmill.plans.layers import Layers
from panelmill.sources.observations import load_deliveries, build_observation_panel
from panelmill.sources.wide_csv import parse_export_cells
from tests.support.expected import assert_same_rows
from tests.support.plans import get_query_plan, get_shuffle_keys


@pytest.fixture(scope="module")
def layers(spark, odd_market) -> Layers:
    return Layers.of(spark, odd_market)


def test_deduplication_partially_aggregates_before_one_shuffle_on_ticker_and_date(
    layers,
):
    panel_df = build_observation_panel(load_deliveries(layers.raw, ["close"]))
    assert get_shuffle_keys(panel_df) == [["ticker", "date"]]
    assert "partial_max" in get_query_plan(panel_df)
    assert "mktcap" not in get_query_plan(panel_df)


def test_combining_quotes_and_reports_adds_no_shuffle_or_sort(layers):
    panel_df = build_observation_panel(layers.cells())
    assert get_shuffle_keys(panel_df) == [["ticker", "date"]] * 2
    assert get_query_plan(panel_df).count("Sort [") == 4


def test_returns_and_all_fills_share_one_shuffle(layers):
    assert get_shuffle_keys(layers.filled) == [["ticker"]]


def test_universe_above_broadcast_threshold_is_joined_only_once(
    spark, layers, odd_market, monkeypatch
):
    broadcast_df = layers.prices
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    materialized_df = Layers.of(spark, odd_market).prices
    assert "BroadcastHashJoin" in get_query_plan(broadcast_df)
    assert "Exchange" not in get_query_plan(materialized_df)
    assert_same_rows(materialized_df, broadcast_df)


def test_wide_matrix_is_not_shuffled(layers):
    assert get_shuffle_keys(layers.matrix.named()) == []


def test_matrix_is_repartitioned_by_year_before_widening(layers):
    wide_df = layers.matrix.gathered_by_year().named()
    assert get_shuffle_keys(wide_df) == [["_year"]]
    assert get_query_plan(wide_df).index("BroadcastHashJoin") < get_query_plan(
        wide_df
    ).index("Exchange hashpartitioning")


def test_csv_files_are_split_once_and_not_shuffled(layers):
    plan = get_query_plan(parse_export_cells(layers.raw.read("export_files")))
    assert "Exchange" not in plan
    assert plan.count("sort_array") == 1
