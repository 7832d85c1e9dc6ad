"""Tests that jobs which sort panel rows size their write tasks from the input size."""

from __future__ import annotations

import pytest

from panelmill import tasks
from panelmill.plans import tables
from panelmill.plans.layers import Layers
from panelmill.sources.tables import CELL_TABLES, RawTables

PARTITIONS = "spark.sql.shuffle.partitions"
N_SIZED = "11"


@pytest.fixture
def raw(spark, odd_market, configure, monkeypatch) -> RawTables:
    """Return raw tables, with the target shuffle partition size lowered so that they count as large."""
    raw = RawTables(spark, odd_market)
    configure({PARTITIONS: "8"})
    monkeypatch.setattr(tasks, "SHUFFLE_BYTES", raw.size(*CELL_TABLES) // int(N_SIZED))
    return raw


def test_deduplication_scales_shuffle_partitions_with_input_size(spark, raw):
    assert (
        Layers(raw, keep=lambda _: spark.conf.get(PARTITIONS)).observations == N_SIZED
    )
    assert spark.conf.get(PARTITIONS) == "8"
