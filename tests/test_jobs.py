"""Tests for job outputs and for job behaviour on reruns, incremental runs and corrupted tables."""

from __future__ import annotations

import csv
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from panelmill.plans import tables
from panelmill.plans.layers import Layers
from panelmill.reports.missingness import feature_coverage
from panelmill.settings import DEFAULTS
from panelmill.sources.tables import SCHEMAS
from panelmill.storage.store import Store
from tests.support.tables import series, write_raw_tables

SETTINGS = replace(DEFAULTS, lookback=5, min_eligible=1)


def copy_market_with_changes(market_dir: str, output_dir: Path, **transforms) -> str:
    """Copy a market dataset, applying each transform to the rows of the table it is named after."""
    records = {
        name: pq.read_table(f"{market_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    rows = {
        name: [tuple(record.values()) for record in table]
        for name, table in records.items()
    }
    return write_raw_tables(
        output_dir,
        **(
            rows
            | {name: transform(rows[name]) for name, transform in transforms.items()}
        ),
    )


def list_data_files(store: Store, table: str) -> list[Path]:
    return [
        file
        for folder in store.folders(table)
        for file in sorted(Path(folder).glob("[!_.]*"))
    ]


def test_values_after_training_period_do_not_leak_into_bounds_or_scales(
    spark, odd_market, tmp_path
):
    def inject_outliers(reports: list[tuple]) -> list[tuple]:
        return [
            (*row[:3], "1e9", row[4]) if row[2] and row[2].year > 2020 else row
            for row in reports
        ]

    original = Layers.of(spark, odd_market)
    with_outliers = Layers.of(
        spark,
        copy_market_with_changes(
            odd_market, tmp_path, quarterly_reports=inject_outliers
        ),
    )
    assert with_outliers.bounds == original.bounds
    for actual, expected in zip(
        with_outliers.own_scales, original.own_scales, strict=True
    ):
        assert (actual.n, actual.mean, actual.std) == pytest.approx(
            (expected.n, expected.mean, expected.std)
        )
