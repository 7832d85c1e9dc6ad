"""Tests for refits, which write forward-filled values once and aggregate each value once across all periods."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from panelmill.queries import distributions, stages
from panelmill.settings import DEFAULTS
from tests.support.expected import assert_same_rows
from tests.support.tables import day, make_timestamp, write_raw_tables


def test_refit_matches_full_fit_when_bounds_of_multiple_periods_share_a_cell(
    spark, tmp_path
):
    def make_quote(issuer: str, n: int) -> tuple:
        clustered = 100 + (n * 37 + ord(issuer)) % 11 + n // 30 / 4
        signed = (n * 13 + ord(issuer)) % 5 - 3 + n // 60
        return (
            f"{issuer}3",
            day(n),
            str(10 + n % 7),
            "5000",
            str(clustered),
            str(signed),
            "1",
            make_timestamp(0),
        )

    raw = write_raw_tables(
        tmp_path / "raw",
        daily_quotes=[make_quote(issuer, n) for issuer in "ABC" for n in range(180)],
    )
    settings = replace(
        DEFAULTS.only("pvpa", "preco_lucro"), winsor_quantiles=(0.2, 0.7)
    )
    train_ends = [date(2019, 1, 31), date(2019, 3, 31), date(2019, 6, 30)]
    actual_df = stages.walk_forward_statistics(spark, raw, None, settings, train_ends)
    assert_same_rows(
        actual_df, distributions.train_end_sweep(spark, raw, None, settings, train_ends)
    )
