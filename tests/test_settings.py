from __future__ import annotations

from datetime import date

import pytest

from panelmill.settings import DEFAULTS, Settings


def test_settings_round_trip_through_json():
    settings = Settings(
        train_end=date(2017, 6, 30),
        daily_metrics=("ev_ebitda",),
        with_ratios=True,
        excluded_series=(),
    )
    assert Settings.from_json(settings.to_json()) == settings
    assert Settings.from_json("{}") == DEFAULTS


def test_selecting_metrics_preserves_feature_order():
    assert DEFAULTS.only("volume", "roa").metrics == ("roa", "volume")
    with pytest.raises(ValueError, match="not a registered metric"):
        DEFAULTS.only("roi")


@pytest.mark.parametrize(
    "fields",
    [
        {"daily_metrics": ("roa",)},
        {"daily_metrics": ("close",)},
        {"daily_metrics": ("roa_obs",)},
        {"daily_metrics": ("a`b",)},
        {"train_end": date(2030, 1, 1)},
        {"winsor_quantiles": (0.9, 0.1)},
        {"lookback": 0},
    ],
)
def test_rejects_invalid_settings(fields):
    with pytest.raises(ValueError):
        Settings(**fields)
