"""The dates, thresholds and metric lists that define a dataset."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, replace
from datetime import date

# Metric names become column names, so they must not collide with other columns in the same tables.
_METRIC_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")
_RESERVED_NAME_PATTERN = re.compile(
    "date|year|period|ticker|close|return|value|fcf_divida|fcf_yield|.*_(obs|age|date|at|no)"
)


@dataclass(frozen=True)
class Settings:
    """Configuration for building a dataset. All date bounds are inclusive.

    Attributes:
        first_date: Start of the study period.
        train_end: Last day of the training period, on which all clipping bounds and scaling parameters are fitted.
        val_end: Last day of the validation period. Later days are the test period.
        quarterly_metrics: Features taken from quarterly company reports.
        daily_metrics: Features taken from daily quotes.
        with_ratios: Whether to include the two cash-flow ratios in the feature matrix.
        min_volume: Minimum traded value, in thousands, for a day to count as liquid.
        min_liquid_share: Minimum fraction of a ticker's traded days that must be liquid.
        company_pattern: Regular expression for the part of a ticker that identifies the company.
        winsor_quantiles: Lower and upper quantiles at which outliers are clipped.
        fill_limit: Maximum number of trading days to forward-fill a metric.
        interpolation_limit: Maximum number of rows to interpolate at the start of each gap in a market series.
        excluded_series: Market series that are cleaned but excluded from the feature matrix.
        lookback: Number of rows in the lookback window of one model sample.
        min_eligible: Minimum number of tickers with a full lookback window per day. Fewer triggers a warning.
    """

    first_date: date = date(2005, 1, 3)
    train_end: date = date(2019, 12, 31)
    val_end: date = date(2022, 12, 31)
    quarterly_metrics: tuple[str, ...] = (
        "roa",
        "roe",
        "margem_bruta",
        "divida_bruta_ativo",
        "divida_liq_pl",
    )
    daily_metrics: tuple[str, ...] = ("pvpa", "preco_lucro", "volume")
    with_ratios: bool = False
    min_volume: float = 1000.0
    min_liquid_share: float = 0.9
    company_pattern: str = "^[A-Z]+"
    winsor_quantiles: tuple[float, float] = (0.01, 0.99)
    fill_limit: int = 70
    interpolation_limit: int = 3
    excluded_series: tuple[str, ...] = (
        "LONGE1 Index",
        "LONGE2 Index",
        "LONGE3 Index",
        "LONGE4 Index",
        "LONGE5 Index",
    )
    lookback: int = 256
    min_eligible: int = 30

    def __post_init__(self) -> None:
        for metric in self.metrics:
            if not _METRIC_NAME_PATTERN.fullmatch(
                metric
            ) or _RESERVED_NAME_PATTERN.fullmatch(metric):
                raise ValueError(
                    f"{metric!r} cannot name a metric: use a lower-case identifier that is not reserved"
                )
        if len(set(self.metrics)) < len(self.metrics):
            raise ValueError("a metric is listed twice")
        if self.train_end > self.val_end:
            raise ValueError("train_end lies after val_end")
        lower, upper = self.winsor_quantiles
        if not 0 <= lower <= upper <= 1:
            raise ValueError(
                "winsor_quantiles must be an ascending pair between 0 and 1"
            )
        if self.lookback < 1 or self.fill_limit < 0 or self.interpolation_limit < 0:
            raise ValueError(
                "lookback must be positive, and the fill limits must not be negative"
            )

    @property
    def metrics(self) -> tuple[str, ...]:
        """All metrics in feature order."""
        return (*self.quarterly_metrics, *self.daily_metrics)

    def only(self, *metrics: str) -> Settings:
        """Return a copy restricted to `metrics`, with ratios disabled, so a job parses only the values it needs."""
        unknown_metrics = set(metrics) - set(self.metrics)
        if unknown_metrics:
            raise ValueError(
                f"not a registered metric: {', '.join(sorted(unknown_metrics))}"
            )
        return replace(
            self,
            quarterly_metrics=tuple(
                metric for metric in self.quarterly_metrics if metric in metrics
            ),
            daily_metrics=tuple(
                metric for metric in self.daily_metrics if metric in metrics
            ),
            with_ratios=False,
        )

    def prices_only(self) -> Settings:
        """Return a copy with no metrics, for jobs that need only the universe and its prices."""
        return self.only()

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat)

    @classmethod
    def from_json(cls, json_str: str) -> Settings:
        """Deserialize the output of `to_json`. Missing fields keep their defaults."""
        converters = {date: date.fromisoformat, tuple: tuple}
        overrides = json.loads(json_str).items()
        return cls(
            **{
                name: converters.get(type(getattr(cls, name)), lambda x: x)(value)
                for name, value in overrides
            }
        )


DEFAULTS = Settings()
