"""The two cash-flow ratios: free cash flow to debt, and free cash flow yield."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when

from panelmill.functions.dates import is_in_training_period
from panelmill.operators.quantiles import Quantiles, exact_quantiles
from panelmill.operators.temporal import forward_fill
from panelmill.settings import Settings

# Input metrics for each ratio.
RATIO_INPUTS = {"fcf_divida": ("fcf", "divida_total"), "fcf_yield": ("fcf", "mktcap")}
RATIOS = tuple(RATIO_INPUTS)
# Minimum absolute debt, in thousands. Below this, the ratio would only reflect rounding error.
MIN_DEBT = 1.0


def fcf_to_debt(fcf: Column, debt: Column) -> Column:
    return when(F.abs(debt) >= MIN_DEBT, try_divide(fcf, debt))


def unclipped_ratios(observations_df: DataFrame, ratios: Sequence[str]) -> DataFrame:
    """Return (date, ticker, priced, *ratios), with the ratios populated on rows that have a price.

    `fcf_divida` is computed on report dates, where it is also output as `reported_ratio`, and then forward-filled.
    `fcf_yield` forward-fills the cash flow first and divides by each day's market cap. A report is forward-filled
    only if the ticker has a price on the report date, and no fill limit applies.

    Args:
        observations_df: The universe's observations with `close` and the winsorized `RATIO_INPUTS`.
    """
    has_price = isnotnull("close")

    def forward_fill_priced(value: Column) -> Column:
        return when(has_price, forward_fill(when(has_price, value)))

    columns = {"priced": has_price}
    if "fcf_divida" in ratios:
        reported_ratio = fcf_to_debt(col("fcf"), col("divida_total"))
        columns |= {
            "reported_ratio": reported_ratio,
            "fcf_divida": forward_fill_priced(reported_ratio),
        }
    if "fcf_yield" in ratios:
        columns["fcf_yield"] = when(
            col("mktcap") > 0, try_divide(forward_fill_priced(col("fcf")), "mktcap")
        )
    return observations_df.withColumns(columns).select("date", "ticker", *columns)


def fit_ratio_bounds(
    unclipped_df: DataFrame, ratios: Sequence[str], settings: Settings
) -> dict[str, Quantiles]:
    """Fit winsorization bounds on the training period: reported values for `fcf_divida`, daily for `fcf_yield`."""
    fit_columns = {
        ratio: col("reported_ratio" if ratio == "fcf_divida" else ratio)
        for ratio in ratios
    }
    return exact_quantiles(
        unclipped_df.where(is_in_training_period(settings)),
        fit_columns,
        settings.winsor_quantiles,
    )
