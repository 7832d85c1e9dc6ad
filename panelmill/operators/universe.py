"""Universe selection: the most traded liquid listing of each company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, expr, lit, struct, when

from panelmill.functions.dates import day
from panelmill.functions.numeric import safe_ratio
from panelmill.functions.text import extract_base_ticker
from panelmill.operators.joins import join_for_reuse
from panelmill.settings import Settings


def is_valid_price(settings: Settings, close_col: str = "close") -> Column:
    """Check whether a row has a positive close within the study period."""
    return (col(close_col) > 0) & (col("date") >= day(settings.first_date))


def liquidity_counts(settings: Settings, volume_col: str = "volume") -> list[Column]:
    """Return aggregates for `traded_days` (non-zero volume) and `days_above` (those meeting the volume threshold)."""
    is_traded = col(volume_col) != 0
    meets_min_volume = is_traded & (col(volume_col) >= settings.min_volume)
    return [
        count_if(is_traded).alias("traded_days"),
        count_if(meets_min_volume).alias("days_above"),
    ]


def is_liquid(settings: Settings) -> Column:
    """Check whether a ticker is liquid, based on its `liquidity_counts`. A ticker that never traded is not liquid."""
    return (col("traded_days") > 0) & (
        safe_ratio("days_above", "traded_days") >= settings.min_liquid_share
    )


def screen_tickers(observations_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute screening statistics for every ticker that has a valid price.

    Liquidity is evaluated over all dates and excludes zero-volume days. Mean volume covers only the study period and
    includes zero-volume days.

    Returns:
        (ticker, traded_days, days_above, mean_volume, first_date, last_date, base, liquid_share, liquid)
    """
    valid_price_date = when(is_valid_price(settings), col("date"))
    study_volume = when(col("date") >= day(settings.first_date), col("volume"))
    stats_df = observations_df.groupBy("ticker").agg(
        *liquidity_counts(settings),
        coalesce(avg(study_volume), lit(0.0)).alias("mean_volume"),
        F.min(valid_price_date).alias("first_date"),
        F.max(valid_price_date).alias("last_date"),
    )
    return stats_df.where("first_date IS NOT NULL").withColumns(
        {
            "base": extract_base_ticker(col("ticker"), settings.company_pattern),
            "liquid_share": safe_ratio("days_above", "traded_days"),
            "liquid": is_liquid(settings),
        }
    )


def select_primary_listings(screened_df: DataFrame) -> DataFrame:
    """Select each company's liquid ticker with the highest mean volume: (base, ticker, first_date, last_date).

    Ties are broken by earliest `first_date`, then by ticker in ascending order. This uses an aggregate rather than a
    ranking window to avoid skew when many tickers share a base.
    """
    sort_key = struct(
        (-col("mean_volume")).alias("shortfall"), "first_date", "ticker", "last_date"
    )
    primary_df = (
        screened_df.where("liquid").groupBy("base").agg(F.min(sort_key).alias("best"))
    )
    return primary_df.select("base", "best.ticker", "best.first_date", "best.last_date")


def filter_to_universe(
    observations_df: DataFrame, universe_df: DataFrame, settings: Settings
) -> DataFrame:
    """Filter to the universe and study period, add each ticker's date range and set invalid closes to null."""
    study_df = observations_df.where(col("date") >= day(settings.first_date))
    joined_df = join_for_reuse(
        study_df, universe_df.select("ticker", "first_date", "last_date"), "ticker"
    )
    return joined_df.withColumn("close", expr("IF(close > 0, close, NULL)"))
