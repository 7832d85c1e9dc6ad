"""Queries for the ticker universe: membership, screening decisions and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.concurrency import run_in_parallel
from panelmill.operators import calendar
from panelmill.plans.layers import Layers
from panelmill.plans.sectors import classify_tickers
from panelmill.plans.stored import open_layers
from panelmill.reports import lifecycle, universe
from panelmill.settings import DEFAULTS, Settings
from panelmill.sources.tables import RawTables
from panelmill.storage.scratch import materialize


def universe_decisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report why each priced ticker was included in or excluded from the universe.

    Columns: ticker, base, suffix, traded_days, liquid_share, mean_volume, first_date, decision, kept_ticker.
    """
    return universe.universe_decisions(
        _open_single_pass_layers(spark, data_dir, output, settings).screened
    )


def universe_funnel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the tickers before and after each screen.

    Columns: screen, n_before, n_after.
    """
    return universe.universe_funnel(
        _open_single_pass_layers(spark, data_dir, output, settings).screened
    )


def liquidity_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recheck the liquidity rule for each ticker in the universe.

    Columns: ticker, traded_days, days_above, liquid_share, passed, weakest.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only())
    return universe.liquidity_audit(layers.observations, layers.universe, settings)


def rolling_liquidity_screen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each ticker's liquidity screen result under the current rule and a rolling median volume rule.

    Columns: ticker, n_windows, n_above, rolling_passed, current_passed.
    """
    volumes = (
        _open_single_pass_layers(spark, data_dir, output, settings)
        .observations.select("ticker", "date", "volume")
        .dropna()
    )
    return universe.rolling_liquidity_screen(volumes, settings)


def share_class_groups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the companies listed under multiple tickers.

    Columns: base, tickers, n_classes, total_surplus.
    """
    return universe.share_class_groups(
        _open_single_pass_layers(spark, data_dir, output, settings).screened
    )


def sibling_correlation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the correlation between share classes of the same company over the training period.

    Columns: base, ticker_a, ticker_b, n_shared, correlation, median_correlation.
    """
    observations = open_layers(
        spark, data_dir, output, settings.prices_only()
    ).observations
    return universe.with_median_correlation(
        universe.sibling_correlation(observations, settings)
    )


def source_match_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the match rate between each metric's tickers and the universe.

    Columns: metric, n_metric_tickers, n_price_tickers, n_matched, only_in_metric, only_in_prices, match_pct.
    """
    layers = open_layers(spark, data_dir, output, settings)
    return universe.source_match_rates(layers.observations, layers.universe, settings)


def subsector_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count tickers per subsector, both for all classified tickers and for those in the model input.

    Columns: scope, subsetor, n_tickers, classified_pct.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only())
    tickers, sectors = run_in_parallel(
        spark,
        lambda: layers.returns.select("ticker").distinct(),
        lambda: layers.sectors,
    )
    return universe.subsector_counts(
        {"all": sectors, "model": materialize(classify_tickers(tickers, sectors))}
    )


def entities_per_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the universe tickers with a price in each month.

    Columns: month, period, n_tickers, tickers_min, tickers_max, tickers_median.
    """
    return lifecycle.entities_per_month(
        open_layers(spark, data_dir, output, settings.prices_only()).prices, settings
    )


def ticker_lifecycles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each universe ticker's first and last trading dates, last close and market exit flag.

    Columns: ticker, first_date, last_date, n_prices, last_close, exited.
    """
    return lifecycle.ticker_lifecycles(
        open_layers(spark, data_dir, output, settings.prices_only()).prices
    )


def survivorship(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the tickers that exited the market and compute their median last close.

    Columns: data_end, cutoff, n_tickers, n_active, n_exited, exit_pct, median_exit_close.
    """
    return lifecycle.survivorship(ticker_lifecycles(spark, data_dir, output, settings))


def entries_and_exits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count market entries, exits and active tickers per year.

    Columns: year, n_entries, n_exits, n_active.
    """
    return lifecycle.entries_and_exits(
        open_layers(spark, data_dir, output, settings.prices_only()).prices
    )


def history_sparsity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the tickers with insufficient history for each lookback length.

    Columns: threshold, n_below, below_pct, n_tickers, mean_days, median_days.
    """
    return lifecycle.history_sparsity(
        open_layers(spark, data_dir, output, settings.prices_only()).returns
    )


def coverage_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute yearly coverage for the 100 tickers with the longest histories.

    Columns: ticker, year, n_days, coverage.
    """
    return lifecycle.coverage_matrix(
        open_layers(spark, data_dir, output, settings.prices_only()).returns
    )


def eligible_per_date(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the tickers with a full lookback window on each date.

    Columns: date, n_eligible, below_minimum, min_eligible.
    """
    return lifecycle.eligible_per_date(
        open_layers(spark, data_dir, output, settings.prices_only()).returns, settings
    )


def active_per_date(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the listed tickers and the priced tickers on each trading date.

    Columns: date, n_priced, n_active.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only())
    return lifecycle.active_per_date(layers.listed.where("close IS NOT NULL"))


def calendar_holes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the trading days on which a listed ticker has no valid price.

    Columns: date, ticker.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only())
    return calendar.find_calendar_gaps(layers.prices, layers.calendar)


def price_gap_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report trading suspensions, defined as gaps of more than a week in a ticker's prices.

    Columns: ticker, date, prev_date, gap_days, longest, n_events, n_tickers.
    """
    return lifecycle.price_gap_report(
        open_layers(spark, data_dir, output, settings.prices_only()).prices
    )


def _open_single_pass_layers(
    spark: SparkSession, data_dir: str, output: str | None, settings: Settings
) -> Layers:
    """Open the price layers for a report that scans the observations only once, so they need not be materialized."""
    if output:
        return open_layers(spark, data_dir, output, settings.prices_only())
    return Layers(
        RawTables(spark, data_dir), settings.prices_only(), keep=lambda df: df
    )
