"""Data quality queries that profile the raw data and report missing, duplicate or stale values in the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmill.concurrency import run_in_parallel
from panelmill.functions.dates import day
from panelmill.operators.reshape import union_all
from panelmill.operators.temporal import find_null_runs
from panelmill.plans.layers import Layers
from panelmill.plans.ratios import RATIOS
from panelmill.plans.stored import open_layers
from panelmill.reports import missingness, point_in_time, raw_data, staleness
from panelmill.settings import DEFAULTS, Settings
from panelmill.sources.observations import (
    QUOTE_METRICS,
    REPORT_METRICS,
    load_deliveries,
    get_metric_names,
    parse_reports,
)
from panelmill.sources.tables import RawTables
from panelmill.storage.scratch import materialize

_RAW_METRICS = (*QUOTE_METRICS, *REPORT_METRICS)


def source_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count observations, tickers and dates per raw metric and period.

    Columns: metric, period, n_rows, n_tickers, n_dates, first_date, last_date.
    """
    tables = load_deliveries(RawTables(spark, data_dir), _RAW_METRICS)
    return union_all(
        raw_data.source_profile(cells, get_metric_names(cells), settings)
        for cells in tables
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of tickers, dates and keys per raw metric and year.

    Columns: metric, year, n_cells, approx_tickers, approx_dates, approx_keys.
    """
    tables = load_deliveries(RawTables(spark, data_dir), _RAW_METRICS)
    return union_all(
        raw_data.approx_source_profile(cells, get_metric_names(cells))
        for cells in tables
    )


def non_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the raw dates into trading days, weekends and holidays.

    Columns: weekday, day_name, n_dates, n_traded, n_empty, empty_kind.
    """
    return raw_data.non_trading_days(
        raw_data.raw_days(RawTables(spark, data_dir).read("daily_quotes"))
    )


def first_week_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first full week of raw dates, to confirm the five-day trading week.

    Columns: date, day_name, traded.
    """
    return raw_data.first_week_status(
        raw_data.raw_days(RawTables(spark, data_dir).read("daily_quotes"))
    )


def weekend_dates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the weekend dates in each derived table. Metrics add no dates, so they are not parsed.

    Columns: table_name, n_dates, n_weekend, first_weekends.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only())
    daily_panel, series_days = run_in_parallel(
        spark, lambda: materialize(layers.filled), lambda: layers.series_days
    )
    returns = daily_panel.dropna(subset="return")
    tables = {
        "clean_prices": layers.calendar,
        "clean_market_series": series_days,
        "daily_metrics": daily_panel,
        "log_returns": returns,
        "series_returns": layers.series_returns,
        "assemble_features": returns,
    }
    return raw_data.weekend_dates(tables)


def duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count duplicate keys in the raw tables and in the derived tables, which should have none.

    Columns: table_name, n_rows, n_duplicates, duplicate_pct.
    """
    layers = open_layers(spark, data_dir, output, settings, RATIOS)
    matrix, ratios = run_in_parallel(
        spark, lambda: layers.matrix, lambda: layers.ratios
    )
    derived_tables = {
        "clean_prices": layers.prices,
        "log_returns": layers.returns,
        "daily_metrics": layers.daily_metrics,
        "fcf_to_debt": ratios,
        "fcf_yield": ratios,
        "assemble_features": matrix.packed(),
    }
    keys_by_table = raw_data.raw_keys(layers.raw) | {
        name: df.select("date", "ticker") for name, df in derived_tables.items()
    }
    with layers.raw.sized_tasks():
        return materialize(raw_data.duplicate_keys(keys_by_table))


def missing_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the missing rate of each series relative to the price calendar.

    Columns: series, kind, n_calendar, n_missing, missing_pct, flagged.
    """
    layers = open_layers(spark, data_dir, output, settings)
    quotes = layers.listed.where("close IS NOT NULL")
    return missingness.missing_rates(
        quotes, layers.unclipped_days, layers.panel_keys, settings
    )


def missing_rates_in_window(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the missing rate of each series between each ticker's first and last value.

    Columns: series, kind, n_window, n_missing, missing_pct, flagged.
    """
    layers = open_layers(spark, data_dir, output, settings)
    daily_panel = layers.unclipped_days
    returns = layers.unclipped_days.select("return")
    return missingness.missing_rates_in_window(
        layers.listed, daily_panel, returns, layers.calendar, settings
    )


def series_coverage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the share of dates on which each market series is non-null after interpolation.

    Columns: series, n_rows, n_values, coverage_pct.
    """
    return missingness.series_coverage(
        open_layers(spark, data_dir, output, settings).market_series
    )


def series_gaps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the date range of every gap remaining in a market series after interpolation.

    Columns: series, first_date, last_date, n_rows.
    """
    return find_null_runs(
        open_layers(spark, data_dir, output, settings).market_series, "level", "series"
    )


def series_gap_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize the number and length of the remaining gaps in each market series.

    Columns: series, n_null, null_pct, n_gaps, longest_gap, gaps_over_3.
    """
    return missingness.series_gap_report(
        open_layers(spark, data_dir, output, settings).market_series
    )


def coverage_by_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the yearly non-null share of the cash-flow ratios and the forward-filled metrics.

    Columns: feature, year, n_rows, n_values, coverage.
    """
    layers = open_layers(spark, data_dir, output, settings, RATIOS)
    ratios, metrics = run_in_parallel(
        spark, lambda: layers.priced_ratios, lambda: layers.filled_metrics
    )
    return missingness.coverage_by_year(ratios, RATIOS).union(
        missingness.coverage_by_year(metrics, settings.metrics)
    )


def fill_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare metric coverage and staleness across several forward-fill limits.

    Columns: metric, fill_limit, n_rows, n_filled, mean_age, max_age.
    """
    return missingness.fill_limit_sweep(
        open_layers(spark, data_dir, output, settings).carried, settings.metrics
    )


def feature_coverage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the observed and zero-filled values of each masked feature in the matrix.

    Columns: feature, n_rows, n_observed, observed_pct, n_zero_filled.
    """
    return missingness.feature_coverage(
        open_layers(spark, data_dir, output, settings).matrix
    )


def zero_fill_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the zeros in the feature matrix that were imputed for missing values.

    Columns: metric, null_pct, n_zeros, zero_pct, zeros_from_null, from_null_pct.
    """
    layers = open_layers(spark, data_dir, output, settings.only(*settings.metrics))
    return missingness.zero_fill_audit(layers.daily_metrics, *layers.scaled_metrics)


def zero_rate_by_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the yearly share of zeros in the matrix's quarterly metrics.

    Columns: year, metric, n_rows, zero_share.
    """
    metrics = settings.quarterly_metrics
    scaled_df, _ = open_layers(
        spark, data_dir, output, settings.only(*metrics)
    ).scaled_metrics
    return missingness.zero_rate_by_year(scaled_df, metrics)


def zero_heavy_entities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the tickers with the highest share of zero-valued metrics in the feature matrix.

    Columns: ticker, n_rows, zero_share, n_flagged.
    """
    scaled_df, _ = open_layers(spark, data_dir, output, settings).scaled_metrics
    return missingness.zero_heavy_entities(scaled_df, settings.metrics)


def report_alignment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Map each quarterly value in the universe to its aligned trading date, and report whether it is used or dropped.

    Columns: metric, date, ticker, trading_date, outcome.
    """
    metrics = settings.quarterly_metrics
    layers = open_layers(spark, data_dir, output, settings.only(*metrics))
    return staleness.report_alignment(layers.listed, layers.calendar, metrics)


def report_staleness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the age of the latest report of each quarterly metric, per ticker and trading day.

    Columns: date, ticker, roa_days, roe_days, margem_bruta_days, divida_bruta_ativo_days, divida_liq_pl_days.
    """
    metrics = settings.quarterly_metrics
    ages_df = _metrics_with_ages(
        open_layers(spark, data_dir, output, settings.only(*metrics))
    )
    return ages_df.select("date", "ticker", *[f"{metric}_days" for metric in metrics])


def staleness_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize the age distribution of the forward-filled quarterly values.

    Columns: metric, n, median_days, p90_days, max_days, over_90_pct, over_180_pct, over_365_pct.
    """
    metrics = settings.quarterly_metrics
    ages_df = _metrics_with_ages(
        open_layers(spark, data_dir, output, settings.only(*metrics))
    )
    return staleness.staleness_summary(staleness.carried_age_counts(ages_df, metrics))


def stale_entities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    metric: str = "roa",
) -> DataFrame:
    """List the tickers whose latest report of `metric` is most often more than a year old.

    Columns: ticker, n_days, stale_share, n_flagged.
    """
    return staleness.stale_entities(
        _metrics_with_ages(open_layers(spark, data_dir, output, settings.only(metric))),
        metric,
    )


def point_in_time_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each price row, return the quarterly metrics known as of that morning, and flag look-ahead bias.

    Columns: date, ticker, metric, known_report_date, known_value, status.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only())
    quarterly_reports = parse_reports(layers.raw.read("quarterly_reports")).where(
        col("date") >= day(settings.first_date)
    )
    return point_in_time.point_in_time_reports(
        layers.prices, quarterly_reports, REPORT_METRICS
    )


def _metrics_with_ages(layers: Layers) -> DataFrame:
    return staleness.with_report_ages(
        layers.filled_metrics, layers.observed_metrics, layers.settings.metrics
    )
