"""Queries for the distribution, correlation and drift of returns and features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmill.concurrency import run_in_parallel
from panelmill.functions.dates import PERIODS, period
from panelmill.operators import temporal
from panelmill.operators.reshape import union_all
from panelmill.plans.layers import Layers
from panelmill.plans.ratios import RATIOS
from panelmill.plans.stored import open_layers
from panelmill.reports import drift, pairwise, redundancy, returns, tails
from panelmill.settings import DEFAULTS, Settings
from panelmill.storage.scratch import materialize


def return_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute summary statistics and tail quantiles of all raw returns.

    Columns: n, mean, std, min_value, max_value, p001, median, p999.
    """
    return returns.return_summary(
        materialize(_load_returns(spark, data_dir, output, settings))
    )


def cross_section_moments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the cross-sectional moments of returns on twelve evenly spaced dates.

    Columns: date, period, n, mean, std, skewness, excess_kurtosis.
    """
    return returns.cross_section_moments(
        _load_returns(spark, data_dir, output, settings), settings
    )


def return_histogram(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute return histograms, overall and for the twelve dates sampled by `cross_section_moments`.

    Columns: scope, bin, bin_start, bin_end, n, density.
    """
    return returns.return_histogram(
        materialize(_load_returns(spark, data_dir, output, settings))
    )


def normal_fit_curves(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a normal density curve to overlay on each return histogram.

    Columns: scope, point, x, density.
    """
    return returns.normal_fit_curves(
        materialize(_load_returns(spark, data_dir, output, settings))
    )


def outlier_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the returns beyond 3, 5, 10 and 20 standard deviations in each period.

    Columns: period, k, n, n_outliers, outlier_pct.
    """
    return returns.outlier_counts(
        materialize(_load_returns(spark, data_dir, output, settings)), settings
    )


def extreme_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the twenty most extreme returns.

    Columns: date, ticker, return, period.
    """
    return returns.extreme_returns(
        _load_returns(spark, data_dir, output, settings), settings
    )


def cross_section_volatility(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the daily cross-sectional standard deviation of returns and its quarterly moving average.

    Columns: date, n, std, rolling_mean.
    """
    return returns.cross_section_volatility(
        _load_returns(spark, data_dir, output, settings)
    )


def cumulative_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each ticker's simple returns and cumulative growth factor since its first price.

    Columns: date, ticker, simple_return, cumulative.
    """
    return temporal.cumulative_returns(
        open_layers(spark, data_dir, output, settings.prices_only()).prices
    )


def ratio_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Profile the coverage, dispersion and tail quantiles of the two cash-flow ratios.

    Columns: feature, n_rows, n_values, coverage_pct, min_value, max_value, mean, std, median, full_p1, full_p99,
    train_p1, train_p99.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only(), RATIOS)
    return tails.ratio_profile(layers.ratios, RATIOS, settings)


def winsor_leakage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare winsorization bounds fitted on all data with those fitted on the training period.

    Columns: metric, n_train, train_p1, train_p99, full_p1, full_p99, shift_p1_pct, shift_p99_pct, flagged, n_excess,
    excess_pct.
    """
    return tails.winsor_leakage(
        open_layers(spark, data_dir, output, settings).listed, settings
    )


def approx_winsor_bounds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each metric's winsorization bounds in a single pass.

    Columns: metric, n, lower_bound, upper_bound.
    """
    return tails.approx_winsor_bounds(
        open_layers(spark, data_dir, output, settings).listed, settings
    )


def train_end_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    train_ends: Sequence[date] = tails.TRAIN_ENDS,
) -> DataFrame:
    """Refit the winsorization bounds and scaler statistics for several training end dates.

    Columns: train_end, feature, lower_bound, upper_bound, n, mean, std.
    """
    layers = open_layers(spark, data_dir, output, settings)

    def fit_ticker_scales() -> DataFrame:
        bounds = tails.sweep_bounds(layers.listed, settings, train_ends)
        return tails.sweep_own_scales(
            layers.unclipped_days.where("`return` IS NOT NULL"), bounds, train_ends
        )

    def fit_market_scales() -> DataFrame:
        return tails.sweep_shared_scales(
            layers.panel_market, layers.series_features, train_ends
        )

    return union_all(run_in_parallel(spark, fit_ticker_scales, fit_market_scales))


def distribution_shift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each feature for drift between the training and test periods.

    Columns: feature, train_mean, val_mean, test_mean, train_std, val_std, test_std, ks_distance, p_value, significant.
    """
    return drift.distribution_shift(
        open_layers(spark, data_dir, output, settings).matrix, settings
    )


def approx_distribution_shift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each feature's yearly Kolmogorov-Smirnov distance from its training distribution, to within 0.01.

    Columns: feature, year, n_train, n_year, ks_distance.
    """
    return drift.yearly_drift(
        open_layers(spark, data_dir, output, settings).matrix, settings
    )


def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the correlation of each feature pair over the training period.

    Columns: feature_a, feature_b, correlation.
    """
    return redundancy.correlation_matrix(
        open_layers(spark, data_dir, output, settings).matrix, settings
    )


def pairwise_correlation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Correlate each pair of features before zero-filling, using the training rows where both are non-null.

    Columns: feature_a, feature_b, n_shared, correlation.
    """
    return _compute_pairwise_correlations(
        open_layers(spark, data_dir, output, settings), PERIODS[:1]
    ).drop("period")


def correlation_by_period(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute `pairwise_correlation` for each period, to show which correlations do not hold out of sample.

    Columns: period, feature_a, feature_b, n_shared, correlation.
    """
    return _compute_pairwise_correlations(
        open_layers(spark, data_dir, output, settings), PERIODS
    )


def trailing_correlation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    n_months: int = 12,
) -> DataFrame:
    """Correlate each pair of features before zero-filling, over a trailing `n_months` window ending at each month.

    Use this to find when a correlation broke down.

    Columns: month, feature_a, feature_b, n_shared, correlation.
    """
    layers = open_layers(spark, data_dir, output, settings)
    return pairwise.trailing_correlations(*_unfilled_features(layers), n_months)


def redundant_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find highly correlated feature pairs, in which one feature is largely redundant.

    Columns: feature_a, feature_b, correlation, strength_rank.
    """
    return redundancy.redundant_features(
        open_layers(spark, data_dir, output, settings).matrix, settings
    )


def variance_decomposition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decompose each feature's variance into cross-sectional and time-series components.

    Columns: feature, total_var, cs_var, ts_var, cs_pct, ts_pct, flagged.
    """
    return redundancy.variance_decomposition(
        open_layers(spark, data_dir, output, settings).matrix, settings
    )


def _load_returns(
    spark: SparkSession, data_dir: str, output: str | None, settings: Settings
) -> DataFrame:
    return open_layers(spark, data_dir, output, settings.prices_only()).returns


def _compute_pairwise_correlations(layers: Layers, periods: Sequence[str]) -> DataFrame:
    features = _unfilled_features(layers, training_only=tuple(periods) == PERIODS[:1])
    return pairwise.pairwise_correlations(
        *features, period(col("date"), layers.settings), periods
    )


def _unfilled_features(
    layers: Layers, training_only: bool = False
) -> tuple[DataFrame, DataFrame, list[str]]:
    panel, market = run_in_parallel(
        layers.spark,
        lambda: layers.training_panel if training_only else layers.panel,
        lambda: layers.series_vectors,
    )
    return panel, market, layers.series_features
