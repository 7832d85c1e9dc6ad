"""Report suites that run on a built dataset: routine diagnostics and a detailed data quality audit."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from panelmill.concurrency import run_in_parallel
from panelmill.functions.numeric import clip
from panelmill.operators.calendar import build_trading_calendar
from panelmill.operators.quantiles import exact_quantiles
from panelmill.operators.reshape import union_all
from panelmill.operators.scaling import METRIC
from panelmill.operators.summaries import histogram
from panelmill.operators.universe import filter_to_universe, screen_tickers
from panelmill.plans import tables
from panelmill.plans.stored import StoredDataset
from panelmill.reports import (
    drift,
    lifecycle,
    missingness,
    raw_data,
    redundancy,
    staleness,
    tails,
    universe,
)
from panelmill.reports import returns as return_reports
from panelmill.settings import Settings
from panelmill.storage.scratch import materialize
from panelmill.storage.store import Store

_PANEL_TABLES = (tables.PRICES, tables.METRICS, tables.DAILY_METRICS, tables.RETURNS)
DIAGNOSTIC_INPUTS = (
    *_PANEL_TABLES,
    tables.X_TS,
    tables.MARKET_SERIES,
    tables.SERIES_RETURNS,
)
AUDIT_INPUTS = (*_PANEL_TABLES, tables.X_TS, *tables.RATIOS.values())

# Maps each diagnostic summary statistic to its source report and the SQL aggregate that computes it.
DIAGNOSTIC_FINDINGS = {
    "tickers_min": ("entities_per_month", "max(tickers_min)"),
    "tickers_max": ("entities_per_month", "max(tickers_max)"),
    "tickers_median": ("entities_per_month", "max(tickers_median)"),
    "cross_sections": ("cross_section_moments", "count(*)"),
    "liquidity_pass": ("liquidity_audit", "count_if(passed)"),
    "liquidity_fail": ("liquidity_audit", "count_if(NOT passed)"),
    "series_flagged": ("missing_rates", "count_if(flagged)"),
    "series_flagged_in_window": ("missing_rates_in_window", "count_if(flagged)"),
    "raw_dates": ("non_trading_days", "coalesce(sum(n_dates), 0)"),
    "empty_dates": ("non_trading_days", "coalesce(sum(n_empty), 0)"),
    "tables_with_weekends": ("weekend_dates", "count_if(n_weekend > 0)"),
}
# Maps each audit risk category to its source report and the SQL aggregate that counts its findings.
AUDIT_FINDINGS = {
    "leakage": ("winsor_leakage", "count_if(flagged)"),
    "staleness": ("stale_entities", "coalesce(max(n_flagged), 0)"),
    "outliers": ("outlier_counts", "coalesce(sum(n_outliers) FILTER (WHERE k = 5), 0)"),
    "survivorship": ("survivorship", "max(n_exited)"),
    "shift": ("distribution_shift", "count_if(significant)"),
    "zero_fill": ("zero_fill_audit", "sum(zeros_from_null)"),
    "ratios": ("ratio_profile", "sum(n_rows - n_values)"),
    "share_classes": ("share_class_groups", "count(*)"),
    "redundancy": ("redundant_features", "count(*)"),
    "variance": ("variance_decomposition", "count_if(flagged)"),
    "sparsity": ("history_sparsity", "max(n_below) FILTER (WHERE threshold = 256)"),
    "integration": ("price_gap_report", "count(*)"),
}
# Upper bounds for the audit histograms: report age in days, and exit price as a quantile.
MAX_PLOTTED_AGE = 730
MAX_PLOTTED_EXIT_QUANTILE = 0.95


def run_diagnostics(
    store: Store, quotes: DataFrame, observations: DataFrame, settings: Settings
) -> DataFrame:
    """Write the eight routine reports to `diagnostics/` and return their summary statistics as (finding, value).

    Args:
        store: Store containing the `DIAGNOSTIC_INPUTS` tables.
        quotes: Raw daily quotes.
        observations: Deduplicated volumes for all tickers.
    """
    prices, metrics, daily_metrics, returns = map(store.read, _PANEL_TABLES)
    dated_tables = {
        "clean_prices": prices,
        "clean_market_series": store.read(tables.MARKET_SERIES),
        "daily_metrics": daily_metrics,
        "log_returns": returns,
        "series_returns": store.read(tables.SERIES_RETURNS),
        "assemble_features": store.read(tables.X_TS),
    }
    raw_days = materialize(raw_data.raw_days(quotes))
    report_builders = {
        "entities_per_month": lambda: lifecycle.entities_per_month(prices, settings),
        "cross_section_moments": lambda: return_reports.cross_section_moments(
            returns, settings
        ),
        "liquidity_audit": lambda: universe.liquidity_audit(
            observations, prices, settings
        ),
        "missing_rates": lambda: missingness.missing_rates(
            prices, daily_metrics, returns, settings, metrics
        ),
        "missing_rates_in_window": lambda: missingness.missing_rates_in_window(
            metrics, daily_metrics, returns, build_trading_calendar(prices), settings
        ),
        "non_trading_days": lambda: raw_data.non_trading_days(raw_days),
        "first_week_status": lambda: raw_data.first_week_status(raw_days),
        "weekend_dates": lambda: raw_data.weekend_dates(dated_tables),
    }
    return _run_suite(
        store, "diagnostics", report_builders, DIAGNOSTIC_FINDINGS, "double"
    ).toDF("finding", "value")


def run_audit(store: Store, observations: DataFrame, settings: Settings) -> DataFrame:
    """Write the twelve audit reports to `audit/` and return finding counts per risk as (category, n_findings).

    Args:
        store: Store containing the `AUDIT_INPUTS` tables.
        observations: Deduplicated close prices, volumes and metrics for all tickers, before winsorization.
    """
    prices, metrics, daily_metrics, returns = map(store.read, _PANEL_TABLES)
    matrix = StoredDataset(store).matrix
    metric_scales = [scale for scale in matrix.own if scale.kind == METRIC]
    universe_observations = filter_to_universe(
        observations, store.read(tables.UNIVERSE), settings
    )
    first_metric = settings.metrics[0]
    metrics_with_ages = staleness.with_report_ages(
        daily_metrics, metrics, [first_metric]
    )

    def build_ratio_profiles() -> DataFrame:
        ratio_tables = tables.RATIOS.items()
        return union_all(
            tails.ratio_profile(store.read(name), [ratio], settings)
            for ratio, name in ratio_tables
        )

    report_builders = {
        "winsor_leakage": lambda: tails.winsor_leakage(universe_observations, settings),
        "stale_entities": lambda: staleness.stale_entities(
            metrics_with_ages, first_metric
        ),
        "outlier_counts": lambda: return_reports.outlier_counts(returns, settings),
        "survivorship": lambda: lifecycle.survivorship(
            lifecycle.ticker_lifecycles(prices)
        ),
        "distribution_shift": lambda: drift.distribution_shift(matrix, settings),
        "zero_fill_audit": lambda: missingness.zero_fill_audit(
            daily_metrics, matrix.rows, metric_scales
        ),
        "ratio_profile": build_ratio_profiles,
        "share_class_groups": lambda: universe.share_class_groups(
            screen_tickers(observations, settings)
        ),
        "redundant_features": lambda: redundancy.redundant_features(matrix, settings),
        "variance_decomposition": lambda: redundancy.variance_decomposition(
            matrix, settings
        ),
        "history_sparsity": lambda: lifecycle.history_sparsity(returns),
        "price_gap_report": lambda: lifecycle.price_gap_report(prices),
    }
    return _run_suite(store, "audit", report_builders, AUDIT_FINDINGS, "bigint").toDF(
        "category", "n_findings"
    )


def audit_histograms(
    age_counts: DataFrame,
    lifecycles: DataFrame,
    history_lengths: DataFrame,
    sibling_correlations: DataFrame,
) -> DataFrame:
    """Build histograms of report ages, exit prices, history lengths and sibling correlations, keyed by `subject`."""
    exits = lifecycles.where("exited")
    (price_cap,) = exact_quantiles(exits, ["last_close"], [MAX_PLOTTED_EXIT_QUANTILE])[
        "last_close"
    ]
    exits = exits.withColumn("last_close", clip(col("last_close"), None, price_cap))
    subject_dfs = [
        age_counts.selectExpr(
            "metric", "50", f"double(least(age, {MAX_PLOTTED_AGE}))", "n"
        ),
        exits.selectExpr("'exit_close'", "50", "last_close", "1L"),
        history_lengths.selectExpr("'history_days'", "50", "double(n_days)", "1L"),
        sibling_correlations.selectExpr(
            "'sibling_correlation'", "30", "correlation", "1L"
        ),
    ]
    values = union_all(
        df.toDF("subject", "bins", "value", "weight") for df in subject_dfs
    )
    ranges = materialize(
        values.groupBy("subject", "bins").agg(
            F.min("value").alias("lo"), F.max("value").alias("hi")
        )
    )
    return histogram(values, broadcast(ranges), "subject")


def _run_suite(
    store: Store,
    folder: str,
    builders: Mapping[str, Callable[[], DataFrame]],
    findings: Mapping[str, tuple[str, str]],
    value_type: str,
) -> DataFrame:
    def write_report(
        name: str, build: Callable[[], DataFrame]
    ) -> tuple[str, DataFrame]:
        return name, store.write(f"{folder}/{name}", build())

    reports = dict(
        run_in_parallel(
            store.spark,
            *[partial(write_report, name, build) for name, build in builders.items()],
        )
    )
    store.commit()
    return union_all(
        reports[report_name].selectExpr(
            f"'{finding}' AS name", f"CAST({agg_expr} AS {value_type}) AS value"
        )
        for finding, (report_name, agg_expr) in findings.items()
    )
