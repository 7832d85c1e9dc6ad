"""Write the layers and their accompanying reports to a store.

Every writer overwrites its tables. The caller is responsible for committing.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from panelmill.concurrency import run_in_parallel
from panelmill.operators.quantiles import bounds_to_df
from panelmill.operators.reshape import from_wide, quoted, to_wide
from panelmill.operators.scaling import scales_to_df
from panelmill.operators.summaries import value_counts
from panelmill.plans import tables
from panelmill.plans.layers import Layers
from panelmill.plans.manifest import write_manifest
from panelmill.plans.matrix import FeatureMatrix
from panelmill.plans.samples import training_samples
from panelmill.plans.series import RETURN_SUFFIX
from panelmill.plans.stored import (
    StoredDataset,
    record_lineage,
    require_matching_features,
)
from panelmill.plans.windows import store_blocks
from panelmill.reports.missingness import series_coverage
from panelmill.reports.universe import classified_share, universe_funnel
from panelmill.sources.sector_sheets import find_incomplete_workbooks
from panelmill.storage.scratch import create_local_df
from panelmill.storage.store import Store
from panelmill.storage.upsert import write_partitioned

# Tables read by a model's data loader.
FINAL_LAYER_TABLES = (tables.X_TS, tables.X_STATIC)

_COVERAGE_SCHEMA = "feature string, n_rows bigint, n_values bigint, coverage_pct double"
_FILL_SCHEMA = "feature string, n_rows bigint, n_observed bigint, observed_pct double, n_zero_filled bigint"


def write_tables(
    layers: Layers, store: Store, table_names: Collection[str] | None = None
) -> None:
    """Write the given tables (default: all layers) in parallel. Rewriting the matrix drops its dependent tables."""
    writers = {
        tables.X_TS: lambda: _write_matrix(layers, store),
        tables.X_TS_RETURNS: lambda: store.write_all(per_ticker_views(layers.matrix)),
        tables.X_STATIC: lambda: write_static_features(layers, store),
        tables.SAMPLES: lambda: _write_samples(layers, store),
        tables.WINDOWS: lambda: _write_windows(
            layers, store, of_stored_matrix=tables.X_TS not in table_names
        ),
        tables.PRICES: lambda: store_prices(layers, store),
        tables.METRICS: lambda: store_metrics(layers, store),
        tables.MARKET_SERIES: lambda: store_market_series(layers, store),
        tables.SECTORS: lambda: store_sectors(layers, store),
        tables.RETURNS: lambda: write_returns(layers.unclipped_days, store),
        tables.DAILY_METRICS: lambda: store_daily_metrics(layers, store),
        tables.SERIES_RETURNS: lambda: store_series_returns(layers, store),
        **{
            table: partial(store_ratio, layers, store, ratio)
            for ratio, table in tables.RATIOS.items()
        },
    }
    table_names = (
        writers.keys() - {tables.SAMPLES, tables.WINDOWS}
        if table_names is None
        else table_names
    )
    if tables.X_TS in table_names:
        store.drop(*tables.MATRIX_DEPENDENTS)
    with layers.raw.sized_tasks():
        run_in_parallel(
            store.spark,
            *[writer for name, writer in writers.items() if name in table_names],
        )


def write_missing_tables(
    layers: Layers, store: Store, table_names: Collection[str]
) -> None:
    """Write the given tables that are missing from the store. Raises if the stored matrix has different features."""
    require_matching_features(store, layers.settings)
    if tables.X_TS in table_names and not store.has(tables.X_TS):
        store.drop(*tables.MATRIX_DEPENDENTS)
    write_tables(layers, store, [name for name in table_names if not store.has(name)])


def store_prices(layers: Layers, store: Store) -> None:
    """Write the cleaned prices sorted by date and ticker, and the ticker counts after each screen."""
    prices_df = layers.prices.orderBy("date", "ticker")
    funnel_df = universe_funnel(layers.screened)
    store.write_all({tables.PRICES: prices_df, "reports/universe_funnel": funnel_df})


def store_metrics(layers: Layers, store: Store) -> None:
    """Write the cleaned metrics, one column per metric, and their winsorization bounds."""
    run_in_parallel(
        store.spark,
        lambda: store.write_by_ticker(tables.METRICS, layers.metrics, layers.n_buckets),
        lambda: store.write(
            "reports/metric_bounds", bounds_to_df(store.spark, layers.bounds)
        ),
    )


def store_market_series(layers: Layers, store: Store) -> None:
    """Write the cleaned series in wide format, along with their names and a coverage report."""
    series_names = layers.series_names
    wide_df = store.write(
        tables.MARKET_SERIES, to_wide(layers.series_days, "date", "level", series_names)
    )
    levels_df = from_wide(wide_df, "series", "level", series_names)
    names_df = create_local_df(
        store.spark, enumerate(series_names), "series_no int, series string"
    )
    store.write_all(
        {
            tables.SERIES_NAMES: names_df,
            "reports/series_coverage": series_coverage(levels_df),
        }
    )


def store_sectors(layers: Layers, store: Store) -> None:
    """Write the sectors sorted by ticker, and a report of the historical workbooks skipped as incomplete."""
    skipped_df = find_incomplete_workbooks(
        layers.raw.read("sector_rows"), "workbook_id"
    )
    store.write_all(
        {
            tables.SECTORS: layers.sectors.orderBy("ticker"),
            "reports/skipped_sector_workbooks": skipped_df,
        }
    )


def write_returns(returns_df: DataFrame, store: Store) -> None:
    """Write the log returns, partitioned by month so that a refresh rewrites only the changed partitions."""
    store.drop(tables.RETURN_LISTINGS)
    write_partitioned(
        store, tables.RETURNS, returns_df.select("date", "ticker", "return").dropna()
    )


def store_series_returns(layers: Layers, store: Store) -> None:
    """Write the series returns in wide format."""
    features = [name + RETURN_SUFFIX for name in layers.series_names]
    store.write(
        tables.SERIES_RETURNS,
        to_wide(layers.series_returns, "date", "return", features),
    )


def store_ratio(layers: Layers, store: Store, ratio: str) -> None:
    """Write one cash-flow ratio and its coverage report."""
    coverage_df = _write_with_coverage(
        layers.ratios.select("date", "ticker", ratio),
        tables.RATIOS[ratio],
        layers,
        store,
    )
    store.write(f"reports/{ratio}_coverage", coverage_df)


def store_daily_metrics(layers: Layers, store: Store) -> None:
    """Write the daily metrics and report their coverage and the number of unpriced rows added by the calendar."""
    coverage_df, n_prices = run_in_parallel(
        store.spark,
        lambda: _write_with_coverage(
            layers.daily_metrics, tables.DAILY_METRICS, layers, store
        ),
        lambda: layers.prices.count(),
    )
    report_df = coverage_df.withColumn("n_unpriced", col("n_rows") - n_prices)
    store.write("reports/daily_metrics_coverage", report_df.coalesce(1))


def _write_with_coverage(
    df: DataFrame, table_name: str, layers: Layers, store: Store
) -> DataFrame:
    """Write a per-ticker layer and return its `summaries.column_coverage`, using counts observed during the write."""
    store.watch(table_name, value_counts)
    store.write_by_ticker(table_name, df, layers.n_buckets)
    counts = store.measure(table_name, value_counts)
    n_rows = counts.pop("n_rows")
    coverage_rows = [
        (key.partition("/")[2], n_rows, n, 100 * n / max(n_rows, 1))
        for key, n in counts.items()
    ]
    return create_local_df(store.spark, coverage_rows, _COVERAGE_SCHEMA)


def write_scales(layers: Layers, store: Store) -> DataFrame:
    """Write the fitted scaling statistics, which `scaling.scales_from_df` can load to scale new rows."""
    return store.write(tables.SCALES, scales_to_df(store.spark, layers.scales))


def _write_matrix(layers: Layers, store: Store) -> None:
    """Write x_ts, partitioned by year, and its supporting tables.

    These are the market features, row counts per ticker and year, the manifest, a copy of the prices, feature
    coverage, and the universe and bounds needed to append later dates. Sorting by date makes the market columns
    compress well as runs of equal values, and enables data skipping for reads that filter on date.
    """
    run_in_parallel(
        store.spark,
        lambda: _write_with_fill_counts(layers.matrix, store),
        lambda: record_lineage(store, layers.raw, layers.settings),
        lambda: store.write(tables.X_TS_YEARS, layers.matrix.year_counts()),
        lambda: store.write(tables.X_TS_MACRO, layers.matrix.named_market()),
        lambda: write_manifest(
            layers.panel_keys, layers.scales, layers.settings, store
        ),
        lambda: store.write(tables.FINAL_PRICES, layers.prices),
        lambda: store.write(tables.UNIVERSE, layers.universe),
        lambda: store.write(
            tables.BOUNDS,
            bounds_to_df(store.spark, layers.bounds | layers.ratio_bounds),
        ),
    )


def _write_with_fill_counts(matrix: FeatureMatrix, store: Store) -> None:
    """Write x_ts and its `missingness.feature_coverage` report, using counts observed during the write."""

    def build_mask_aggregates(x_ts: DataFrame) -> dict[str, Column]:
        masks = x_ts.columns[2 + len(matrix.features) :]
        return {
            "n_rows": count("*"),
            **{f"n_observed/{mask}": F.sum(quoted(mask)) for mask in masks},
        }

    store.watch(tables.X_TS, build_mask_aggregates)
    store.write(
        tables.X_TS, matrix.gathered_by_year().named(), year("date"), order=["date"]
    )
    n_rows, *observed_counts = store.measure(
        tables.X_TS, build_mask_aggregates
    ).values()
    feature_counts = (
        zip(matrix.features[1:], observed_counts, strict=True) if n_rows else ()
    )
    report_rows = [
        (feature, n_rows, n, 100 * n / n_rows, n_rows - n)
        for feature, n in feature_counts
    ]
    store.write(
        "reports/feature_coverage",
        create_local_df(store.spark, report_rows, _FILL_SCHEMA),
    )


def _build_model_inputs(layers: Layers) -> list:
    return run_in_parallel(
        layers.spark, lambda: layers.matrix, lambda: layers.static.vectors
    )


def _write_samples(layers: Layers, store: Store) -> None:
    store.write(
        tables.SAMPLES,
        training_samples(*_build_model_inputs(layers), layers.settings),
        col("period"),
    )


def _write_windows(layers: Layers, store: Store, of_stored_matrix: bool) -> None:
    last_built_date = (
        StoredDataset(store).manifest.last_date
        if of_stored_matrix and store.has(tables.MANIFEST)
        else None
    )
    store_blocks(*_build_model_inputs(layers), layers.settings, store, last_built_date)


def per_ticker_views(matrix: FeatureMatrix) -> dict[str, DataFrame]:
    """Return two per-ticker projections keyed by table name: returns only, and the other features with masks."""
    return {
        tables.X_TS_RETURNS: matrix.rows.select("date", "ticker", "return"),
        tables.X_TS_FUNDAMENTALS: matrix.rows.drop("return"),
    }


def write_static_features(layers: Layers, store: Store) -> None:
    """Write x_static sorted by ticker, the position-to-category mapping, and the share of classified tickers."""
    static_features = layers.static
    store.write_all(
        {
            tables.X_STATIC: static_features.vectors.orderBy("ticker"),
            tables.X_STATIC_CATEGORIES: static_features.categories.orderBy("position"),
            "reports/static_coverage": classified_share(static_features.vectors),
        }
    )
