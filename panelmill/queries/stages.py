"""Queries that each build and write one stage of the dataset from the historical data.

They never overwrite part of a full build, whose layers also include data merged from vendor files. If `output` holds a
full build, they return its existing table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit

from panelmill.concurrency import run_in_parallel
from panelmill.functions.dates import period
from panelmill.operators import ranks
from panelmill.operators.quantiles import bounds_to_df
from panelmill.operators.reshape import from_wide, to_long
from panelmill.operators.scaling import scales_to_df
from panelmill.plans import manifest, point_in_time, publish, refit, tables
from panelmill.plans.layers import Layers
from panelmill.plans.matrix import pack_market
from panelmill.plans.ratios import RATIOS
from panelmill.plans.sector_history import classification_runs, sectors_as_of
from panelmill.plans.series import RETURN_SUFFIX
from panelmill.plans.stored import (
    StoredDataset,
    has_full_build,
    open_layers,
    require_matching_features,
)
from panelmill.settings import DEFAULTS, Settings
from panelmill.storage.store import Store


def clean_prices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the valid closes of each company's most traded liquid listing, which define the universe and calendar.

    Columns: date, ticker, close.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only())
    return _materialize_stage(layers, output, tables.PRICES, publish.store_prices)


def clean_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Winsorize the universe's metrics using bounds fitted on the training period.

    Columns: metric, date, ticker, value.
    """
    wide_df = _materialize_stage(
        open_layers(spark, data_dir, output, settings),
        output,
        tables.METRICS,
        publish.store_metrics,
    )
    return to_long(wide_df, ["date", "ticker"], settings.metrics).select(
        "metric", "date", "ticker", "value"
    )


def metric_bounds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the exact training quantiles used to winsorize each metric and each cash-flow ratio input.

    Columns: metric, lower_bound, upper_bound.
    """
    return bounds_to_df(
        spark, open_layers(spark, data_dir, output, settings, RATIOS).bounds
    )


def clean_market_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the market series over the study period, with the first values of each gap interpolated.

    Columns: date, series, level.
    """
    layers = open_layers(spark, data_dir, output, settings)
    wide_df = _materialize_stage(
        layers, output, tables.MARKET_SERIES, publish.store_market_series
    )
    return from_wide(wide_df, "series", "level", layers.series_names)


def clean_sectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one sector and subsector per ticker, with integer ids.

    Columns: ticker, setor_economico, subsetor, sector_id, subsetor_id.
    """
    return _materialize_stage(
        open_layers(spark, data_dir, output, settings),
        output,
        tables.SECTORS,
        publish.store_sectors,
    )


def point_in_time_sectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each price to the sector classification known as of the start of that day, with all vendor files merged in.

    Columns: date, ticker, version_no, setor_economico, subsetor.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only())
    merged_layers = (
        layers
        if layers.with_files
        else Layers(layers.raw, layers.settings, with_files=True)
    )
    prices, history = run_in_parallel(
        spark, lambda: merged_layers.prices, lambda: classification_runs(layers.raw)
    )
    return sectors_as_of(prices.select("date", "ticker"), history)


def log_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the daily log return of each ticker in the universe.

    Columns: date, ticker, return.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only())
    return _materialize_stage(
        layers,
        output,
        tables.RETURNS,
        lambda _, store: publish.write_returns(layers.returns, store),
    )


def series_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the daily log return of each market series.

    Columns: date, feature, return.
    """
    layers = open_layers(spark, data_dir, output, settings)
    wide_df = _materialize_stage(
        layers, output, tables.SERIES_RETURNS, publish.store_series_returns
    )
    return from_wide(
        wide_df,
        "feature",
        "return",
        [name + RETURN_SUFFIX for name in layers.series_names],
    )


def fcf_to_debt(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the ratio of free cash flow to debt for each price row, using the latest report.

    Columns: date, ticker, fcf_divida.
    """
    layers = open_layers(
        spark, data_dir, output, settings.prices_only(), ["fcf_divida"]
    )
    return _materialize_stage(
        layers,
        output,
        tables.RATIOS["fcf_divida"],
        partial(publish.store_ratio, ratio="fcf_divida"),
    )


def fcf_yield(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the ratio of the latest free cash flow to that day's market value for each price row.

    Columns: date, ticker, fcf_yield.
    """
    layers = open_layers(spark, data_dir, output, settings.prices_only(), ["fcf_yield"])
    return _materialize_stage(
        layers,
        output,
        tables.RATIOS["fcf_yield"],
        partial(publish.store_ratio, ratio="fcf_yield"),
    )


def daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all metrics on each ticker's trading days, forward-filled up to the fill limit.

    Columns: date, ticker, roa, roe, margem_bruta, divida_bruta_ativo, divida_liq_pl, pvpa, preco_lucro, volume.
    """
    layers = open_layers(spark, data_dir, output, settings)
    return _materialize_stage(
        layers, output, tables.DAILY_METRICS, publish.store_daily_metrics
    )


def fit_scaler(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the scaler and return each feature's position, training mean and standard deviation.

    Columns: feature, position, kind, n, mean, std.
    """
    with Store(spark, output) as store:
        return publish.write_scales(
            open_layers(spark, data_dir, output, settings), store
        )


def walk_forward_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    train_ends: Sequence[date] = (),
) -> DataFrame:
    """Fit exact winsorization bounds and scaler statistics for each training end date.

    `train_ends` must be month ends and defaults to every year end. The first run writes monthly summaries to `output`,
    which later runs reuse for any end dates.

    Columns: train_end, feature, lower_bound, upper_bound, n, mean, std.
    """
    with Store(spark, output) as store:
        refit.summarize(
            open_layers(spark, data_dir, output, settings.only(*settings.metrics)),
            store,
        )
    return refit.refit(store, train_ends or refit.year_ends(store), settings)


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the standardised feature matrix with its observation masks.

    The market series are stored as one column each and returned packed into array columns.

    Columns: date, ticker, return, roa, roe, margem_bruta, divida_bruta_ativo, divida_liq_pl, pvpa, preco_lucro, volume,
    series_values, roa_obs, roe_obs, margem_bruta_obs, divida_bruta_ativo_obs, divida_liq_pl_obs, pvpa_obs,
    preco_lucro_obs, volume_obs, series_obs.
    """
    with Store(spark, output) as store:
        if has_full_build(store):
            return open_layers(spark, data_dir, output, settings).matrix.packed()
        publish.write_tables(Layers.of(spark, data_dir, settings), store, [tables.X_TS])
    # Read back the stored rows: they are already scaled and sorted by date, so market series form runs of equal values.
    return StoredDataset(store).matrix.packed()


def stats_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the feature matrix's JSON manifest and read it back. If `output` holds a matrix, its manifest is reused.

    Columns: train_start, train_end, feature_order, means, stds, returns_std, mask_order, excluded, n_indices, d_ts,
    d_masks, d_total, n_tickers_total, n_tickers_train.
    """
    layers = open_layers(spark, data_dir, output, settings)
    with Store(spark, output) as store:
        require_matching_features(store, settings)
        if not store.has(tables.X_TS):
            scales = layers.scales
            manifest.write_manifest(layers.panel_keys, scales, settings, store)
    return manifest.flatten(store.read(tables.MANIFEST))


def feature_subsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the return, metric and market features as separate tables, and return the market features in long format.

    Uses the feature matrix in `output` if there is one, and otherwise builds it from the historical data.

    Columns: date, feature, value, observed.
    """
    matrix = open_layers(spark, data_dir, output, settings).matrix
    with Store(spark, output) as store:
        subsets = {
            **publish.per_ticker_views(matrix),
            tables.X_TS_MACRO: matrix.named_market(),
        }
        up_to_date_tables = [
            name for name in subsets if store.has(name) and store.has(tables.X_TS)
        ]
        store.write_all(
            {name: df for name, df in subsets.items() if name not in up_to_date_tables}
        )
    feature_names = lit([scale.feature for scale in matrix.shared]).cast(
        "array<string>"
    )
    exploded_cols = inline(
        arrays_zip(feature_names, "series_values", "series_obs")
    ).alias("feature", "value", "observed")
    return pack_market(store.read(tables.X_TS_MACRO)).select("date", exploded_cols)


def assemble_static(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """One-hot encode the subsector of each ticker in the feature matrix.

    Uses the feature matrix in `output` if there is one, and otherwise derives the tickers from the historical data.

    Columns: ticker, subsetor, subsetor_id, one_hot.
    """
    with Store(spark, output) as store:
        if not (store.has(tables.X_TS) and store.has(tables.X_STATIC)):
            publish.write_static_features(
                open_layers(spark, data_dir, output, settings.prices_only()), store
            )
    return store.read(tables.X_STATIC)


def ratio_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the two standardised cash-flow ratios and their masks: the columns that `with_ratios` adds to x_ts.

    Columns: date, ticker, fcf_divida, fcf_yield, fcf_divida_obs, fcf_yield_obs.
    """
    layers = open_layers(
        spark, data_dir, output, replace(settings.prices_only(), with_ratios=True)
    )
    with Store(spark, output) as store:
        store.write("fitted/ratio_scales", scales_to_df(spark, layers.own_scales[1:]))
    return layers.feature_rows.drop("return")


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a point-in-time feature matrix, in which quarterly figures take effect from their delivery date.

    `n_changed` counts the values in each row that differ from the standard matrix. The result is written under
    `point_in_time/` with its own manifest, leaving the standard matrix unchanged.

    Columns: date, ticker, return, roa, roe, margem_bruta, divida_bruta_ativo, divida_liq_pl, pvpa, preco_lucro, volume,
    series_values, roa_obs, roe_obs, margem_bruta_obs, divida_bruta_ativo_obs, divida_liq_pl_obs, pvpa_obs,
    preco_lucro_obs, volume_obs, series_obs, n_changed.
    """
    with Store(spark, output) as store:
        return point_in_time.store_matrix(
            open_layers(spark, data_dir, output, settings), store
        )


def cross_section_ranks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each metric's exact percentile rank among the tickers with a return that day.

    Ranks are robust to outliers and drift.

    Columns: date, ticker, roa_rank, roe_rank, margem_bruta_rank, divida_bruta_ativo_rank, divida_liq_pl_rank,
    pvpa_rank, preco_lucro_rank, volume_rank.
    """
    panel = open_layers(spark, data_dir, output, settings.only(*settings.metrics)).panel
    with Store(spark, output) as store:
        return store.write(
            tables.RANKS, ranks.cross_section_ranks(panel, settings.metrics)
        )


def scaled_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the returns-only dataset: daily returns scaled by the training standard deviation, labelled by period.

    Columns: date, ticker, period, return.
    """
    scaled_df, _ = open_layers(
        spark, data_dir, output, settings.prices_only()
    ).scaled_metrics
    return scaled_df.select(
        "date", "ticker", period(col("date"), settings).alias("period"), "return"
    )


def _materialize_stage(
    layers: Layers,
    output: str | None,
    table: str,
    write_fn: Callable[[Layers, Store], object],
) -> DataFrame:
    """Write a stage's table with `write_fn`, unless `output` holds a full build, and return the stored table."""
    with Store(layers.spark, output) as store:
        if not has_full_build(store):
            write_fn(layers, store)
    return store.read(table)
