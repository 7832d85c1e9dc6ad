"""Lazy definitions of every dataset layer derived from the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from panelmill.concurrency import run_in_parallel, once
from panelmill.functions.dates import day, is_in_training_period
from panelmill.operators import scaling
from panelmill.operators.calendar import (
    forward_fill_to_calendar,
    nullify_stale_values,
    build_trading_calendar,
)
from panelmill.operators.quantiles import Quantiles, exact_quantiles, winsorize
from panelmill.operators.reshape import array_sql, collect_ordered_arrays
from panelmill.operators.scaling import Moments, Scale
from panelmill.operators.temporal import log_returns, with_log_return
from panelmill.operators.universe import (
    select_primary_listings,
    filter_to_universe,
    screen_tickers,
)
from panelmill.plans import sectors, series
from panelmill.plans.matrix import FeatureMatrix
from panelmill.plans.ratios import (
    RATIO_INPUTS,
    RATIOS,
    fit_ratio_bounds,
    unclipped_ratios,
)
from panelmill.settings import DEFAULTS, Settings
from panelmill.sources.observations import (
    load_deliveries,
    build_observation_panel,
    union_exports,
)
from panelmill.sources.series_sheets import (
    SeriesSheets,
    parse_history_sheets,
    parse_uploaded_sheets,
)
from panelmill.sources.tables import RawTables
from panelmill.sources.wide_csv import parse_export_cells
from panelmill.sources.workbooks import decode_rows
from panelmill.storage.buckets import materialize_by_ticker
from panelmill.storage.scratch import materialize


class Layers:
    """The tables of one dataset, each built lazily on first access.

    A job computes only the layers it uses, and tables with several consumers are computed once. Building the feature
    matrix shuffles the large data twice: by ticker and date to deduplicate, and by ticker for all window functions.
    A universe too large to broadcast adds a third shuffle.

    Args:
        ratios: Cash-flow ratios to make available in addition to those that `settings` includes in the matrix.
        with_files: Whether to merge delivered CSV files and workbooks into the historical data first.
        keep: Materializes the deduplicated observations, from which everything else is derived.
    """

    # Bucket count for storing the per-ticker layers, if they are already computed with that bucketing.
    n_buckets: int | None = None

    def __init__(
        self,
        raw: RawTables,
        settings: Settings = DEFAULTS,
        ratios: Sequence[str] = (),
        with_files: bool = False,
        keep: Callable[[DataFrame], DataFrame] = materialize,
    ) -> None:
        self.spark = raw.spark
        self.raw = raw
        self.settings = settings
        self.ratio_names = RATIOS if settings.with_ratios else tuple(ratios)
        self.with_files = with_files
        self._keep = keep
        ratio_inputs = [
            metric for ratio in self.ratio_names for metric in RATIO_INPUTS[ratio]
        ]
        self.clipped_metrics = list(dict.fromkeys([*settings.metrics, *ratio_inputs]))
        self.parsed_metrics = list(
            dict.fromkeys(["close", "volume", *self.clipped_metrics])
        )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        raw_dir: str,
        settings: Settings = DEFAULTS,
        ratios: Sequence[str] = (),
    ) -> Layers:
        """Create the layers for the historical data in a directory of raw tables."""
        return cls(RawTables(spark, raw_dir), settings, ratios)

    # Prices and the universe

    def history_cells(self) -> list[DataFrame]:
        """Load the historical deliveries of the required metrics."""
        return load_deliveries(self.raw, self.parsed_metrics)

    def file_cells(self) -> DataFrame:
        """Parse the numeric cells of the delivered CSV files."""
        return parse_export_cells(self.raw.csv_files())

    def cells(self) -> list[DataFrame]:
        """Return all deliveries of the required metrics, including CSV files if `with_files` is set."""
        return (
            union_exports(self.history_cells(), self.file_cells())
            if self.with_files
            else self.history_cells()
        )

    @once
    def observations(self) -> DataFrame:
        """Deduplicated (ticker, date, *metrics) for all tickers."""
        with self.raw.sized_tasks():
            return self._keep(build_observation_panel(self.cells()))

    @once
    def screened(self) -> DataFrame:
        """Liquidity and date range of every ticker that has prices."""
        return screen_tickers(self.observations, self.settings)

    @once
    def universe(self) -> DataFrame:
        """(base, ticker, first_date, last_date) for the tickers included in the dataset."""
        return materialize(select_primary_listings(self.screened))

    @once
    def listed(self) -> DataFrame:
        """Observations filtered to the universe and the study period, before winsorization."""
        return filter_to_universe(self.observations, self.universe, self.settings)

    @once
    def prices(self) -> DataFrame:
        """(date, ticker, close) for every valid price in the universe."""
        return self.listed.where("close IS NOT NULL").select("date", "ticker", "close")

    @once
    def calendar(self) -> DataFrame:
        return build_trading_calendar(self.prices)

    @once
    def returns(self) -> DataFrame:
        """Log returns as (date, ticker, return), computed from prices only."""
        return log_returns(self.prices)

    # Metrics and ratios

    @once
    def bounds(self) -> dict[str, Quantiles]:
        """Winsorization bounds for each metric, fitted on the training period."""
        training_df = self.listed.where(is_in_training_period(self.settings))
        return exact_quantiles(
            training_df, self.clipped_metrics, self.settings.winsor_quantiles
        )

    @once
    def metrics(self) -> DataFrame:
        """Winsorized (date, ticker, *metrics) on their observation dates."""
        columns = list(self.settings.metrics)
        return winsorize(
            self.listed.select("date", "ticker", *columns).dropna(
                how="all", subset=columns
            ),
            self.bounds,
        )

    @once
    def observed_metrics(self) -> DataFrame:
        """The rows and null pattern of `metrics`, so reports that ignore values can skip fitting bounds."""
        return self.listed

    def keep_by_ticker(self, df: DataFrame) -> DataFrame:
        """Materialize the result of a per-ticker window, bucketed by ticker if `n_buckets` is set."""
        with self.raw.sized_tasks():
            return (
                materialize_by_ticker(df, self.n_buckets)
                if self.n_buckets
                else materialize(df)
            )

    @once
    def carried(self) -> DataFrame:
        """Forward-filled return and unclipped metrics, with their ages, on each trading date in a ticker's range."""
        df = with_log_return(self.listed)
        return forward_fill_to_calendar(
            df, self.calendar, ["return", *self.settings.metrics]
        )

    @once
    def filled(self) -> DataFrame:
        """(date, ticker, return, *metrics): `carried` with values past the fill limit nulled. Returns aren't filled."""
        return nullify_stale_values(
            self.carried,
            {"return": 0}
            | dict.fromkeys(self.settings.metrics, self.settings.fill_limit),
        )

    @once
    def unclipped_days(self) -> DataFrame:
        """`filled`, materialized for jobs that read it repeatedly. Uses `returns` if there are no metrics to fill."""
        return self.keep_by_ticker(
            self.filled if self.settings.metrics else self.returns
        )

    def return_days(self) -> DataFrame:
        """Compute only the rows of `filled` with a non-null return. The result is not materialized."""
        return self._with_returns(self.listed)

    def _with_returns(self, listed_df: DataFrame) -> DataFrame:
        fill_limits = {"return": 0} | dict.fromkeys(
            self.settings.metrics, self.settings.fill_limit
        )
        filled_df = forward_fill_to_calendar(
            with_log_return(listed_df),
            self.calendar,
            list(fill_limits),
            every_day=False,
        )
        return nullify_stale_values(filled_df, fill_limits).where(
            "`return` IS NOT NULL"
        )

    @once
    def days(self) -> DataFrame:
        """`filled` with winsorized metrics. Clipping commutes with forward fill, so bounds are fitted in parallel."""
        return winsorize(
            *run_in_parallel(
                self.spark, lambda: self.unclipped_days, lambda: self.bounds
            )
        )

    @once
    def daily_metrics(self) -> DataFrame:
        """(date, ticker, *metrics) on every trading date in each ticker's date range."""
        return self.days.drop("return")

    @once
    def filled_metrics(self) -> DataFrame:
        """The rows and null pattern of `daily_metrics`, so reports that ignore values can skip fitting bounds."""
        return self.filled

    @once
    def unclipped_ratios(self) -> DataFrame:
        """Ratios computed from winsorized inputs, before the ratios themselves are winsorized."""
        return self.keep_by_ticker(
            unclipped_ratios(winsorize(self.listed, self.bounds), self.ratio_names)
        )

    @once
    def ratio_bounds(self) -> dict[str, Quantiles]:
        return (
            fit_ratio_bounds(self.unclipped_ratios, self.ratio_names, self.settings)
            if self.ratio_names
            else {}
        )

    @once
    def priced_ratios(self) -> DataFrame:
        """The rows and null pattern of `ratios`, so reports that ignore values can skip fitting ratio bounds."""
        return self.unclipped_ratios.where("priced").select(
            "date", "ticker", *self.ratio_names
        )

    @once
    def ratios(self) -> DataFrame:
        """Winsorized (date, ticker, *ratios) for every row that has a price."""
        return winsorize(self.priced_ratios, self.ratio_bounds)

    # Market series and sectors

    @once
    def series_sheets(self) -> SeriesSheets:
        history_sheets = parse_history_sheets(self.raw.read("series_rows"))
        if not self.with_files:
            return history_sheets
        return series.merge_series(
            series.with_default_provenance(history_sheets),
            parse_uploaded_sheets(self.series_uploads),
        )

    @once
    def series_uploads(self) -> DataFrame:
        return materialize(decode_rows(self.raw.read("workbook_files"), "series"))

    @once
    def series_names(self) -> list[str]:
        return series.get_series_names(self.series_sheets)

    @once
    def market_series(self) -> DataFrame:
        """(date, series, series_no, level) with short gaps filled."""
        return series.clean_market_series(self.series_sheets.grid(), self.settings)

    @once
    def series_days(self) -> DataFrame:
        """(date, prev_date, level, return): `market_series` levels and returns as arrays in `series_names` order."""
        df = series.with_series_returns(self.market_series)
        return materialize(
            collect_ordered_arrays(
                df, ["date", "prev_date"], "series_no", ["level", "return"]
            )
        )

    @once
    def series_returns(self) -> DataFrame:
        """(date, return) from `series_days`, excluding the first date."""
        return self.series_days.where("prev_date IS NOT NULL").select("date", "return")

    @once
    def series_features(self) -> list[str]:
        """Ordered names of the series returns included in the feature matrix."""
        excluded = self.settings.excluded_series
        return [
            name + series.RETURN_SUFFIX
            for name in self.series_names
            if name not in excluded
        ]

    @once
    def series_vectors(self) -> DataFrame:
        """(date, return), where `return` is an array in `series_features` order."""
        feature_exprs = {
            name + series.RETURN_SUFFIX: f"`return`[{i}]"
            for i, name in enumerate(self.series_names)
        }
        array_expr = array_sql(
            feature_exprs.get(feature, "NULL") for feature in self.series_features
        )
        return self.series_returns.withColumn("return", expr(array_expr))

    @once
    def sector_uploads(self) -> DataFrame:
        return materialize(decode_rows(self.raw.read("workbook_files"), "sectors"))

    @once
    def sectors(self) -> DataFrame:
        """(ticker, setor_economico, subsetor, sector_id, subsetor_id)."""
        classifications = sectors.historical_classifications(
            self.raw.read("sector_rows")
        )
        if self.with_files:
            classifications = sectors.merge_classifications(
                classifications, self.sector_uploads
            )
        return sectors.with_category_ids(classifications).select(sectors.SECTOR_COLUMNS)

    # The feature matrix

    @once
    def panel(self) -> DataFrame:
        """Unscaled per-ticker features for the rows with a non-null return."""
        return self._with_ratios(self.days.where("`return` IS NOT NULL"))

    @once
    def training_panel(self) -> DataFrame:
        """The training rows of `panel`, computed without forward-filling or materializing later dates."""

        def materialize_unclipped() -> DataFrame:
            if not self.settings.metrics:
                return self.keep_by_ticker(
                    self.returns.where(is_in_training_period(self.settings))
                )
            # Values dated after the training period but before the next trading date still map to its last trading day.
            (next_trading_date,) = (
                self.calendar.where(~is_in_training_period(self.settings))
                .agg(F.min("date"))
                .first()
            )
            listed_df = (
                self.listed.where(col("date") < day(next_trading_date))
                if next_trading_date
                else self.listed
            )
            return self.keep_by_ticker(self._with_returns(listed_df))

        return self._with_ratios(
            winsorize(
                *run_in_parallel(self.spark, materialize_unclipped, lambda: self.bounds)
            )
        )

    def _with_ratios(self, df: DataFrame) -> DataFrame:
        return (
            df.join(self.ratios, ["date", "ticker"], "left")
            if self.settings.with_ratios
            else df
        )

    @once
    def panel_keys(self) -> DataFrame:
        """The (date, ticker) keys of `panel`, available without fitting the bounds."""
        return self.unclipped_days.where("`return` IS NOT NULL").select(
            "date", "ticker"
        )

    @once
    def panel_market(self) -> DataFrame:
        """`series_vectors` for the panel's dates, with the ticker count per date as `weight`."""
        keys_df, _ = run_in_parallel(
            self.spark, lambda: self.panel_keys, lambda: self.series_vectors
        )
        return self.market_on(keys_df)

    def market_on(self, df: DataFrame) -> DataFrame:
        """Return `series_vectors` for the dates in `df`, with the row count per date as `weight`. Scans `df` once."""
        weights_df = df.groupBy("date").agg(count("*").alias("weight"))
        return materialize(weights_df.join(self.series_vectors, "date", "left"))

    @once
    def own_scales(self) -> tuple[Scale, ...]:
        return self.fit_own_scales(self.panel)

    def fit_own_scales(self, panel_df: DataFrame) -> tuple[Scale, ...]:
        """Fit the per-ticker feature scales on the training rows of a DataFrame with the schema of `panel`."""
        kinds = {"return": scaling.RETURN} | dict.fromkeys(
            self.settings.metrics, scaling.METRIC
        )
        if self.settings.with_ratios:
            kinds |= dict.fromkeys(RATIOS, scaling.RATIO)
        moments = scaling.compute_moments(
            panel_df.where(is_in_training_period(self.settings)),
            {name: name for name in kinds},
        )
        return tuple(Scale(name, kind, *moments[name]) for name, kind in kinds.items())

    @once
    def shared_scales(self) -> tuple[Scale, ...]:
        """Market series scales, with each date weighted by its ticker count to match the joined matrix."""
        training_df = self.panel_market.where(is_in_training_period(self.settings))
        values_df = training_df.selectExpr(
            "weight", "posexplode(`return`) AS (position, value)"
        )
        moments = {
            position: stats
            for position, *stats in scaling.weighted_moments(
                values_df, ["position"]
            ).collect()
        }
        features = enumerate(self.series_features)
        return tuple(
            Scale(name, scaling.SERIES, *moments.get(position, Moments()))
            for position, name in features
        )

    @once
    def scales(self) -> tuple[Scale, ...]:
        """The scales of all features, in feature order."""
        ticker_scales, market_scales = run_in_parallel(
            self.spark, lambda: self.own_scales, lambda: self.shared_scales
        )
        return (*ticker_scales, *market_scales)

    @once
    def feature_rows(self) -> DataFrame:
        """(date, ticker, *features, *masks) for the scaled per-ticker features."""
        return scaling.scale_columns(self.panel, ["date", "ticker"], self.own_scales)

    @once
    def scaled_metrics(self) -> tuple[DataFrame, tuple[Scale, ...]]:
        """The matrix's per-ticker rows and metric scales, available without computing the market series."""
        return self.feature_rows, tuple(
            scale for scale in self.own_scales if scale.kind == scaling.METRIC
        )

    @once
    def market_features(self) -> DataFrame:
        """Scaled market series and their masks as (date, series_values, series_obs)."""
        values, masks = scaling.scale_array("return", self.shared_scales)
        return materialize(
            self.panel_market.select(
                "date", values.alias("series_values"), masks.alias("series_obs")
            )
        )

    @once
    def matrix(self) -> FeatureMatrix:
        features_df, market_df = run_in_parallel(
            self.spark, lambda: self.feature_rows, lambda: self.market_features
        )
        return FeatureMatrix(
            features_df, market_df, self.prices, self.own_scales, self.shared_scales
        )

    @once
    def static(self) -> sectors.StaticFeatures:
        """The one-hot encoded subsector of every ticker in the matrix."""
        keys_df, sectors_df = run_in_parallel(
            self.spark, lambda: self.panel_keys, lambda: self.sectors
        )
        return sectors.build_static_features(
            keys_df.select("ticker").distinct(), sectors_df
        )
