"""Reading a built dataset back."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce, wraps
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelmill.concurrency import once
from panelmill.operators.quantiles import Quantiles, bounds_from_df
from panelmill.operators.reshape import from_wide
from panelmill.operators.scaling import SERIES, Scale
from panelmill.plans import tables
from panelmill.plans.layers import Layers
from panelmill.plans.manifest import scales_from_manifest
from panelmill.plans.matrix import FeatureMatrix, pack_market
from panelmill.plans.sectors import StaticFeatures
from panelmill.settings import DEFAULTS, Settings
from panelmill.sources.tables import HISTORY_TABLES, RawTables
from panelmill.storage.store import Store

SETTINGS_METADATA_KEY = "settings"
# What a matrix that is not part of a full build was made with, and made from.
MATRIX_SETTINGS_NOTE = "matrix_settings"
MATRIX_INPUT_NOTE = "matrix_input"
# The settings that are worked into the stored layers, and that only another build can change.
_BUILD_SETTING_FIELDS = (
    "first_date",
    "train_end",
    "min_volume",
    "min_liquid_share",
    "company_pattern",
    "winsor_quantiles",
    "fill_limit",
    "interpolation_limit",
    "excluded_series",
)


class DatasetMismatchError(ValueError):
    """The stored feature matrix is not the one that a job asks for, and using it would mix the two."""

    def __init__(self, store: Store, difference: str) -> None:
        super().__init__(
            f"{store.root} was built with another {difference}: use the same, or rebuild it"
        )


def has_full_build(store: Store) -> bool:
    """Whether the store holds a full build, with all layers."""
    return store.note(SETTINGS_METADATA_KEY) is not None


def load_build_settings(store: Store) -> Settings:
    """The settings of the store's matrix, which later jobs on it should share; the defaults if there is none."""
    return Settings.from_json(
        store.note(SETTINGS_METADATA_KEY) or store.note(MATRIX_SETTINGS_NOTE, "{}")
    )


def record_lineage(store: Store, raw: RawTables, settings: Settings) -> None:
    """Note what the stored matrix stands for, so that no later job takes it for another."""
    store.annotate(
        {
            MATRIX_SETTINGS_NOTE: settings.to_json(),
            MATRIX_INPUT_NOTE: raw.version(*HISTORY_TABLES),
        }
    )


def require_matching_features(store: Store, settings: Settings) -> None:
    """Raise `DatasetMismatch` if the store has a matrix whose per-ticker features are not those of `settings`."""
    built = load_build_settings(store) if store.has(tables.X_TS) else settings
    if built.metrics != settings.metrics:
        raise DatasetMismatchError(store, "list of metrics")
    if built.with_ratios != settings.with_ratios:
        raise DatasetMismatchError(store, "with_ratios")


def open_layers(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: Settings = DEFAULTS,
    ratios: Sequence[str] = (),
    newer_input: bool = False,
) -> Layers:
    """The layers of the dataset in `output`, or, as far as it holds none, those of the history in `data_dir`.

    Raises:
        DatasetMismatch: If `output` has a matrix of other settings. Also if it has one without the other layers, and
            the history is not the one that it was made from, unless the job is meant for `newer_input`.
    """
    raw = RawTables(spark, data_dir)
    if not output:
        return Layers(raw, settings, ratios)
    store = Store(spark, output)
    mixes_sources = (
        store.has(tables.X_TS) and not has_full_build(store) and not newer_input
    )
    if mixes_sources and store.note(MATRIX_INPUT_NOTE) != raw.version(*HISTORY_TABLES):
        raise DatasetMismatchError(store, "input")
    return StoredLayers(raw, store, settings, ratios)


class StoredDataset:
    """The final layer of a store, and what was fitted to make it."""

    def __init__(self, store: Store) -> None:
        self.store = store

    @once
    def manifest(self) -> Row:
        return self.store.read(tables.MANIFEST).first()

    @once
    def bounds(self) -> dict[str, Quantiles]:
        return bounds_from_df(self.store.read(tables.BOUNDS))

    @property
    def universe(self) -> DataFrame:
        return self.store.read(tables.UNIVERSE)

    @property
    def static(self) -> DataFrame:
        return self.store.read(tables.X_STATIC)

    @property
    def matrix(self) -> FeatureMatrix:
        """The per-ticker columns of x_ts, with the market series taken from their much smaller table."""
        scales = scales_from_manifest(self.manifest)
        read = self.store.read
        own = tuple(scale for scale in scales if scale.kind != SERIES)
        columns = [scale.feature for scale in own] + [
            scale.mask for scale in own if scale.mask
        ]
        rows = read(tables.X_TS).select("date", "ticker", *columns)
        market = pack_market(read(tables.X_TS_MACRO))
        return _StoredMatrix(
            rows, market, read(tables.FINAL_PRICES), own, scales[len(own) :], self.store
        )


@dataclass(frozen=True)
class _StoredMatrix(FeatureMatrix):
    """A matrix whose years lie in folders of their own, and have been counted already."""

    store: Store

    def year_counts(self) -> DataFrame:
        return (
            self.store.read(tables.X_TS_YEARS)
            .groupBy("ticker", "year")
            .agg(F.sum("n_rows").alias("n_rows"))
        )

    def rows_of(self, years: Collection[int]) -> DataFrame:
        return self.store.read(tables.X_TS, [str(year) for year in years]).select(
            self.rows.columns
        )


def _stored_layer(*names: str) -> Callable[[Callable], once]:
    """Make a method of the named tables a layer of `StoredLayers`. Where one is not stored, the layer is derived."""

    def decorate(read: Callable) -> once:
        @wraps(read)
        def layer(self: StoredLayers) -> Any:
            if all(map(self.holds, names)):
                return read(self, *map(self.store.read, names))
            return getattr(Layers, read.__name__).func(self)

        return once(layer)

    return decorate


class StoredLayers(Layers):
    """Layers that are read from a store instead of being derived again, so they include what vendor files brought.

    A full build supplies all of them. Of any other store only the final layer counts, whose tables are always replaced
    together: single stages may have been stored from different inputs.

    Raises:
        DatasetMismatch: If `settings` contradict those that the stored matrix was made with.
    """

    def __init__(
        self,
        raw: RawTables,
        store: Store,
        settings: Settings,
        ratios: Sequence[str] = (),
    ) -> None:
        super().__init__(raw, settings, ratios, with_files=has_full_build(store))
        self.store = store
        built = load_build_settings(store) if store.has(tables.X_TS) else settings
        if differing := [
            name
            for name in _BUILD_SETTING_FIELDS
            if getattr(settings, name) != getattr(built, name)
        ]:
            raise DatasetMismatchError(store, ", ".join(differing))
        if not set(settings.metrics) <= set(built.metrics):
            raise DatasetMismatchError(store, "list of metrics")

    def holds(self, table: str) -> bool:
        """Whether the store has a table that belongs with the others."""
        of_the_matrix = table.startswith("final/") and self.store.has(tables.X_TS)
        return self.store.has(table) and (of_the_matrix or has_full_build(self.store))

    @_stored_layer(tables.OBSERVATION_PANEL)
    def observations(self, table: DataFrame) -> DataFrame:
        return table

    @_stored_layer(tables.UNIVERSE)
    def universe(self, table: DataFrame) -> DataFrame:
        return table

    @_stored_layer(tables.PRICES)
    def prices(self, table: DataFrame) -> DataFrame:
        return table

    @_stored_layer(tables.RETURNS)
    def returns(self, table: DataFrame) -> DataFrame:
        return table

    @_stored_layer(tables.BOUNDS)
    def bounds(self, table: DataFrame) -> dict[str, Quantiles]:
        return {
            name: bounds
            for name, bounds in bounds_from_df(table).items()
            if name in self.clipped_metrics
        }

    @_stored_layer(tables.METRICS)
    def observed_metrics(self, table: DataFrame) -> DataFrame:
        return table

    @_stored_layer(tables.DAILY_METRICS)
    def daily_metrics(self, table: DataFrame) -> DataFrame:
        return table

    @_stored_layer(tables.DAILY_METRICS)
    def filled_metrics(self, table: DataFrame) -> DataFrame:
        return table

    @_stored_layer(*tables.RATIOS.values())
    def ratios(self, *each: DataFrame) -> DataFrame:
        return reduce(lambda a, b: a.join(b, ["date", "ticker"]), each).select(
            "date", "ticker", *self.ratio_names
        )

    @_stored_layer(*tables.RATIOS.values())
    def priced_ratios(self, *_: DataFrame) -> DataFrame:
        return self.ratios

    @_stored_layer(tables.SERIES_NAMES)
    def series_names(self, table: DataFrame) -> list[str]:
        return [row.series for row in sorted(table.collect())]

    @_stored_layer(tables.MARKET_SERIES)
    def market_series(self, table: DataFrame) -> DataFrame:
        return from_wide(table, "series", "level", self.series_names, place="series_no")

    @_stored_layer(tables.SECTORS)
    def sectors(self, table: DataFrame) -> DataFrame:
        return table

    @_stored_layer(tables.X_TS)
    def panel_keys(self, table: DataFrame) -> DataFrame:
        return table.select("date", "ticker")

    @_stored_layer(tables.MANIFEST)
    def matrix(self, _: DataFrame) -> FeatureMatrix:
        # A job that asks for no metric uses only the returns and the market series, which every matrix has.
        if self.settings.metrics or self.settings.with_ratios:
            require_matching_features(self.store, self.settings)
        return StoredDataset(self.store).matrix

    @_stored_layer(tables.MANIFEST)
    def scales(self, _: DataFrame) -> tuple[Scale, ...]:
        return self.matrix.scales

    @_stored_layer(tables.MANIFEST)
    def scaled_metrics(self, _: DataFrame) -> tuple[DataFrame, tuple[Scale, ...]]:
        matrix = StoredDataset(self.store).matrix
        return matrix.rows, tuple(
            scale for scale in matrix.own if scale.feature in self.settings.metrics
        )

    @_stored_layer(tables.X_STATIC, tables.X_STATIC_CATEGORIES)
    def static(self, vectors: DataFrame, categories: DataFrame) -> StaticFeatures:
        return StaticFeatures(vectors, categories)
