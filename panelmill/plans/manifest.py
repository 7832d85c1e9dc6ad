"""The JSON manifest that lets consumers reproduce the feature matrix's scaling and column order."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when
from pyspark.sql.types import StructType

from panelmill.functions.dates import is_in_training_period
from panelmill.operators.scaling import KINDS, SERIES, Scale
from panelmill.plans import tables
from panelmill.plans.series import RETURN_SUFFIX
from panelmill.settings import Settings
from panelmill.storage.store import Store

SCHEMA = """
    train_period struct<start: date, end: date>,
    last_date date,
    feature_order array<string>,
    mask_order array<string>,
    returns_std double,
    statistics map<string, map<string, struct<n: bigint, mean: double, std: double>>>,
    series struct<n_kept: int, kept: array<string>, excluded: array<string>>,
    d_ts int,
    d_masks int,
    d_total int,
    n_tickers_total bigint,
    n_tickers_train bigint
"""


def build_manifest(
    keys_df: DataFrame, scales: Sequence[Scale], settings: Settings
) -> dict[str, Any]:
    """Build the manifest from a matrix's (date, ticker) keys. `statistics` is keyed by kind, then by feature."""
    date_ranges_df = keys_df.groupBy("ticker").agg(
        F.min("date").alias("date"), F.max("date").alias("last_date")
    )
    is_training = is_in_training_period(settings)
    train_start, last_date, n_tickers, n_train_tickers = date_ranges_df.agg(
        F.min(when(is_training, col("date"))),
        F.max("last_date"),
        count("*"),
        count_if(is_training),
    ).first()
    statistics: dict[str, dict] = {kind: {} for kind in KINDS}
    for scale in scales:
        statistics[scale.kind][scale.feature] = {
            "n": scale.n,
            "mean": scale.mean,
            "std": scale.std,
        }
    masks = [scale.mask for scale in scales if scale.mask]
    series_features = list(statistics[SERIES])
    return {
        "train_period": {"start": train_start, "end": settings.train_end},
        "last_date": last_date,
        "feature_order": [scale.feature for scale in scales],
        "mask_order": masks,
        "returns_std": scales[0].std,
        "statistics": statistics,
        "series": {
            "n_kept": len(series_features),
            "kept": series_features,
            "excluded": [name + RETURN_SUFFIX for name in settings.excluded_series],
        },
        "d_ts": len(scales),
        "d_masks": len(masks),
        "d_total": len(scales) + len(masks),
        "n_tickers_total": n_tickers,
        "n_tickers_train": n_train_tickers,
    }


def write_manifest(
    keys_df: DataFrame,
    scales: Sequence[Scale],
    settings: Settings,
    store: Store,
    name: str = tables.MANIFEST,
) -> DataFrame:
    """Write the manifest and read it back as a DataFrame."""
    return store.write_document(
        name, build_manifest(keys_df, scales, settings), StructType.fromDDL(SCHEMA)
    )


def scales_from_manifest(manifest: Row) -> tuple[Scale, ...]:
    """Return the manifest's scales in feature order."""
    scales_by_feature = {
        feature: Scale(feature, kind, *moments)
        for kind, features in manifest.statistics.items()
        for feature, moments in features.items()
    }
    return tuple(scales_by_feature[feature] for feature in manifest.feature_order)


def flatten(manifest_df: DataFrame) -> DataFrame:
    """Flatten the manifest into top-level columns, with means and standard deviations as arrays in feature order."""
    stats_by_feature = expr(
        "map_from_entries(flatten(transform(map_values(statistics), kind -> map_entries(kind))))"
    )
    return manifest_df.withColumn("by_feature", stats_by_feature).selectExpr(
        "train_period.start AS train_start",
        "train_period.end AS train_end",
        "feature_order",
        "transform(feature_order, feature -> by_feature[feature].mean) AS means",
        "transform(feature_order, feature -> by_feature[feature].std) AS stds",
        "returns_std",
        "mask_order",
        "series.excluded",
        "series.n_kept AS n_indices",
        "d_ts",
        "d_masks",
        "d_total",
        "n_tickers_total",
        "n_tickers_train",
    )
