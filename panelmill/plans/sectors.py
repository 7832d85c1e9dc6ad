"""Sector classification: one sector and subsector per ticker, and the static features derived from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, min_by, struct

from panelmill.operators.encoding import one_hot, assign_ordinal_ids
from panelmill.sources.sector_sheets import (
    FALLBACK_CATEGORY,
    extract_first_sheet_text,
    parse_sector_listings,
)
from panelmill.sources.workbooks import UPLOAD_COLUMNS
from panelmill.storage.scratch import materialize

# Maps each of the two classification levels to its integer id column.
CATEGORY_IDS = {"setor_economico": "sector_id", "subsetor": "subsetor_id"}
SECTOR_COLUMNS = ["ticker", *CATEGORY_IDS, *CATEGORY_IDS.values()]


class StaticFeatures(NamedTuple):
    """`vectors` (ticker, subsetor, subsetor_id, one_hot), and the `categories` (position, subsetor) they encode."""

    vectors: DataFrame
    categories: DataFrame


def historical_classifications(sector_rows: DataFrame) -> DataFrame:
    """Each ticker's first listing by workbook and row: (ticker, setor_economico, subsetor, original).

    `original` repeats the two categories, and stays as it is when uploads are merged in.
    """
    listings = parse_sector_listings(sector_rows, ["workbook_id"])
    first_listing = min_by(struct(*CATEGORY_IDS), struct("workbook_id", "row_no"))
    return (
        listings.groupBy("ticker")
        .agg(first_listing.alias("original"))
        .select("ticker", "original.*", "original")
    )


def merge_classifications(existing: DataFrame, decoded_rows: DataFrame) -> DataFrame:
    """Upsert uploaded listings into the result of `historical_classifications` or of a previous merge.

    Uploads take precedence over the history, and are ranked by latest `exported_at`, then highest `upload_id`, then
    lowest `row_no`. The selected row's provenance is retained, so later merges can be applied in any order.
    """
    uploaded = parse_sector_listings(
        extract_first_sheet_text(decoded_rows), UPLOAD_COLUMNS
    )
    candidates = existing.drop(*CATEGORY_IDS.values()).unionByName(
        uploaded, allowMissingColumns=True
    )
    latest_listing = max_by(
        struct(*CATEGORY_IDS, *UPLOAD_COLUMNS, "row_no"),
        expr("struct(exported_at, upload_id, -row_no)"),
    )
    merged = candidates.groupBy("ticker").agg(
        latest_listing.alias("winner"), F.max("original").alias("original")
    )
    return merged.select("ticker", "winner.*", "original")


def with_category_ids(classifications: DataFrame) -> DataFrame:
    """Add `sector_id` and `subsetor_id`, zero-based ordinal ids of the categories in use, in code-point order."""
    materialized = with_ids = materialize(classifications)
    for category, id_column in CATEGORY_IDS.items():
        ids, _ = assign_ordinal_ids(materialized, category, id_column)
        with_ids = with_ids.join(ids, category)
    return with_ids.select(
        *SECTOR_COLUMNS,
        *[column for column in materialized.columns if column not in SECTOR_COLUMNS],
    )


def classify_tickers(tickers: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return (ticker, subsetor, subsetor_id). Unmatched tickers get the fallback, with id -1 if `sectors` lacks it."""
    fallback_id = (
        sectors.where(col("subsetor") == FALLBACK_CATEGORY)
        .agg(F.max("subsetor_id"))
        .scalar()
    )
    return tickers.join(sectors, "ticker", "left").select(
        "ticker",
        coalesce("subsetor", lit(FALLBACK_CATEGORY)).alias("subsetor"),
        coalesce("subsetor_id", fallback_id, lit(-1)).alias("subsetor_id"),
    )


def build_static_features(tickers: DataFrame, sectors: DataFrame) -> StaticFeatures:
    """One-hot encode each ticker's subsector, using only the subsectors that occur among `tickers`."""
    classified = materialize(classify_tickers(tickers, sectors))
    categories, num_categories = assign_ordinal_ids(classified, "subsetor", "position")
    return StaticFeatures(
        encode(classified, categories, num_categories),
        categories.select("position", "subsetor"),
    )


def encode(
    classified: DataFrame, categories: DataFrame, num_categories: int
) -> DataFrame:
    """Add a `one_hot` vector of length `num_categories`. It is all zeros for a subsector not in `categories`."""
    vector = one_hot(col("position"), num_categories).alias("one_hot")
    return classified.join(categories, "subsetor", "left").select(
        *classified.columns, vector
    )
