"""Market series: merge uploads into the history, interpolate short gaps, and compute returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lag, lit

from panelmill.functions.dates import day
from panelmill.functions.numeric import log_ratio
from panelmill.operators.encoding import assign_ordinal_ids
from panelmill.operators.temporal import entity_window, interpolate_linear
from panelmill.settings import Settings
from panelmill.sources.observations import deduplicate_by_precedence
from panelmill.sources.series_sheets import SeriesSheets

RETURN_SUFFIX = "_ret"


def with_default_provenance(sheets: SeriesSheets) -> SeriesSheets:
    """Add the provenance columns used by `merge_series` to the historical workbook, with null upload metadata."""
    null_upload_columns = {
        "exported_at": lit(None).cast("timestamp"),
        "upload_id": lit(None).cast("bigint"),
    }
    names = sheets.names.withColumn("in_history", lit(True))
    return SeriesSheets(
        names, sheets.dates, sheets.levels.withColumns(null_upload_columns)
    )


def from_merged_grid(grid: DataFrame) -> SeriesSheets:
    """Reconstruct `SeriesSheets` from a stored `merge_series(...).grid()`."""
    return SeriesSheets(
        grid.select("series", "series_no", "in_history").distinct(),
        grid.select("date"),
        grid.select("date", "series", "level", "exported_at", "upload_id"),
    )


def merge_series(existing: SeriesSheets, uploads: SeriesSheets) -> SeriesSheets:
    """Upsert uploaded levels into the existing ones.

    Uploads take precedence over the history, and are ranked by latest `exported_at`, then highest `upload_id`.
    Historical series keep their `series_no` and the others are numbered after them in code-point order. The merge
    is therefore idempotent and independent of workbook order.
    """
    historical_names = existing.names.where("in_history")
    all_names = existing.names.select("series").unionByName(
        uploads.names.select("series")
    )
    new_names, _ = assign_ordinal_ids(
        all_names.join(historical_names, "series", "left_anti"), "series", "rank"
    )
    series_no = (col("rank") + historical_names.agg(count("*")).scalar()).cast("int")
    names = historical_names.unionByName(
        new_names.select(
            "series", series_no.alias("series_no"), lit(False).alias("in_history")
        )
    )
    levels = deduplicate_levels(existing.levels.unionByName(uploads.levels))
    return SeriesSheets(names, existing.dates.unionByName(uploads.dates), levels)


def deduplicate_levels(levels: DataFrame) -> DataFrame:
    """Keep one non-null level per series and date, using the precedence rules of `merge_series`."""
    return deduplicate_by_precedence(
        levels.where("level IS NOT NULL"),
        ["series", "date"],
        ["exported_at", "upload_id", "level"],
    )


def get_series_names(sheets: SeriesSheets) -> list[str]:
    """Collect the series names in `series_no` order. They define the schema of the wide tables."""
    return [
        row.series
        for row in sorted(sheets.names.select("series_no", "series").collect())
    ]


def clean_market_series(grid: DataFrame, settings: Settings) -> DataFrame:
    """Return (date, series, series_no, level) for the study period, with the start of each gap interpolated."""
    study_levels = grid.where(col("date") >= day(settings.first_date)).select(
        "date", "series", "series_no", "level"
    )
    return interpolate_linear(
        study_levels, "level", settings.interpolation_limit, "series"
    )


def with_series_returns(levels: DataFrame) -> DataFrame:
    """Add `prev_date` and the log `return` since that date. The return is null if either level is missing."""
    window = entity_window("series")
    log_return = log_ratio(col("level"), lag("level").over(window))
    return levels.withColumns(
        {"prev_date": lag("date").over(window), "return": log_return}
    )
