"""Quarantine records for every row, line and file rejected during ingestion of the six raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, translate, when

from panelmill.operators.reshape import union_all
from panelmill.sources.observations import find_missing_key_rows
from panelmill.sources.sector_sheets import (
    extract_first_sheet_text,
    find_incomplete_workbooks,
    find_missing_ticker_rows,
)
from panelmill.sources.series_sheets import cells_as_text, find_invalid_date_rows
from panelmill.sources.tables import RawTables
from panelmill.sources.wide_csv import parse_export_rejects
from panelmill.sources.workbooks import decode_rows, find_unreadable_workbooks
from panelmill.storage.scratch import create_local_df, materialize

# Possible rejection reasons for each source table.
REJECTION_REASONS = {
    "daily_quotes": ("blank_ticker", "bad_date"),
    "quarterly_reports": ("blank_ticker", "bad_date"),
    "export_files": ("bad_date", "empty_file"),
    "series_rows": ("bad_date",),
    "sector_rows": ("missing_column", "blank_ticker"),
    "workbook_files": ("unreadable_file", "bad_date", "missing_column", "blank_ticker"),
}


def find_rejections(raw: RawTables) -> DataFrame:
    """Return (source, reason, origin) for each rejected item, where `origin` is JSON with its location and content.

    Records are not deduplicated. Missing values, superseded rows and empty sheet rows do not count as rejections.
    """

    def to_rejections(
        source: Column | str,
        reason: Column | str,
        df: DataFrame,
        origin: Column | None = None,
    ) -> DataFrame:
        origin = to_json(struct("*")) if origin is None else origin
        return df.select(
            lit(source).alias("source"),
            lit(reason).alias("reason"),
            origin.alias("origin"),
        )

    uploads_df = materialize(decode_rows(raw.read("workbook_files")))
    sector_uploads_df = extract_first_sheet_text(uploads_df.where("kind = 'sectors'"))
    missing_key_reason = when(col("reason") == "no ticker", "blank_ticker").otherwise(
        "bad_date"
    )
    return union_all(
        [
            to_rejections(
                col("source"),
                missing_key_reason,
                find_missing_key_rows(raw),
                col("record"),
            ),
            to_rejections(
                "export_files",
                translate("reason", " ", "_"),
                parse_export_rejects(raw.csv_files()),
            ),
            to_rejections(
                "series_rows",
                "bad_date",
                find_invalid_date_rows(raw.read("series_rows")),
            ),
            to_rejections(
                "sector_rows",
                "missing_column",
                find_incomplete_workbooks(raw.read("sector_rows"), "workbook_id"),
            ),
            to_rejections(
                "sector_rows",
                "blank_ticker",
                find_missing_ticker_rows(raw.read("sector_rows"), ["workbook_id"]),
            ),
            to_rejections(
                "workbook_files",
                "unreadable_file",
                find_unreadable_workbooks(uploads_df),
            ),
            to_rejections(
                "workbook_files",
                "bad_date",
                find_invalid_date_rows(
                    cells_as_text(uploads_df.where("kind = 'series'"))
                ),
            ),
            to_rejections(
                "workbook_files",
                "missing_column",
                find_incomplete_workbooks(sector_uploads_df, "upload_id"),
            ),
            to_rejections(
                "workbook_files",
                "blank_ticker",
                find_missing_ticker_rows(sector_uploads_df, ["upload_id"]),
            ),
        ]
    )


def count_rejections(rejections_df: DataFrame) -> DataFrame:
    """Return (source, reason, n_rejected) for every entry in `REJECTION_REASONS`, including zero counts."""
    zero_counts = [
        (source, reason, 0)
        for source, reasons in REJECTION_REASONS.items()
        for reason in reasons
    ]
    zeros_df = create_local_df(
        rejections_df.sparkSession,
        zero_counts,
        "source string, reason string, n bigint",
    )
    occurrences_df = rejections_df.selectExpr("source", "reason", "1L AS n")
    return (
        zeros_df.union(occurrences_df)
        .groupBy("source", "reason")
        .agg(F.sum("n").alias("n_rejected"))
    )
