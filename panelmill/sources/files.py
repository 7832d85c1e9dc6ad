"""Ingest vendor files from directories into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import decode, expr, lit
from pyspark.sql.types import StructType

from panelmill.sources.large_csv import literal_path, read_large_csv
from panelmill.sources.observations import QUOTE_COLUMNS
from panelmill.sources.series_sheets import cells_as_text
from panelmill.sources.tables import SCHEMAS, RawTables
from panelmill.sources.workbooks import decode_rows, find_unreadable_workbooks
from panelmill.storage.scratch import create_local_df, materialize


def read_csv_files(
    spark: SparkSession, path_glob: str, metric: str, charset: str = "UTF-8"
) -> DataFrame:
    """Read the wide CSV files matching `path_glob`, all for one metric, into the `export_files` schema."""
    csv_text = decode("content", charset).alias("csv_text")
    files = (
        _files(spark, path_glob)
        .withColumn("metric", lit(metric))
        .withColumnRenamed("id", "file_id")
    )
    return files.select("file_id", "file_name", "metric", "exported_at", csv_text)


def read_workbook_files(spark: SparkSession, path_glob: str, kind: str) -> DataFrame:
    """Read the xlsx files matching `path_glob`, all of kind 'series' or 'sectors', into the `workbook_files` schema."""
    files = _files(spark, path_glob).withColumn("kind", lit(kind))
    return files.selectExpr(
        "id AS upload_id", "file_name", "kind", "exported_at", "content AS file_bytes"
    )


def create_missing_tables(raw_tables: RawTables) -> None:
    """Create any missing raw tables as empty tables, so a dataset can be built from vendor files alone."""
    for name, schema in SCHEMAS.items():
        create_local_df(raw_tables.spark, [], schema).write.mode("ignore").parquet(
            raw_tables.path(name)
        )


def ingest_files(raw_tables: RawTables, table: str, files: DataFrame) -> None:
    """Append `files` to `export_files` or `workbook_files`, skipping any that were already ingested."""
    id_column = files.columns[0]
    files.join(
        raw_tables.read(table).select(id_column), id_column, "left_anti"
    ).write.mode("append").parquet(raw_tables.path(table))


def ingest_large_csv(
    raw_tables: RawTables, path: str, metric: str, charset: str = "UTF-8"
) -> DataFrame:
    """Append a wide CSV file of any size to the history tables and return the records `read_large_csv` rejected.

    The file's modification time is used as `exported_at`. Re-ingesting it only appends duplicate rows, which are
    removed downstream.
    """
    cells, rejects = read_large_csv(raw_tables.spark, [path], charset)
    exported_at = (
        _files(raw_tables.spark, literal_path(path)).agg(F.max("exported_at")).scalar()
    )
    if metric in QUOTE_COLUMNS:
        table = "daily_quotes"
        column_mapping = {"date": "quote_date", "value": QUOTE_COLUMNS[metric]}
    else:
        table = "quarterly_reports"
        column_mapping = {"date": "report_date", "value": "cell_text"}
    rows = cells.withColumns(
        {
            "value": expr("string(value)"),
            "metric": lit(metric),
            "exported_at": exported_at,
        }
    )
    rows.withColumnsRenamed(column_mapping).to(
        StructType.fromDDL(SCHEMAS[table])
    ).write.mode("append").parquet(raw_tables.path(table))
    return rejects


def ingest_series_history(raw_tables: RawTables, path: str) -> None:
    """Load a single workbook into the empty `series_rows` table. Its column order determines the feature order."""
    workbook = read_workbook_files(raw_tables.spark, path, "series")
    if workbook.count() != 1 or not raw_tables.read("series_rows").isEmpty():
        raise ValueError(
            "the series history is a single workbook and is set once; land others as uploads"
        )
    decoded_rows = materialize(decode_rows(workbook))
    if unreadable := find_unreadable_workbooks(decoded_rows).first():
        raise ValueError(f"{path} cannot be read: {unreadable.reason}")
    rows = cells_as_text(decoded_rows).dropna(subset="sheet_no")
    rows.select("sheet_no", "sheet_name", "row_no", "cells").write.mode(
        "append"
    ).parquet(raw_tables.path("series_rows"))


def _files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read matching files as binary, using the modification time as `exported_at`. A modified file gets a new ID."""
    return spark.read.load(path_glob, "binaryFile").selectExpr(
        "shiftrightunsigned(xxhash64(path, modificationTime, length), 1) AS id",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS exported_at",
        "content",
    )
