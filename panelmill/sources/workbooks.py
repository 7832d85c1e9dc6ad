"""Read uploaded xlsx workbooks into DataFrames. Files are decoded in parallel, each within a single task."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from panelmill.sources import xlsx
from panelmill.sources.tables import repartition_files

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

UPLOAD_COLUMNS = ("upload_id", "exported_at")


def decode_rows(files: DataFrame, kind: str | None = None) -> DataFrame:
    """Decode workbooks into sheet rows, optionally filtered by `kind`.

    Returns:
        (upload_id, exported_at, kind, sheet_no, sheet_name, row_no, cells, error). Each file also has one status row
        with null sheet columns, whose `error` is set if the file is unreadable.
    """
    if kind is not None:
        files = files.where(col("kind") == kind)
    schema = StructType(
        [
            *files.select(*UPLOAD_COLUMNS, "kind").schema,
            *from_arrow_schema(xlsx.SHEET_ROW_SCHEMA),
        ]
    )
    return repartition_files(
        files.select(*UPLOAD_COLUMNS, "kind", "file_bytes"), "upload_id"
    ).mapInArrow(xlsx.decode_batches, schema)


def explode_workbook_cells(rows: DataFrame) -> DataFrame:
    """Explode `decode_rows` output to one row per cell, with exactly one of text_value, date_value and number_value."""
    row_columns = ["upload_id", "sheet_no", "sheet_name", "row_no"]
    cells = rows.select(*row_columns, posexplode("cells").alias("col_no", "cell"))
    return cells.where("cell IS NOT NULL").select(*row_columns, "col_no", "cell.*")


def find_unreadable_workbooks(rows: DataFrame) -> DataFrame:
    """Return the files that `decode_rows` could not read: (upload_id, reason)."""
    return rows.where("error IS NOT NULL").selectExpr("upload_id", "error AS reason")
