"""Parse sector classification workbooks: three preamble rows, a header row, then one ticker per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    get,
    lit,
    nullif,
    transform,
    when,
)

from panelmill.functions.text import MISSING_MARKER, has_content, trim_whitespace

HEADER_ROW = 3
# Default category for unclassified tickers.
FALLBACK_CATEGORY = "Outros"
# Maps each required column to the LIKE pattern that matches its header.
HEADER_PATTERNS = {
    "ticker": "Código",
    "setor_economico": "%Setor Econ%",
    "subsetor": "%Subsetor%",
}


def extract_first_sheet_text(decoded_rows: DataFrame) -> DataFrame:
    """Extract text cells from the first sheet of each uploaded workbook. A readable file with no cells keeps a row."""
    rows = decoded_rows.where("error IS NULL AND coalesce(sheet_no, 0) = 0")
    return rows.withColumn("cells", col("cells.text_value"))


def parse_sector_listings(rows: DataFrame, workbook_keys: Sequence[str]) -> DataFrame:
    """Every cleaned data row that has a ticker: (*workbook, row_no, ticker, setor_economico, subsetor).

    Args:
        rows: (*workbook, row_no, cells). Workbooks that lack one of `HEADERS` give nothing.
    """
    categories = {
        column: _category_or_fallback(col(column))
        for column in ("setor_economico", "subsetor")
    }
    return (
        _extract_data_rows(rows, workbook_keys)
        .drop("cells")
        .where("ticker != ''")
        .withColumns(categories)
    )


def find_missing_ticker_rows(
    rows: DataFrame, workbook_keys: Sequence[str]
) -> DataFrame:
    """Return non-empty rows that `parse_sector_listings` drops for having no ticker: (*workbook_keys, row_no, cells)."""
    rejected_rows = (
        _extract_data_rows(rows, workbook_keys)
        .where("coalesce(ticker, '') = ''")
        .where(has_content("cells"))
    )
    return rejected_rows.select(*workbook_keys, "row_no", "cells")


def find_incomplete_workbooks(rows: DataFrame, id_column: str) -> DataFrame:
    """Return workbooks that `parse_sector_listings` skips for missing a required header, as (id_column, reason)."""
    is_header = col("row_no") == HEADER_ROW
    missing_exprs = [
        when(count(when(is_header, _find_cell_position(pattern))) == 0, name)
        for name, pattern in HEADER_PATTERNS.items()
    ]
    missing_headers = rows.groupBy(id_column).agg(
        concat_ws(", ", *missing_exprs).alias("missing")
    )
    return missing_headers.where("missing != ''").selectExpr(
        id_column, "'no column for ' || missing AS reason"
    )


def _extract_data_rows(rows: DataFrame, workbook_keys: Sequence[str]) -> DataFrame:
    """Return the rows below a complete header, as (*workbook_keys, row_no, cells, *HEADER_PATTERNS)."""
    positions = [
        _find_cell_position(pattern).alias(f"{column}_at")
        for column, pattern in HEADER_PATTERNS.items()
    ]
    headers = (
        rows.where(col("row_no") == HEADER_ROW)
        .select(*workbook_keys, *positions)
        .dropna()
    )
    data_rows = rows.where(col("row_no") > HEADER_ROW).join(
        headers, list(workbook_keys)
    )
    value_columns = [
        trim_whitespace(get("cells", f"{name}_at")).alias(name)
        for name in HEADER_PATTERNS
    ]
    return data_rows.select(*workbook_keys, "row_no", "cells", *value_columns)


def _find_cell_position(pattern: str) -> Column:
    """Return the zero-based index of the first cell matching `pattern`, or null if none matches."""
    position = array_position(transform("cells", lambda cell: cell.like(pattern)), True)
    return nullif(position, lit(0)).cast("int") - 1


def _category_or_fallback(category: Column) -> Column:
    return when(~category.isin("", MISSING_MARKER), category).otherwise(
        FALLBACK_CATEGORY
    )
