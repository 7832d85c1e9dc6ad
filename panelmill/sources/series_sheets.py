"""Parse market-series workbooks. Each sheet has a row of names, a row of captions, then a date and levels per row."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract,
    row_number,
    struct,
    transform,
    when,
)

from panelmill.functions.text import (
    has_content,
    parse_date,
    parse_number,
    trim_whitespace,
)
from panelmill.sources.workbooks import UPLOAD_COLUMNS
from panelmill.storage.scratch import materialize

_NAME_ROW = 0
_FIRST_LEVEL_ROW = 2
# The vendor's spreadsheet tool names duplicates of a series NAME_1, NAME_2, and so on.
_NUMBERED_COPY_PATTERN = r"(?s)\A(.*)_[0-9]+\z"


class SeriesSheets(NamedTuple):
    """Parsed contents of one or more market-series workbooks.

    Attributes:
        names: (series, ...) for each series, deduplicated within its workbook.
        dates: (date) for every valid date. May contain duplicates.
        levels: (date, series, level, ...) for the values of those series.
    """

    names: DataFrame
    dates: DataFrame
    levels: DataFrame

    def grid(self) -> DataFrame:
        """Return one row for every combination of series and date, with a null level where the value is missing."""
        # Safe to collect into one array: there are at most 366 distinct dates per year, regardless of workbook size.
        all_dates = self.dates.distinct().agg(collect_list("date")).scalar()
        date_spine = self.names.select("*", explode(all_dates).alias("date"))
        # Repartition by series so that downstream per-series windows need no further shuffle.
        rows = date_spine.unionByName(
            self.levels, allowMissingColumns=True
        ).repartition("series")
        agg_exprs = [
            F.max(column).alias(column)
            for column in rows.columns
            if column not in ("series", "date")
        ]
        return rows.groupBy("series", "date").agg(*agg_exprs)


def parse_history_sheets(series_rows: DataFrame) -> SeriesSheets:
    """Parse the stored history workbook, giving each series a zero-based `series_no` in sheet and column order."""
    names, dates, levels = _parse_sheets(
        series_rows.withColumn("workbook_id", lit(0)), ["workbook_id"]
    )
    series_no = (
        row_number().over(
            Window.partitionBy("workbook_id").orderBy("sheet_no", "position")
        )
        - 1
    )
    return SeriesSheets(
        names.select("series", series_no.alias("series_no")),
        dates,
        levels.drop("workbook_id"),
    )


def parse_uploaded_sheets(decoded_rows: DataFrame) -> SeriesSheets:
    """Parse each uploaded workbook independently. `names` and `levels` include `upload_id` and `exported_at`."""
    return _parse_sheets(cells_as_text(decoded_rows), UPLOAD_COLUMNS)


def cells_as_text(decoded_rows: DataFrame) -> DataFrame:
    """Cast decoded cells to strings, matching `series_rows`. Dates and numbers in the name row become null."""

    def cast_to_string(cell: Column) -> Column:
        date_or_number = coalesce(
            cell["date_value"].cast("string"), cell["number_value"].cast("string")
        )
        return coalesce(
            cell["text_value"], when(col("row_no") != _NAME_ROW, date_or_number)
        )

    return decoded_rows.withColumn("cells", transform("cells", cast_to_string))


def find_invalid_date_rows(rows: DataFrame) -> DataFrame:
    """Return non-empty data rows that are skipped because they have no valid date."""
    return rows.where(
        (col("row_no") >= _FIRST_LEVEL_ROW)
        & has_content("cells")
        & isnull(_parse_row_date())
    )


def _parse_row_date() -> Column:
    return parse_date(get("cells", 0))


def _parse_sheets(rows: DataFrame, workbook_keys: Sequence[str]) -> SeriesSheets:
    """Parse (*workbook_keys, sheet_no, row_no, cells) rows, keeping only the first row for each date on a sheet."""
    names = materialize(_find_series_columns(rows, workbook_keys))
    data_rows = rows.where(col("row_no") >= _FIRST_LEVEL_ROW).withColumn(
        "date", _parse_row_date()
    )
    data_rows = data_rows.dropna(subset=["date"])
    first_rows = data_rows.groupBy(*workbook_keys, "sheet_no", "date").agg(
        min_by("cells", "row_no").alias("cells")
    )
    level = parse_number(get("cells", "position")).alias("level")
    levels = first_rows.join(names, [*workbook_keys, "sheet_no"]).select(
        *workbook_keys, "date", "series", level
    )
    return SeriesSheets(names, data_rows.select("date"), levels)


def _find_series_columns(rows: DataFrame, workbook_keys: Sequence[str]) -> DataFrame:
    """Find the first column of each series in a workbook, as (*workbook_keys, series, sheet_no, position).

    Numbered duplicates such as NAME_1 are dropped when the workbook also contains NAME.
    """
    header_cells = rows.where(col("row_no") == _NAME_ROW).select(
        *workbook_keys, "sheet_no", posexplode_outer("cells").alias("position", "name")
    )
    series_headers = header_cells.withColumn(
        "series", trim_whitespace(col("name"))
    ).where("position > 0 AND series != ''")
    first_columns = series_headers.groupBy(*workbook_keys, "series").agg(
        F.min(struct("sheet_no", "position")).alias("place")
    )
    first_columns = first_columns.withColumn(
        "original", regexp_extract("series", _NUMBERED_COPY_PATTERN, 1)
    )
    original_names = series_headers.selectExpr(*workbook_keys, "series AS original")
    return first_columns.join(
        original_names, [*workbook_keys, "original"], "left_anti"
    ).select(*workbook_keys, "series", "place.*")
