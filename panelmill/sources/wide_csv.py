"""Parsers for wide vendor CSV files: one metric per file, one line per day and one column per ticker.

Column 0 is a label, column 1 the date, and each later header ends in `|TICKER`. Files differ in width and are read
by position. Every line carries its own file's column mapping, so parsing needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    forall,
    get,
    inline_outer,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from panelmill.functions.text import is_blank, parse_date, parse_number, trim_whitespace

DATE_POSITION = 1
FIRST_TICKER_POSITION = 2
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}")?+[^,\n]*+'
_ALL_MISSING_PATTERN = r'\A[^",]*+,[^",]*+[-,\r]*+\z'
_FILE_COLUMNS = ("file_id", "metric", "exported_at")
_CELL_COLUMNS = ("file_id", "metric", "date", "ticker", "value", "exported_at")
_REJECT_REASON_EXPR = "CASE WHEN is_empty THEN 'empty file' WHEN line_no > 0 AND date IS NULL THEN 'bad date' END"


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse valid cells and rejects into one DataFrame, for jobs that need both from a single pass over the files."""
    lines = _explode_lines(files).withColumn("reason", expr(_REJECT_REASON_EXPR))
    parsed = _explode_cells(
        lines.where(isnotnull("reason") | _may_contain_numbers()),
        "reason",
        "line_no",
        "line",
    )
    reject_details = {
        name: when(isnotnull("reason"), col(name)) for name in ("line_no", "line")
    }
    return parsed.where("reason IS NOT NULL OR value IS NOT NULL").withColumns(
        reject_details
    )


def select_valid_cells(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NULL").select(*_CELL_COLUMNS)


def select_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line"
    )


def parse_export_cells(files: DataFrame) -> DataFrame:
    """Return the numeric cells of lines with a valid date: (file_id, metric, date, ticker, value, exported_at)."""
    return _explode_cells(_explode_lines(files).where(_may_contain_numbers())).where(
        "value IS NOT NULL"
    )


def parse_export_rejects(files: DataFrame) -> DataFrame:
    """Return lines without a valid date and files without data lines: (file_id, line_no, reason, line)."""
    return select_rejects(
        _explode_lines(files).withColumn("reason", expr(_REJECT_REASON_EXPR))
    )


def audit_exports(files: DataFrame) -> DataFrame:
    """Return per-file counts of parsed, ignored and rejected columns and lines, and the date range of the values."""
    lines = _explode_lines(files).withColumn("fields", split_fields(col("line")))
    numeric_columns = F.filter(
        "columns",
        lambda column: parse_number(get("fields", column["position"])).isNotNull(),
    )
    with_counts = lines.withColumn(
        "n_numbers", when(isnotnull("date"), array_size(numeric_columns))
    )
    return with_counts.groupBy("file_id", "metric").agg(
        expr("bigint(max(array_size(columns))) AS n_tickers"),
        expr("bigint(max(n_headers - array_size(columns))) AS n_ignored_columns"),
        expr("count_if(line_no > 0) AS n_lines"),
        expr("count_if(line_no > 0 AND date IS NULL) AS n_rejected"),
        expr("count_if(n_numbers = 0) AS n_empty"),
        expr("coalesce(sum(n_numbers), 0) AS n_values"),
        expr("min(IF(n_numbers > 0, date, NULL)) AS first_date"),
        expr("max(IF(n_numbers > 0, date, NULL)) AS last_date"),
    )


def _may_contain_numbers() -> Column:
    """Prefilter lines before splitting. Every calendar day has a line, so most in a quarterly file have no values."""
    return isnotnull("date") & ~col("line").rlike(_ALL_MISSING_PATTERN)


def _explode_cells(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each dated line into one row per ticker with a nullable `value`. A line without a date stays one row."""
    columns = when(isnotnull("date"), col("columns"))
    cells = lines.withColumn("fields", split_fields(col("line"))).select(
        "*", inline_outer(columns)
    )
    return cells.withColumn("value", parse_number(get("fields", "position"))).select(
        *_CELL_COLUMNS, *extra_columns
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode each file into its header (line 0) and its non-blank lines.

    `columns` lists the (ticker, position) pairs to parse. Blank tickers are dropped, and duplicate tickers keep their
    leftmost column.
    """
    text = coalesce("csv_text", lit(""))
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    with_lines = files.select(*_FILE_COLUMNS, split_lines(text).alias("lines"))

    def parse_header(field: Column, position: Column) -> Column:
        return struct(
            parse_header_ticker(field).alias("ticker"), position.alias("position")
        )

    def is_valid_column(column: Column, index: Column) -> Column:
        return (column["ticker"] != "") & ~column["ticker"].eqNullSafe(
            get("headers", index - 1)["ticker"]
        )

    headers = transform(split_fields(get("lines", 0)), parse_header)
    headers = sort_array(
        F.filter(headers, lambda column: column["position"] >= FIRST_TICKER_POSITION)
    )
    body = F.slice("lines", 2, array_size("lines"))
    with_metadata = with_lines.withColumn("headers", headers).select(
        *_FILE_COLUMNS,
        "lines",
        F.filter("headers", is_valid_column).alias("columns"),
        array_size("headers").alias("n_headers"),
        forall(body, is_blank).alias("is_empty"),
    )
    # posexplode_outer keeps Spark from inferring a filter that would split every file a second time.
    lines = with_metadata.select(
        "*", posexplode_outer("lines").alias("line_no", "line")
    ).drop("lines")
    line = col("line")
    is_header = col("line_no") == 0
    date = parse_date(get(split_fields(line, limit=DATE_POSITION + 2), DATE_POSITION))
    return lines.where(is_header | ~is_blank(line)).withColumn(
        "date", when(~is_header, date)
    )


def parse_header_ticker(field: Column) -> Column:
    """Extract the ticker from a column header."""
    return trim_whitespace(substring_index(field, "|", -1))


def split_lines(text: Column) -> Column:
    """Split on line feeds outside quotes. A carriage return remains as trailing whitespace in the last field."""
    pattern = lit(rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\n")
    quote_aware_lines = regexp_extract_all(concat(text, lit("\n")), pattern)
    return when(text.contains('"'), quote_aware_lines).otherwise(split(text, "\n"))


def split_fields(line: Column, limit: int = -1) -> Column:
    """Split on commas outside quotes and unquote. With `limit`, only the first `limit - 1` fields are reliable."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, rf'\A"({QUOTED_CONTENT_PATTERN})"', "$1"),
            lit('""'),
            lit('"'),
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    quote_aware_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")), unquote
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, ",", limit)
    )
