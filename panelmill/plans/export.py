"""Export one metric as a date-by-ticker CSV. Tickers are never pivoted to Spark columns, so any number is supported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    expr,
    lit,
    replace,
    size,
    when,
)

from panelmill.functions.numeric import safe_percent
from panelmill.operators.encoding import assign_ordinal_ids
from panelmill.storage.scratch import materialize


def average_duplicates(df: DataFrame, metric: str, strict: bool = False) -> DataFrame:
    """Deduplicate on (date, ticker) by averaging `metric`, and flag keys that are `repeated` or `conflicting`.

    Raises:
        ValueError: If `strict` is set and a key is duplicated, even with equal values.
    """
    flags = (count("*") > 1).alias("repeated"), (F.min(metric) < F.max(metric)).alias(
        "conflicting"
    )
    deduped_df = materialize(
        df.groupBy("date", "ticker").agg(avg(metric).alias(metric), *flags)
    )
    if strict and (
        duplicate := deduped_df.where("repeated").orderBy("date", "ticker").first()
    ):
        raise ValueError(
            f"{duplicate.ticker} has more than one row on {duplicate.date}"
        )
    return deduped_df


def to_wide_csv_lines(panel_df: DataFrame, metric: str) -> DataFrame:
    """Build the CSV lines in order: the header, with tickers in code-point order, followed by one line per date.

    When written as text, the part files concatenate in filename order into one CSV file. `panel_df` is read several
    times. Multiple values for the same date and ticker fail the job; resolve them with `average_duplicates`.
    """
    ticker_ids, n_tickers = assign_ordinal_ids(panel_df, "ticker", "column_no")
    # The header is formatted like any other line. Its null date sorts first.
    header = ticker_ids.select(
        lit(None).cast("date").alias("date"),
        "column_no",
        _escape_csv_field("ticker").alias("text"),
    )
    header_stub = panel_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "date(NULL)", "bigint(NULL)", "string(NULL)"
    )
    values = panel_df.join(ticker_ids, "ticker").select(
        "date", "column_no", col(metric).cast("string").alias("text")
    )
    cells_df = header.union(header_stub).union(values).repartitionByRange("date")
    entries = expr(
        "sort_array(collect_list(IF(text IS NULL, NULL, struct(column_no, text)))) AS entries"
    )

    gap = "int(entry.column_no - coalesce(get(entries, i - 1).column_no, -1))"
    leading_commas = f"IF({gap} > 0, repeat(',', {gap}), raise_error('a ticker has two values on ' || string(date)))"
    joined_fields = f"array_join(transform(entries, (entry, i) -> {leading_commas} || entry.text), '')"
    trailing_commas = f"repeat(',', int({n_tickers - 1} - coalesce(try_element_at(entries, -1).column_no, -1)))"
    lines_df = cells_df.groupBy("date").agg(entries).sortWithinPartitions("date")
    return lines_df.selectExpr(
        f"coalesce(string(date), 'date') || {joined_fields} || {trailing_commas} AS line"
    )


def read_wide_csv_lines(df: DataFrame) -> DataFrame:
    """Parse the data lines into (date_text, cells, n_missing, missing_pct). `missing_pct` covers the whole file."""
    fields_df = df.where(col("line").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2},")).selectExpr(
        "split(line, ',') AS fields"
    )
    parsed_df = fields_df.selectExpr(
        "fields[0] AS date_text", "slice(fields, 2, size(fields)) AS texts"
    )
    counts_df = parsed_df.withColumn(
        "n_missing", expr("bigint(size(texts) - size(array_remove(texts, '')))")
    )
    missing_pct = counts_df.agg(
        safe_percent(F.sum("n_missing"), F.sum(size("texts")))
    ).scalar()
    cells = expr("transform(texts, text -> IF(text = '', NULL, double(text))) AS cells")
    return counts_df.select(
        "date_text", cells, "n_missing", missing_pct.alias("missing_pct")
    )


def _escape_csv_field(column: str) -> Column:
    text, quote = col(column), lit('"')
    return when(
        text.rlike('[",\r\n]'), concat(quote, replace(text, quote, lit('""')), quote)
    ).otherwise(text)
