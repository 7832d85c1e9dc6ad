"""From delivered cells to one value per metric, date and ticker.

The same cell is delivered many times. The number with the latest `exported_at` wins, and on a tie the greatest; a
cell without a number erases nothing. That rule is a maximum, so it is applied inside each task before the shuffle,
and the shuffle key includes the date: no ticker and no cell is hot, however often it is repeated. From here on a
ticker has at most one row per calendar day, which is what makes the later windows over a ticker safe.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from panelmill.functions.text import parse_number, trim_whitespace
from panelmill.operators.reshape import to_long, union_all
from panelmill.operators.spread import TASK, spread_by_date
from panelmill.sources.tables import RawTables

# The metrics of daily_quotes, each with the column that holds it.
QUOTE_COLUMNS = {
    "close": "close_price",
    "volume": "volume",
    "pvpa": "pvpa",
    "preco_lucro": "preco_lucro",
    "mktcap": "mktcap",
}
QUOTE_METRICS = tuple(QUOTE_COLUMNS)
# The metrics of quarterly_reports.
REPORT_METRICS = (
    "roa",
    "roe",
    "margem_bruta",
    "divida_bruta_ativo",
    "divida_liq_pl",
    "fcf",
    "divida_total",
)

KEY_COLUMNS = ("metric", "date", "ticker")
_HAS_KEY_FILTER = "ticker != '' AND date IS NOT NULL"


def parse_quotes(
    quotes: DataFrame, metrics: Sequence[str] = QUOTE_METRICS
) -> DataFrame:
    """Each delivered quote with a ticker and a date, typed: (date, ticker, exported_at, *metrics)."""
    return quotes.select(
        col("quote_date").alias("date"),
        trim_whitespace(col("ticker")).alias("ticker"),
        "exported_at",
        *[parse_number(col(QUOTE_COLUMNS[metric])).alias(metric) for metric in metrics],
    ).where(_HAS_KEY_FILTER)


def parse_reports(
    reports: DataFrame, metrics: Sequence[str] = REPORT_METRICS
) -> DataFrame:
    """Each delivered number of `metrics` with a ticker and a date: (metric, date, ticker, value, exported_at)."""
    typed = reports.where(col("metric").isin(*metrics)).select(
        "metric",
        col("report_date").alias("date"),
        trim_whitespace(col("ticker")).alias("ticker"),
        parse_number(col("cell_text")).alias("value"),
        "exported_at",
    )
    return typed.where(f"{_HAS_KEY_FILTER} AND value IS NOT NULL")


def parse_reports_wide(reports: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """`report_cells` in the shape of `quote_cells`, each row with one metric set."""
    return _pivot_metrics(parse_reports(reports, metrics), metrics)


def find_missing_key_rows(raw: RawTables) -> DataFrame:
    """The quotes and reports that lack a ticker or a date, each whole as JSON: (source, reason, record).

    The scan is given a filter that Parquet can test on its statistics, so it skips row groups and pages without any.
    """

    def rejected(table: str, date_column: str) -> DataFrame:
        reason = when(
            trim_whitespace(col("ticker")) != "", when(isnull(date_column), "no date")
        ).otherwise("no ticker")
        record = to_json(struct("*"))
        suspects = raw.read(table).where(
            f"{date_column} IS NULL OR ticker IS NULL OR ticker < '!' OR ticker > '~'"
        )
        rows = suspects.select(
            lit(table).alias("source"), reason.alias("reason"), record.alias("record")
        )
        return rows.dropna(subset=["reason"])

    return union_all(
        [
            rejected("daily_quotes", "quote_date"),
            rejected("quarterly_reports", "report_date"),
        ]
    )


def deduplicate_by_precedence(
    cells: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str] = ("exported_at", "value"),
) -> DataFrame:
    """Per key, the row that is greatest in `precedence`: (*keys, *precedence)."""
    return (
        cells.groupBy(*keys)
        .agg(F.max(struct(*precedence)).alias("winner"))
        .select(*keys, "winner.*")
    )


def load_observations(raw: RawTables) -> DataFrame:
    """The winning number of every cell of the history: (metric, date, ticker, value, exported_at).

    Each task has a run of dates, so the rows can be stored by month as they lie. The one shuffle that this takes also
    brings repeats together, and moves a quote before it has become a row per metric.
    """
    quotes = _latest_metric_values(
        spread_by_date(parse_quotes(raw.read("daily_quotes"))), QUOTE_METRICS, TASK
    )
    daily = to_long(
        quotes, ["date", "ticker"], QUOTE_METRICS, "metric", "winner"
    ).select(*KEY_COLUMNS, "winner.*")
    reports = spread_by_date(parse_reports(raw.read("quarterly_reports")))
    quarterly = deduplicate_by_precedence(
        reports, ["ticker", "date", "metric", TASK]
    ).drop(TASK)
    return daily.unionByName(quarterly).select(*KEY_COLUMNS, "value", "exported_at")


def load_deliveries(raw: RawTables, metrics: Sequence[str]) -> list[DataFrame]:
    """Every delivery of `metrics`, repeats included, as tables of (date, ticker, exported_at, *some metrics).

    Quoted and reported metrics get a table each, so that the many quotes do not carry empty columns for the reports.
    """
    tables = []
    if quoted := [metric for metric in metrics if metric in QUOTE_COLUMNS]:
        tables.append(parse_quotes(raw.read("daily_quotes"), quoted))
    if reported := [metric for metric in metrics if metric not in QUOTE_COLUMNS]:
        tables.append(parse_reports_wide(raw.read("quarterly_reports"), reported))
    return tables


def union_exports(tables: Iterable[DataFrame], exports: DataFrame) -> list[DataFrame]:
    """`delivered_cells` with further cells of (metric, date, ticker, value, exported_at)."""
    return [
        cells.unionByName(_pivot_metrics(exports, get_metric_names(cells)))
        for cells in tables
    ]


def get_metric_names(cells: DataFrame) -> list[str]:
    """The metrics of one table of `delivered_cells`."""
    return [
        column
        for column in cells.columns
        if column not in ("date", "ticker", "exported_at")
    ]


def build_observation_panel(tables: Iterable[DataFrame]) -> DataFrame:
    """The winning numbers among `delivered_cells`, one row per ticker and day: (ticker, date, *metrics).

    The tables leave their aggregations partitioned and sorted alike, so joining them moves nothing. With the metrics
    side by side, all later stages share one shuffle by ticker.
    """

    def resolved(cells: DataFrame) -> DataFrame:
        metrics = get_metric_names(cells)
        winners = _latest_metric_values(cells, metrics).dropna(
            how="all", subset=metrics
        )
        return winners.selectExpr(
            "ticker", "date", *[f"`{metric}`.value AS `{metric}`" for metric in metrics]
        )

    return reduce(
        lambda a, b: a.join(b, ["ticker", "date"], "full"), map(resolved, tables)
    )


def deduplicate_deliveries(cells: DataFrame) -> DataFrame:
    """One table of `delivered_cells` without the numbers that lose. Later deliveries compete with it as with all."""
    metrics = get_metric_names(cells)
    times = array_distinct(
        array_compact(array(*[col(f"`{metric}`.exported_at") for metric in metrics]))
    )
    values = [
        f"IF(`{metric}`.exported_at = exported_at, `{metric}`.value, NULL) AS `{metric}`"
        for metric in metrics
    ]
    winners = _latest_metric_values(cells, metrics).withColumn(
        "exported_at", explode(times)
    )
    return winners.selectExpr("date", "ticker", "exported_at", *values)


def _latest_metric_values(
    cells: DataFrame, metrics: Sequence[str], *within: str
) -> DataFrame:
    """Per ticker and day, each metric's winning (exported_at, value)."""
    winners = [
        expr(
            f"max(IF(`{metric}` IS NULL, NULL, struct(exported_at, `{metric}` AS value))) AS `{metric}`"
        )
        for metric in metrics
    ]
    return cells.groupBy("ticker", "date", *within).agg(*winners)


def _pivot_metrics(cells: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """The long cells of `metrics`, with each value moved to its metric's own column."""
    values = [
        f"IF(metric = '{metric}', value, NULL) AS `{metric}`" for metric in metrics
    ]
    return cells.where(col("metric").isin(*metrics)).selectExpr(
        "date", "ticker", "exported_at", *values
    )
