"""Queries that run a streaming job over all available input and return its output table.

A later call with the same `output` resumes the job and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.settings import DEFAULTS, Settings
from panelmill.sources.tables import RawTables
from panelmill.streaming import cells, quotes, returns


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the wide CSV files and return the latest value and source file for each (metric, date, ticker).

    Columns: metric, date, ticker, value, file_id.
    """
    job = cells.export_ingest(RawTables(spark, data_dir).stream("export_files"))
    return job.catch_up(output).select("metric", "date", "ticker", "value", "file_id")


def stream_latest_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest value of each daily and quarterly metric per ticker.

    Columns: ticker, metric, date, value.
    """
    raw = RawTables(spark, data_dir)
    job = cells.latest_values(
        raw.stream("daily_quotes"), raw.stream("quarterly_reports")
    )
    return job.catch_up(output).drop("exported_at")


def stream_liquidity_screen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each ticker's current liquidity screen result.

    Columns: ticker, traded_days, days_above, liquid.
    """
    return quotes.liquidity_screen(
        RawTables(spark, data_dir).stream("daily_quotes"), settings
    ).catch_up(output)


def stream_log_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily log returns for all tickers, updating them as late or corrected prices arrive.

    Columns: date, ticker, prev_date, return.
    """
    return returns.log_returns(
        RawTables(spark, data_dir).stream("daily_quotes"), settings
    ).catch_up(output)


def stream_monthly_tickers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the feed's total rows, unpriced rows and priced tickers per quote month.

    Columns: month, n_rows, n_unpriced, n_tickers.
    """
    return quotes.monthly_tickers(
        RawTables(spark, data_dir).stream("daily_quotes")
    ).catch_up(output)


def stream_trading_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each ticker's periods of continuous trading.

    Columns: ticker, first_date, last_date, n_days.
    """
    return quotes.trading_spells(
        RawTables(spark, data_dir).stream("daily_quotes")
    ).catch_up(output)
