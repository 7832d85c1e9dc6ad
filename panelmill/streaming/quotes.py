"""Streaming jobs over daily quotes: liquidity, monthly activity and trading spells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, trunc, year

from panelmill.operators.reshape import union_all
from panelmill.operators.temporal import merge_intervals
from panelmill.operators.universe import is_liquid, liquidity_counts
from panelmill.settings import Settings
from panelmill.sources.observations import deduplicate_by_precedence, parse_quotes
from panelmill.storage.scratch import materialize
from panelmill.storage.store import Store
from panelmill.storage.upsert import UpsertResult, insert_if_absent, upsert
from panelmill.streaming.job import StreamJob

LIQUIDITY = "live/liquidity"
MONTHLY_TICKERS = "live/monthly_tickers"
TRADING_SPELLS = "live/trading_spells"
_VOLUMES = "state/volumes"
_PRICED_ROWS_BY_MONTH_TABLE = "state/priced_months"
_QUOTE_DATES_TABLE = "state/quoted_days"


def select_metric_stream(quotes: DataFrame, metric: str) -> DataFrame:
    """Parse one daily metric from the quotes as (date, ticker, exported_at, value)."""
    return parse_quotes(quotes, [metric]).withColumnRenamed(metric, "value")


def upsert_metric(batch: DataFrame, store: Store, table: str) -> UpsertResult:
    """Upsert a `select_metric_stream` micro-batch, keeping the highest-precedence value per ticker and date."""
    key_columns = ["ticker", "date"]
    return upsert(
        store,
        table,
        deduplicate_by_precedence(batch.where("value IS NOT NULL"), key_columns),
        key_columns,
        greatest,
    )


def liquidity_screen(quotes: DataFrame, settings: Settings) -> StreamJob:
    """Build a job that maintains each ticker's liquidity counts and `liquid` flag.

    A restated volume replaces the earlier one in both counts.
    """

    def aggregate_counts(volumes: DataFrame) -> DataFrame:
        return volumes.groupBy("ticker").agg(*liquidity_counts(settings, "value"))

    def merge_batch(batch: DataFrame, store: Store) -> None:
        removed, added = upsert_metric(batch, store, _VOLUMES)
        retractions = aggregate_counts(removed).selectExpr(
            "ticker", "-traded_days AS traded_days", "-days_above AS days_above"
        )
        totals = _add_stored_counts(
            store, LIQUIDITY, "ticker", retractions.unionByName(aggregate_counts(added))
        )
        store.write(LIQUIDITY, totals.withColumn("liquid", is_liquid(settings)))

    return StreamJob(LIQUIDITY, select_metric_stream(quotes, "volume"), merge_batch)


def monthly_tickers(quotes: DataFrame) -> StreamJob:
    """Build a job that counts, per quote month, all rows, rows without a positive close and distinct tickers with one."""

    def merge_batch(batch: DataFrame, store: Store) -> None:
        grouped = batch.groupBy(trunc("date", "month").alias("month"), "ticker")
        row_counts = materialize(
            grouped.agg(
                expr("count(*) AS n_rows"), expr("count_if(value > 0) AS n_priced")
            )
        )
        priced_keys = row_counts.where("n_priced > 0").select("month", "ticker")
        new_keys = insert_if_absent(
            store, _PRICED_ROWS_BY_MONTH_TABLE, priced_keys, year("month")
        )
        deltas = [
            row_counts.selectExpr(
                "month", "n_rows", "n_rows - n_priced AS n_unpriced", "0L AS n_tickers"
            ),
            new_keys.selectExpr(
                "month", "0L AS n_rows", "0L AS n_unpriced", "1L AS n_tickers"
            ),
        ]
        store.write(
            MONTHLY_TICKERS,
            _add_stored_counts(store, MONTHLY_TICKERS, "month", union_all(deltas)),
        )

    return StreamJob(
        MONTHLY_TICKERS,
        select_metric_stream(quotes, "close").drop("exported_at"),
        merge_batch,
    )


def trading_spells(quotes: DataFrame, max_gap_days: int = 7) -> StreamJob:
    """Build a job that sessionizes each ticker's quote dates into trading spells, split at gaps over `max_gap_days`.

    A late-arriving quote can extend a spell or merge two.
    """

    def merge_batch(batch: DataFrame, store: Store) -> None:
        new_dates = insert_if_absent(store, _QUOTE_DATES_TABLE, batch.distinct())
        new_spells = new_dates.selectExpr(
            "ticker", "date AS first_date", "date AS last_date", "1L AS n_days"
        )
        affected = unaffected = new_spells.limit(0)
        if store.has(TRADING_SPELLS):
            tickers = materialize(new_dates.select("ticker").distinct())
            affected, unaffected = (
                store.read(TRADING_SPELLS).join(tickers, "ticker", how)
                for how in ("semi", "anti")
            )
        store.write(
            TRADING_SPELLS,
            merge_intervals(new_spells.unionByName(affected), max_gap_days).unionByName(
                unaffected
            ),
        )

    return StreamJob(
        TRADING_SPELLS,
        select_metric_stream(quotes, "close")
        .where("value > 0")
        .select("date", "ticker"),
        merge_batch,
    )


def _add_stored_counts(
    store: Store, table: str, key: str, deltas: DataFrame
) -> DataFrame:
    """Sum `deltas` and the stored counts, if any, by `key`."""
    stored = [store.read(table).select(deltas.columns)] if store.has(table) else []
    sum_exprs = [
        F.sum(column).alias(column) for column in deltas.columns if column != key
    ]
    return union_all([deltas, *stored]).groupBy(key).agg(*sum_exprs)
