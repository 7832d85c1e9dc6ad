"""Streaming job that incrementally updates daily returns as late and corrected prices arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    lag,
    lit,
    struct,
    when,
    year,
)

from panelmill.concurrency import run_in_parallel
from panelmill.functions.numeric import log_ratio
from panelmill.operators.temporal import entity_window, previous_value
from panelmill.operators.universe import is_valid_price
from panelmill.settings import Settings
from panelmill.storage.scratch import materialize
from panelmill.storage.store import Store
from panelmill.storage.upsert import month_partition, overwrite_or_delete, upsert
from panelmill.streaming.job import StreamJob
from panelmill.streaming.quotes import select_metric_stream, upsert_metric

RETURNS_TABLE = "live/returns"
_CLOSES_TABLE = "state/closes"
_MONTH_ENDS_TABLE = "state/month_ends"
_TICKER_MONTH_KEY = ["ticker", "month"]


def log_returns(quotes: DataFrame, settings: Settings) -> StreamJob:
    """Build a job that maintains (date, ticker, prev_date, return) for all tickers, without screening.

    A changed close affects its own return and that of the next price, regardless of the gap between them. To find
    adjacent prices without scanning the full history, the job stores the first and last valid price per ticker and
    month. A batch recomputes only the ticker-months it changes and uses these boundary prices for the other months.
    """
    is_valid = is_valid_price(settings, "value")
    price = when(is_valid, struct("date", "value"))

    def merge_batch(batch: DataFrame, store: Store) -> None:
        closes = upsert_metric(batch, store, _CLOSES_TABLE).added.select(
            "ticker", month_partition().alias("month"), "date", "value"
        )
        boundary_closes = closes.limit(0)
        if store.has(_MONTH_ENDS_TABLE):
            closes, boundary_closes = _load_neighboring_closes(
                materialize(closes.select(_TICKER_MONTH_KEY).distinct()), store
            )

        combined = closes.withColumn("touched", lit(True)).unionByName(
            boundary_closes.withColumn("touched", lit(False))
        )
        is_affected = col("touched") | lag("touched").over(entity_window())
        with_previous = combined.withColumns(
            {"affected": is_affected, "previous": previous_value(price)}
        ).where("affected")
        log_return = when(is_valid, log_ratio(col("value"), col("previous.value")))
        returns = with_previous.select(
            "date",
            "ticker",
            col("previous.date").alias("prev_date"),
            log_return.alias("return"),
        )
        month_bounds = closes.groupBy(_TICKER_MONTH_KEY).agg(
            F.min(price).alias("first"), F.max(price).alias("last")
        )
        run_in_parallel(
            store.spark,
            lambda: upsert(
                store,
                RETURNS_TABLE,
                returns,
                ["date", "ticker"],
                overwrite_or_delete("return"),
            ),
            lambda: upsert(
                store,
                _MONTH_ENDS_TABLE,
                month_bounds,
                _TICKER_MONTH_KEY,
                overwrite_or_delete("first"),
                year("month"),
            ),
        )

    return StreamJob(RETURNS_TABLE, select_metric_stream(quotes, "close"), merge_batch)


def _load_neighboring_closes(
    changed_keys: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return all closes of the changed ticker-months, and the boundary prices of those tickers' other months."""
    months = [
        str(month) for (month,) in changed_keys.select("month").distinct().collect()
    ]
    closes = store.read(_CLOSES_TABLE, months).select(
        "ticker", month_partition().alias("month"), "date", "value"
    )
    month_bounds = (
        store.read(_MONTH_ENDS_TABLE)
        .join(changed_keys, "ticker", "semi")
        .join(changed_keys, _TICKER_MONTH_KEY, "anti")
    )
    prices = inline(array_distinct(array("first", "last")))
    return closes.join(changed_keys, _TICKER_MONTH_KEY, "semi"), month_bounds.select(
        *_TICKER_MONTH_KEY, prices
    )
