"""Streaming jobs that maintain the latest ingested values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from panelmill.concurrency import run_in_parallel
from panelmill.operators.reshape import to_long, union_all
from panelmill.sources.observations import (
    KEY_COLUMNS,
    QUOTE_METRICS,
    REPORT_METRICS,
    deduplicate_by_precedence,
    parse_quotes,
    parse_reports_wide,
)
from panelmill.sources.tables import repartition_files
from panelmill.sources.wide_csv import parse_export_cells, parse_export_rejects
from panelmill.storage.store import Store
from panelmill.storage.upsert import upsert
from panelmill.streaming.job import StreamJob

EXPORT_CELLS = "live/export_cells"
EXPORT_REJECTS = "quarantine/live_export_lines"
LATEST_VALUES = "live/latest_values"


def export_ingest(files: DataFrame) -> StreamJob:
    """Build a job that upserts the latest value of each cell from a stream of wide CSV files.

    Ties on export time are broken by the greater value, then the greater file ID.
    """

    def merge_batch(batch: DataFrame, store: Store) -> None:
        batch = repartition_files(batch)
        cells = deduplicate_by_precedence(
            parse_export_cells(batch), KEY_COLUMNS, ["exported_at", "value", "file_id"]
        )
        run_in_parallel(
            store.spark,
            lambda: upsert(store, EXPORT_CELLS, cells, KEY_COLUMNS, greatest),
            lambda: store.append(EXPORT_REJECTS, parse_export_rejects(batch)),
        )

    return StreamJob(EXPORT_CELLS, files, merge_batch)


def latest_values(quotes: DataFrame, reports: DataFrame) -> StreamJob:
    """Build a job that maintains the latest value per ticker and metric.

    A stored value is replaced only by a later date or a restatement.
    """
    metrics = [*QUOTE_METRICS, *REPORT_METRICS]
    precedence = ["date", "exported_at", "value"]

    def merge_batch(batch: DataFrame, store: Store) -> None:
        latest_exprs = [
            f"max(IF(`{m}` IS NULL, NULL, struct(date, exported_at, `{m}` AS value))) AS `{m}`"
            for m in metrics
        ]
        per_ticker = batch.groupBy("ticker").agg(*map(expr, latest_exprs))
        incoming = to_long(per_ticker, ["ticker"], metrics, value="latest").select(
            "ticker", "metric", "latest.*"
        )
        existing = [store.read(LATEST_VALUES)] if store.has(LATEST_VALUES) else []
        store.write(
            LATEST_VALUES,
            deduplicate_by_precedence(
                union_all([incoming, *existing]), ["ticker", "metric"], precedence
            ),
        )

    cells = union_all(
        [parse_quotes(quotes), parse_reports_wide(reports, REPORT_METRICS)],
        fill_missing=True,
    )
    return StreamJob(LATEST_VALUES, cells, merge_batch)
