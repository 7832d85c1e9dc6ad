"""Incrementally refresh the stored returns to match a full rebuild, recomputing only the companies that changed.

A company's returns depend only on its own closes and volumes. A monthly digest of these detects any inserted, updated
or deleted cell, in both the history and the CSV files. Digests are sums, so tasks partially aggregate them during the
scan. For the same reason, as long as raw files are append-only, updating the digests only requires the new files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when, xxhash64

from panelmill.concurrency import run_in_parallel, once
from panelmill.functions.dates import day
from panelmill.functions.text import extract_base_ticker
from panelmill.operators.joins import bloom_prefilter
from panelmill.plans import tables
from panelmill.plans.layers import Layers
from panelmill.plans.publish import write_returns
from panelmill.settings import Settings
from panelmill.sources.arrivals import Arrivals
from panelmill.sources.observations import load_deliveries, union_exports
from panelmill.sources.tables import RawTables
from panelmill.sources.wide_csv import parse_export_cells
from panelmill.storage.scratch import create_local_df, materialize
from panelmill.storage.store import Store
from panelmill.storage.upsert import month_partition, overwrite_or_delete, upsert

# Returns within this absolute tolerance are treated as equal.
RETURN_TOLERANCE = 1e-12

_KEY_COLUMNS = ["date", "ticker"]


def initialize_returns(layers: Layers, store: Store) -> None:
    """Write the returns of price-only layers, along with the state needed for incremental refreshes."""
    store.drop(tables.RETURN_FILES, tables.RETURN_FILE_CELLS)
    if not layers.with_files:
        Arrivals(layers.raw, ["daily_quotes"], store, tables.RETURN_FILES)
    run_in_parallel(
        store.spark,
        lambda: write_returns(layers.returns, store),
        lambda: store.write(
            tables.RETURN_DIGESTS,
            compute_monthly_digests(*layers.cells(), layers.settings),
        ),
    )
    _record_listing_settings(layers.universe, layers.settings, store)


def refresh_returns(raw: RawTables, store: Store, settings: Settings) -> DataFrame:
    """Upsert the stored returns to match a full rebuild with the delivered CSV files, and return the changes.

    If the returns were stored without digests or with different settings, this run treats all companies as changed.
    `reports/changed_companies` lists each changed company's `base` and the first month compared (`since`).

    Returns:
        (date, ticker, action, old_return, new_return), where `action` is 'insert', 'update' or 'delete'.
    """
    layers = ChangedCompanies(raw, settings.prices_only(), store)
    listings = layers.changed.join(
        layers.universe.select("base", "ticker"), "base", "left"
    )
    compared_listings = listings.join(
        layers.earlier_listings.toDF("base", "earlier"), "base", "left"
    )
    # When a listing enters or leaves the universe, its full history must be compared, so `since` is null.
    since = when(expr("ticker <=> earlier"), col("since")).alias("since")
    scope = store.write(
        "reports/changed_companies", compared_listings.select("base", since)
    )
    (start_date,) = scope.orderBy("since").select("since").first() or [date.max]

    def filter_to_scope(returns: DataFrame, alias: str) -> DataFrame:
        rows = bloom_prefilter(returns, layers.base, scope.select("base")).join(
            scope, layers.base == col("base")
        )
        return rows.where("since IS NULL OR date >= since").select(
            *_KEY_COLUMNS, col("return").alias(alias)
        )

    stored = store.read(tables.RETURNS)
    old_returns = filter_to_scope(
        stored.where(col("date") >= day(start_date)) if start_date else stored,
        "old_return",
    )
    action = f"""CASE WHEN old_return IS NULL THEN 'insert' WHEN new_return IS NULL THEN 'delete'
                      WHEN abs(new_return - old_return) > {RETURN_TOLERANCE}D THEN 'update' END AS action"""
    joined = old_returns.join(
        filter_to_scope(layers.returns, "new_return"), _KEY_COLUMNS, "full"
    )
    changes = joined.selectExpr(
        *_KEY_COLUMNS, action, "old_return", "new_return"
    ).where("action IS NOT NULL")
    changes = store.write("reports/return_changes", changes)
    updates = changes.selectExpr(*_KEY_COLUMNS, "new_return AS `return`")
    upsert(store, tables.RETURNS, updates, _KEY_COLUMNS, overwrite_or_delete("return"))
    unchanged_listings = layers.earlier_listings.join(scope, "base", "anti")
    _record_listing_settings(
        unchanged_listings.unionByName(listings.drop("since").dropna()),
        layers.settings,
        store,
    )
    store.commit()
    return changes


def compute_monthly_digests(cells: DataFrame, settings: Settings) -> DataFrame:
    """Return (base, month, digest) for the delivered closes and volumes. Digests are independent of row order."""
    return _sum_digests(
        cells.select(
            _company_base_column(settings),
            month_partition(),
            xxhash64(*cells.columns, isnull("close")),
        )
    )


def _sum_digests(digests: DataFrame) -> DataFrame:
    """Sum the digests per base and month, modulo 2 ** 63. Unlike with XOR, duplicate rows do not cancel out."""
    # Sum three 21-bit chunks separately to avoid overflow, so only the aggregates need decimal arithmetic.
    chunk_sums = [
        f"CAST(sum(shiftright(digest, {shift}) & {2**21 - 1}) AS decimal(19, 0)) * {2**shift}BD"
        for shift in (0, 21, 42)
    ]
    total = expr(f"bigint(({' + '.join(chunk_sums)}) % {2**63}BD) AS digest")
    return digests.toDF("base", "month", "digest").groupBy("base", "month").agg(total)


class ChangedCompanies(Layers):
    """Layers restricted to companies whose digests differ from the stored ones. Other cells are never shuffled.

    The constructor writes the new digests, which take effect on the store's next commit.
    """

    def __init__(self, raw: RawTables, settings: Settings, store: Store) -> None:
        super().__init__(raw, settings, with_files=True)
        self.store = store
        self.base = _company_base_column(settings)
        if (
            store.has(tables.RETURN_LISTINGS)
            and store.note(tables.RETURN_LISTINGS) == settings.to_json()
        ):
            self.earlier_listings = store.read(tables.RETURN_LISTINGS)
            self._earlier_digests = store.read(tables.RETURN_DIGESTS)
        else:
            self.earlier_listings = create_local_df(
                self.spark, [], "base string, ticker string"
            )
            store.drop(tables.RETURN_FILES)
            null_digest = lit(None).cast("long")
            self._earlier_digests = (
                store.read(tables.RETURNS)
                .select(self.base, month_partition(), null_digest)
                .distinct()
            )
        self._digests = self._take_in(
            Arrivals(raw, ["daily_quotes", "export_files"], store, tables.RETURN_FILES)
        )

    def _take_in(self, arrivals: Arrivals) -> DataFrame:
        """Ingest new files and write the cumulative digests. CSV cells are stored so each file is parsed only once."""
        if arrivals.from_scratch:
            self.store.drop(tables.RETURN_FILE_CELLS)
        parsed = parse_export_cells(arrivals.csv_files()).where(
            col("metric").isin(self.parsed_metrics)
        )
        parsed = self.store.append(tables.RETURN_FILE_CELLS, parsed)
        digests = compute_monthly_digests(
            *union_exports(load_deliveries(arrivals, self.parsed_metrics), parsed),
            self.settings,
        )
        if not arrivals.from_scratch:
            digests = _sum_digests(digests.union(self._earlier_digests))
        return self.store.write(tables.RETURN_DIGESTS, digests)

    def file_cells(self) -> DataFrame:
        return self.store.read(tables.RETURN_FILE_CELLS)

    @once
    def changed(self) -> DataFrame:
        """(base, since): each changed company and the first month whose digest differs."""
        joined = self._digests.join(
            self._earlier_digests.toDF("base", "month", "earlier"),
            ["base", "month"],
            "full",
        )
        changed_months = joined.where("(digest = earlier) IS NOT TRUE")
        return materialize(
            changed_months.groupBy("base").agg(F.min("month").alias("since"))
        )

    def cells(self) -> list[DataFrame]:
        return [
            bloom_prefilter(cells, self.base, self.changed.select("base"))
            for cells in super().cells()
        ]


def _company_base_column(settings: Settings) -> Column:
    return extract_base_ticker(col("ticker"), settings.company_pattern)


def _record_listing_settings(
    listings: DataFrame, settings: Settings, store: Store
) -> None:
    store.write(tables.RETURN_LISTINGS, listings.select("base", "ticker"))
    store.annotate({tables.RETURN_LISTINGS: settings.to_json()})
