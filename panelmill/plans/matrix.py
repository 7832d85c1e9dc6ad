"""The feature matrix, x_ts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    posexplode,
    year,
)

from panelmill.concurrency import once
from panelmill.operators.reshape import array_sql, deduplicate_column_names, quoted
from panelmill.operators.scaling import Scale
from panelmill.storage.scratch import materialize

# Up to this many series, one year of values and masks stays under 2 MB.
MAX_BROADCAST_SERIES = 256


@dataclass(frozen=True)
class FeatureMatrix:
    """Standardized features and observation masks for every ticker and date with a return.

    Most features are market series, which are identical for all tickers on a date. They are stored in a separate
    table and joined last, so shuffles and aggregations process only a quarter of the matrix's columns.

    Attributes:
        rows: (date, ticker, *per-ticker features, *their masks).
        market: (date, series_values, series_obs) for exactly the dates in `rows`.
        prices: (date, ticker, close), from which the returns were computed.
        own: Ordered scales of the per-ticker features, starting with the return.
        shared: Ordered scales of the market series.
    """

    rows: DataFrame
    market: DataFrame
    prices: DataFrame
    own: tuple[Scale, ...]
    shared: tuple[Scale, ...]

    @property
    def scales(self) -> tuple[Scale, ...]:
        return (*self.own, *self.shared)

    @property
    def features(self) -> list[str]:
        return [scale.feature for scale in self.scales]

    @property
    def own_features(self) -> list[str]:
        return [scale.feature for scale in self.own]

    @property
    def own_masks(self) -> list[str]:
        return [scale.mask for scale in self.own if scale.mask]

    def where(self, date_filter: Column) -> FeatureMatrix:
        """Filter the matrix to the dates that match `date_filter`."""
        return FeatureMatrix(
            self.rows.where(date_filter),
            self.market.where(date_filter),
            self.prices,
            self.own,
            self.shared,
        )

    def gathered_by_year(self) -> FeatureMatrix:
        """Rebalance the rows by year before the market join widens them. Large years are split across tasks."""
        # A high partition count makes hash collisions between years rare, and Spark can coalesce to even-sized tasks.
        n_partitions = max(
            256, int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        df = (
            self.rows.withColumn("_year", year("date"))
            .hint("rebalance", n_partitions, "_year")
            .drop("_year")
        )
        return FeatureMatrix(df, self.market, self.prices, self.own, self.shared)

    def year_counts(self) -> DataFrame:
        """Return (ticker, year, n_rows), used to determine how far back a row-based lookback window extends."""
        return self.rows.groupBy("ticker", year("date").alias("year")).agg(
            count("*").alias("n_rows")
        )

    def rows_of(self, years: Collection[int]) -> DataFrame:
        """Filter `rows` to the given years."""
        return self.rows.where(year("date").isin(list(years)))

    def feature_name(self, position: Column | str) -> Column:
        """Look up the feature name at a zero-based position."""
        return get(lit(self.features), position)

    def feature_vector(self) -> Column:
        """Return an ordered array of all features. Requires the columns added by `with_market`."""
        return concat(F.array(*self.own_features), "series_values")

    def mask_vector(self) -> Column:
        """Return an ordered array of all masks. Requires the columns added by `with_market`."""
        return concat(F.array(*self.own_masks).cast("array<bigint>"), "series_obs")

    def with_market(self, df: DataFrame | None = None) -> DataFrame:
        """Left-join `series_values` and `series_obs` by date onto `df`, which defaults to all matrix rows."""
        return (self.rows if df is None else df).join(
            self._for_join(self.market), "date", "left"
        )

    def vectors(self, df: DataFrame) -> DataFrame:
        """Return the given matrix rows as (date, ticker, features)."""
        return self.with_market(df).select(
            "date", "ticker", self.feature_vector().alias("features")
        )

    def packed(self, *extra_columns: Column) -> DataFrame:
        """Return the full matrix with the market series and their masks as two array columns."""
        columns = [*self.own_features, "series_values", *self.own_masks, "series_obs"]
        return self.with_market().select("date", "ticker", *columns, *extra_columns)

    def named(self) -> DataFrame:
        """Return the full matrix in wide format: one column per feature, followed by one per mask."""
        market_df = self.named_market()
        series_columns = market_df.columns[1 : 1 + len(self.shared)]
        mask_columns = market_df.columns[1 + len(self.shared) :]
        columns = [
            "date",
            "ticker",
            *self.own_features,
            *series_columns,
            *self.own_masks,
            *mask_columns,
        ]
        return self.rows.join(self._for_join(market_df), "date", "left").selectExpr(
            *map(quoted, columns)
        )

    def _for_join(self, market_df: DataFrame) -> DataFrame:
        """Broadcast the market table if it is small enough.

        Spark overestimates its size after packing or unpacking arrays and would otherwise shuffle all rows to join it.
        """
        return (
            broadcast(market_df)
            if len(self.shared) <= MAX_BROADCAST_SERIES
            else market_df
        )

    def named_market(self) -> DataFrame:
        """Return `market` in wide format: one column per series, followed by one per mask."""
        element_exprs = [
            f"{array}[{i}]"
            for array in ("series_values", "series_obs")
            for i in range(len(self.shared))
        ]
        names = [scale.feature for scale in self.shared] + [
            scale.mask for scale in self.shared
        ]
        reserved = self.rows.columns
        return self.market.selectExpr("date", *element_exprs).toDF(
            "date", *deduplicate_column_names(reserved + names)[len(reserved) :]
        )

    @once
    def weighted_market(self) -> DataFrame:
        """`market` with the ticker count per date as `weight`, materialized so the rows are counted only once."""
        return materialize(
            self.with_market(self.rows.groupBy("date").agg(count("*").alias("weight")))
        )

    def own_values(self) -> DataFrame:
        """Return the per-ticker features in long format as (date, weight, position, value), with weight 1."""
        exploded = posexplode(F.array(*self.own_features)).alias("position", "value")
        return self.rows.select("date", expr("1L AS weight"), exploded)

    def shared_values(self) -> DataFrame:
        """Return the market series in long format as (date, weight, position, value), weighted by ticker count."""
        exploded_df = self.weighted_market.selectExpr(
            "date", "weight", "posexplode(series_values) AS (position, value)"
        )
        return exploded_df.withColumn("position", col("position") + len(self.own))


def pack_market(wide_market_df: DataFrame) -> DataFrame:
    """Pack the series and mask columns into arrays. Inverse of `FeatureMatrix.named_market`."""
    _, *columns = map(quoted, wide_market_df.columns)
    n_series = len(columns) // 2
    values_sql = array_sql(columns[:n_series])
    masks_sql = array_sql(columns[n_series:], "bigint")
    return wide_market_df.selectExpr(
        "date", f"{values_sql} AS series_values", f"{masks_sql} AS series_obs"
    )
