"""Reporting helpers: global aggregates, top-N flags, coverage, table profiles and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    get,
    grouping,
    inline,
    lit,
    size,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from panelmill.functions.numeric import sum_columns, safe_percent
from panelmill.operators.reshape import quoted, stack_structs, union_all
from panelmill.storage.scratch import materialize

# Floating-point error can push a value on a bin edge just below it. The tolerance is in units of bin width.
_BIN_EDGE_TOLERANCE = 1e-12


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add whole-table aggregates to every row, without shuffling the rows into a single partition."""
    materialized_df = materialize(df)
    totals = materialized_df.agg(
        struct(*[value.alias(name) for name, value in aggregates.items()])
    ).scalar()
    return materialized_df.withColumn("_totals", totals).select(
        *materialized_df.columns, "_totals.*"
    )


def flag_top_n(
    df: DataFrame,
    flag_col: str,
    order_by: Sequence[Column | str],
    n: int,
    keys: Sequence[str],
) -> DataFrame:
    """Add a boolean `flag_col` that marks the first `n` rows when sorted by `order_by`. `df` is read twice."""
    top_df = df.orderBy(*order_by).limit(n).select(*keys, lit(True).alias(flag_col))
    return df.join(broadcast(top_df), list(keys), "left").fillna(
        False, subset=[flag_col]
    )


def top_tickers_above_threshold(
    df: DataFrame, column: str, threshold: float, n: int
) -> DataFrame:
    """Return the top `n` tickers whose `column` exceeds `threshold`. `n_flagged` counts all tickers that exceed it."""
    flagged_df = with_global_aggregates(
        df.where(col(column) > threshold), n_flagged=count("*")
    )
    return flagged_df.orderBy(desc(column), "ticker").limit(n)


def column_coverage(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null coverage of each column: (*by, feature, n_rows, n_values, coverage_pct)."""
    counts = stack_structs(
        "feature", {name: {"n_values": count(quoted(name))} for name in columns}
    )
    counts = counts.cast("array<struct<feature: string, n_values: bigint>>")
    totals = (
        df.groupBy(*by)
        .agg(count("*").alias("n_rows"), counts.alias("counts"))
        .select("*", inline("counts"))
    )
    return totals.select(
        *by,
        "feature",
        "n_rows",
        "n_values",
        safe_percent("n_values", "n_rows").alias("coverage_pct"),
    )


def profile_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one profile row per table: (`label_col`, n_rows, n_tickers, n_dates, first_date, last_date, abs_sum).

    `abs_sum` is a content checksum: the sum of the absolute values of all doubles, including those in arrays. Ticker
    and date statistics are null for a table without that column. All tables share one aggregation.
    """
    names = list(tables)
    spark = tables[names[0]].sparkSession
    # Add a placeholder row per table so that empty tables appear in the result. It does not affect any statistic.
    placeholders = spark.range(0, len(names), 1, 1).selectExpr("int(id) AS table_no")
    dfs = [
        _select_profile_columns(table).withColumn("table_no", lit(i))
        for i, table in enumerate(tables.values())
    ]
    combined_df = union_all(dfs).unionByName(placeholders, allowMissingColumns=True)

    # Pre-aggregate each ticker's dates into bitmaps, so the distinct counts process one row per 64 days.
    bitmaps_df = combined_df.groupBy(
        "table_no", "ticker", expr("shiftright(unix_date(date), 6) AS span")
    ).agg(
        expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS days"),
        count("magnitude").alias("n"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("magnitude").alias("magnitude"),
    )
    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    subtotals = bitmaps_df.groupingSets(
        [["table_no", "ticker"], ["table_no", "span"]], "table_no", "ticker", "span"
    ).agg(
        grouping("ticker").alias("by_span"),
        bit_count(bit_or("days")).alias("n_days"),
        F.sum("n").alias("n"),
        F.sum("magnitude").alias("magnitude"),
        *date_bounds,
    )

    def sum_over_spans(column: str) -> Column:
        return expr(f"coalesce(sum({column}) FILTER (WHERE by_span = 1), 0)")

    def if_column_exists(column: str, statistic: Column) -> Column:
        return when(
            get(
                lit([column in table.columns for table in tables.values()]), "table_no"
            ),
            statistic,
        )

    profiles_df = subtotals.groupBy("table_no").agg(
        sum_over_spans("n").alias("n_rows"),
        if_column_exists("ticker", count("ticker")).alias("n_tickers"),
        if_column_exists("date", sum_over_spans("n_days")).alias("n_dates"),
        *date_bounds,
        sum_over_spans("magnitude").alias("abs_sum"),
    )
    return profiles_df.select(
        get(lit(names), "table_no").alias(label_col), *profiles_df.columns[1:]
    )


def profile_aggregates(table: DataFrame) -> dict[str, Column]:
    """Return the `profile_tables` statistics that can be observed during a write: all but the distinct ticker count."""
    aggregates = {
        "n_rows": count("*"),
        "abs_sum": coalesce(F.sum(_row_abs_sum(table)), lit(0.0)),
    }
    if "date" in table.columns:
        days = unix_date("date")
        aggregates |= {
            "n_dates": size(collect_set(days)),
            "first_day": F.min(days),
            "last_day": F.max(days),
        }
    return aggregates


def value_counts(table: DataFrame) -> dict[str, Column]:
    """Return aggregates for the row count and each non-key column's non-null count, named `n_values/<column>`."""
    columns = [name for name in table.columns if name not in ("date", "ticker")]
    return {
        "n_rows": count("*"),
        **{f"n_values/{name}": count(quoted(name)) for name in columns},
    }


def _select_profile_columns(df: DataFrame) -> DataFrame:
    """Select (ticker, date, magnitude) for each row. `magnitude` is never null."""
    key_types = {"ticker": "string", "date": "date"}
    keys = [
        name if name in df.columns else lit(None).cast(dtype).alias(name)
        for name, dtype in key_types.items()
    ]
    return df.select(*keys, _row_abs_sum(df).alias("magnitude"))


def _row_abs_sum(df: DataFrame) -> Column:
    abs_values = [lit(0.0)]
    for field in df.schema:
        if isinstance(field.dataType, DoubleType):
            abs_values.append(expr(f"coalesce(abs({quoted(field.name)}), 0D)"))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, DoubleType
        ):
            abs_values.append(
                expr(
                    f"coalesce(reduce({quoted(field.name)}, 0D, (s, x) -> s + abs(nvl(x, 0D))), 0D)"
                )
            )
    return sum_columns(abs_values)


def histogram(values_df: DataFrame, ranges_df: DataFrame, by: str) -> DataFrame:
    """Compute an equal-width histogram per group, including empty bins: (by, bin, bin_start, bin_end, n).

    A value on a bin edge goes in the upper bin. Values at or beyond the range limits go in the first or last bin.

    Args:
        values_df: (by, value, weight).
        ranges_df: (by, bins, lo, hi). It is read twice. Groups with an empty range get no bins.
    """
    ranges_df = ranges_df.select(by, "bins", "lo", "hi").where("lo < hi")
    position_sql = f"try_divide(value - lo, hi - lo) * bins + {_BIN_EDGE_TOLERANCE}D"
    binned_df = (
        values_df.select(by, "value", "weight")
        .where("value IS NOT NULL")
        .join(ranges_df, by)
    )
    binned_df = binned_df.withColumn(
        "bin", expr(f"int(greatest(least({position_sql}, bins - 1), 0))")
    )
    all_bins_df = ranges_df.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin", "0L AS weight"
    )
    grouped = all_bins_df.unionByName(binned_df.select(all_bins_df.columns)).groupBy(
        by, "bins", "lo", "hi", "bin"
    )
    return grouped.agg(F.sum("weight").alias("n")).selectExpr(
        by,
        "bin",
        "lo + (hi - lo) * bin / bins AS bin_start",
        "IF(bin = bins - 1, hi, lo + (hi - lo) * (bin + 1) / bins) AS bin_end",
        "n",
    )
