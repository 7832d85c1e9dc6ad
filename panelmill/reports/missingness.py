"""Reports on missing values and their zero-filling in the feature matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, lit, year

from panelmill.functions.numeric import sum_columns, safe_percent
from panelmill.operators.reshape import aggregate_to_long, union_all
from panelmill.operators.scaling import Scale
from panelmill.operators.summaries import column_coverage, top_tickers_above_threshold
from panelmill.operators.temporal import find_null_runs
from panelmill.plans.matrix import FeatureMatrix
from panelmill.settings import Settings
from panelmill.storage.scratch import create_local_df

# A series is flagged when its missing percentage exceeds this threshold.
MAX_MISSING_PCT = 10
FILL_LIMITS = (65, 70, 400, None)


def missing_rates(
    quotes: DataFrame,
    daily: DataFrame,
    returns: DataFrame,
    settings: Settings,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Compute the missing rate of each metric and of the return, as a percentage of the price row count.

    Quarterly metrics are counted after forward-filling and include days without a price, so their rate can exceed 100.

    Args:
        quotes: One row per price, with the daily metrics observed on that day.
        daily: The forward-filled daily metrics.
        metrics: The observed metrics, at most one row per ticker and date. Pass this if `quotes` has only prices.
    """
    n_prices = quotes.agg(count("*")).scalar()

    def count_nulls(df: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
        counts = column_coverage(df, columns)
        return counts.selectExpr(
            "feature AS series", f"'{kind}' AS kind", "n_rows - n_values AS n_missing"
        )

    return_missing = returns.agg(count("*").alias("n")).select(
        lit("return").alias("series"),
        lit("feature").alias("kind"),
        (n_prices - col("n")).alias("n_missing"),
    )
    quarterly_missing = count_nulls(daily, settings.quarterly_metrics, "quarterly")
    if metrics is None or not settings.daily_metrics:
        daily_missing = count_nulls(quotes, settings.daily_metrics, "daily")
    else:
        daily_missing = _count_prices_missing_metrics(
            quotes, metrics, settings.daily_metrics
        ).withColumn("kind", lit("daily"))
    counts = union_all([quarterly_missing, daily_missing, return_missing])
    return _with_missing_rate(
        counts.select("series", "kind", n_prices.alias("n_calendar"), "n_missing"),
        "n_calendar",
    )


def missing_rates_in_window(
    metrics: DataFrame,
    daily: DataFrame,
    returns: DataFrame,
    calendar: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute each series' missing rate between each ticker's first and last non-null value.

    Daily metrics and returns have rows only where they have values, so their missing count is always zero.

    Args:
        metrics: The cleaned metrics on their observation dates.
        daily: The forward-filled daily metrics. These cover every trading date, so a window's length can be
            computed from its first and last `day_no`.
    """
    metric_names = settings.quarterly_metrics
    span_aggs = [
        expr(
            f"""struct(count(`{name}`) AS n_values, max(IF(`{name}` IS NULL, NULL, day_no))
                          - min(IF(`{name}` IS NULL, NULL, day_no)) + 1 AS n_rows) AS `{name}`"""
        )
        for name in metric_names
    ]
    ticker_spans = (
        daily.join(broadcast(calendar), "date")
        .groupBy("ticker")
        .agg(count("*"), *span_aggs)
    )
    total_aggs = {
        name: {
            "kind": lit("quarterly"),
            "n_window": expr(f"coalesce(sum(`{name}`.n_rows), 0)"),
            "n_missing": expr(f"coalesce(sum(`{name}`.n_rows - `{name}`.n_values), 0)"),
        }
        for name in metric_names
    }

    def count_non_nulls(df: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
        counts = column_coverage(df, columns)
        return counts.selectExpr(
            "feature AS series",
            f"'{kind}' AS kind",
            "n_values AS n_window",
            "0L AS n_missing",
        )

    count_dfs = (
        [aggregate_to_long(ticker_spans, "series", total_aggs)] if metric_names else []
    )
    count_dfs += [
        count_non_nulls(metrics, settings.daily_metrics, "daily"),
        count_non_nulls(returns, ["return"], "feature"),
    ]
    return _with_missing_rate(union_all(count_dfs), "n_window")


def series_coverage(levels: DataFrame) -> DataFrame:
    """Return (series, n_rows, n_values, coverage_pct) for market series in long format."""
    counts = levels.groupBy("series").agg(
        count("*").alias("n_rows"), count("level").alias("n_values")
    )
    return counts.withColumn("coverage_pct", safe_percent("n_values", "n_rows"))


def series_gap_report(levels: DataFrame) -> DataFrame:
    """Report the null percentage, gap count and gap lengths for each market series that still has nulls."""
    gaps = find_null_runs(levels, "level", "series").groupBy("series")
    gap_stats = gaps.agg(
        expr("sum(n_rows) AS n_null"),
        expr("count(*) AS n_gaps"),
        expr("max(n_rows) AS longest_gap"),
        expr("count_if(n_rows > 3) AS gaps_over_3"),
    )
    null_pct = safe_percent("n_null", "n_rows").alias("null_pct")
    joined_df = gap_stats.join(series_coverage(levels), "series")
    return joined_df.select(
        "series", "n_null", null_pct, "n_gaps", "longest_gap", "gaps_over_3"
    )


def coverage_by_year(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's non-null fraction per year as (feature, year, n_rows, n_values, coverage)."""
    counts = column_coverage(df.withColumn("year", year("date")), features, by=["year"])
    return counts.selectExpr(
        "feature", "year", "n_rows", "n_values", "n_values / n_rows AS coverage"
    )


def fill_limit_sweep(
    filled_df: DataFrame,
    metrics: Sequence[str],
    limits: Sequence[int | None] = FILL_LIMITS,
) -> DataFrame:
    """Compute each metric's coverage and age under several forward-fill limits, where None means unlimited.

    Args:
        filled_df: Has an `_age` column for each metric, in trading days. It is pre-aggregated to counts per age,
            which are reused for all limits.
    """
    ages = filled_df.selectExpr(
        *[f"`{metric}_age` AS `{metric}`" for metric in metrics]
    )
    counts = (
        ages.unpivot([], list(metrics), "metric", "age")
        .groupBy("metric", "age")
        .agg(count("*").alias("n"))
    )
    all_metrics_df = create_local_df(
        filled_df.sparkSession, [(metric,) for metric in metrics], "metric string"
    )

    def build_fill_aggs(limit: int | None) -> dict[str, Column]:
        age_filter = (
            "FILTER (WHERE age IS NOT NULL)"
            if limit is None
            else f"FILTER (WHERE age <= {int(limit)})"
        )
        return {
            "n_rows": expr("coalesce(sum(n), 0)"),
            "n_filled": expr(f"coalesce(sum(n) {age_filter}, 0)"),
            "mean_age": expr(f"sum(age * n) {age_filter} / sum(n) {age_filter}"),
            "max_age": expr(f"max(age) {age_filter}"),
        }

    aggs = {
        "none" if limit is None else str(limit): build_fill_aggs(limit)
        for limit in limits
    }
    return aggregate_to_long(
        union_all([counts, all_metrics_df], fill_missing=True),
        "fill_limit",
        aggs,
        by=["metric"],
    )


def feature_coverage(matrix: FeatureMatrix) -> DataFrame:
    """Count the observed and zero-filled values of each matrix feature that has an observation mask."""
    ticker_mask_sums = array(*[F.sum(mask) for mask in matrix.own_masks]).cast(
        "array<bigint>"
    )
    by_date = matrix.with_market(
        matrix.rows.groupBy("date").agg(
            count("*").alias("n"), ticker_mask_sums.alias("own")
        )
    )
    exploded_df = by_date.selectExpr(
        "n",
        "posexplode(concat(own, transform(series_obs, mask -> mask * n))) AS (i, seen)",
    )
    totals = exploded_df.groupBy("i").agg(
        F.sum("n").alias("n_rows"), F.sum("seen").alias("n_observed")
    )
    return totals.select(
        matrix.feature_name(col("i") + 1).alias("feature"),
        "n_rows",
        "n_observed",
        safe_percent("n_observed", "n_rows").alias("observed_pct"),
        expr("n_rows - n_observed AS n_zero_filled"),
    )


def zero_fill_audit(
    daily: DataFrame, features_df: DataFrame, scales: Sequence[Scale]
) -> DataFrame:
    """Report each metric's null rate before scaling, zero rate after scaling, and how many zeros replaced nulls."""
    metrics = [scale.feature for scale in scales]
    # The mask identifies zero-filled nulls, except for zero-variance metrics, so only those need a join to `daily`.
    not_null_flags = [
        f"`{scale.feature}` IS NOT NULL AS `{scale.feature}_known`"
        for scale in scales
        if not scale.varies
    ]
    if not_null_flags:
        features_df = features_df.join(
            daily.selectExpr("date", "ticker", *not_null_flags),
            ["date", "ticker"],
            "left",
        )

    def build_zero_aggs(scale: Scale) -> dict[str, Column]:
        was_null = (
            f"`{scale.mask}` = 0" if scale.varies else f"NOT `{scale.feature}_known`"
        )
        return {
            "n_cells": count("*"),
            "n_zeros": expr(f"count_if(`{scale.feature}` = 0)"),
            "zeros_from_null": expr(f"count_if(`{scale.feature}` = 0 AND {was_null})"),
        }

    zero_counts = aggregate_to_long(
        features_df,
        "metric",
        {scale.feature: build_zero_aggs(scale) for scale in scales},
    )
    unscaled_coverage = column_coverage(daily, metrics).withColumnRenamed(
        "feature", "metric"
    )
    return unscaled_coverage.join(zero_counts, "metric").select(
        "metric",
        safe_percent(expr("n_rows - n_values"), "n_rows").alias("null_pct"),
        "n_zeros",
        safe_percent("n_zeros", "n_cells").alias("zero_pct"),
        "zeros_from_null",
        safe_percent("zeros_from_null", "n_zeros").alias("from_null_pct"),
    )


def zero_rate_by_year(features_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each scaled metric's fraction of exact zeros per year as (year, metric, n_rows, zero_share)."""
    aggs = {
        name: {"n_rows": count("*"), "zero_share": expr(f"avg(int(`{name}` = 0))")}
        for name in metrics
    }
    return aggregate_to_long(
        features_df.withColumn("year", year("date")), "metric", aggs, by=["year"]
    )


def zero_heavy_entities(
    features_df: DataFrame,
    metrics: Sequence[str],
    threshold: float = 0.8,
    top_n: int = 20,
) -> DataFrame:
    """Return the `top_n` tickers by fraction of zeros in their scaled metrics, among those above `threshold`."""
    n_zeros = F.sum(sum_columns([expr(f"int(`{name}` = 0)") for name in metrics]))
    aggs = count("*").alias("n_rows"), (n_zeros / (count("*") * len(metrics))).alias(
        "zero_share"
    )
    return top_tickers_above_threshold(
        features_df.groupBy("ticker").agg(*aggs), "zero_share", threshold, top_n
    )


def _count_prices_missing_metrics(
    prices: DataFrame, metrics: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Count the price rows with no same-day value for each metric, as (series, n_missing).

    Each ticker's dates are aggregated into one bitmap per 64 days, so the join shuffles bitmaps rather than input rows.
    """
    word_index = expr("shiftright(unix_date(date), 6) AS _word")
    day_bit = "shiftleft(1L, unix_date(date) & 63)"
    price_bitmaps = prices.groupBy("ticker", word_index).agg(
        expr(f"bit_or({day_bit}) AS _priced")
    )
    bitmap_aggs = [
        expr(f"bit_or(IF(`{name}` IS NULL, 0L, {day_bit})) AS `{name}`")
        for name in metric_names
    ]
    bitmaps = price_bitmaps.join(
        metrics.groupBy("ticker", word_index).agg(*bitmap_aggs),
        ["ticker", "_word"],
        "left",
    )
    missing_counts = {
        name: expr(f"coalesce(sum(bit_count(_priced & ~coalesce(`{name}`, 0L))), 0)")
        for name in metric_names
    }
    return aggregate_to_long(
        bitmaps,
        "series",
        {name: {"n_missing": n} for name, n in missing_counts.items()},
    )


def _with_missing_rate(counts: DataFrame, total_col: str) -> DataFrame:
    rate = safe_percent("n_missing", total_col)
    return counts.withColumns({"missing_pct": rate, "flagged": rate > MAX_MISSING_PCT})
