"""Reports on ticker universe membership and the screens that determine it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    try_divide,
)

from panelmill.functions.dates import day, is_in_training_period
from panelmill.functions.numeric import pearson_corr, safe_percent, safe_ratio
from panelmill.functions.text import extract_base_ticker, extract_share_class
from panelmill.operators.quantiles import exact_median
from panelmill.operators.reshape import aggregate_to_long, union_all
from panelmill.operators.summaries import flag_top_n, with_global_aggregates
from panelmill.operators.temporal import (
    running_count,
    with_rolling_sums,
    with_log_return,
)
from panelmill.operators.universe import (
    is_liquid,
    is_valid_price,
    liquidity_counts,
    select_primary_listings,
)
from panelmill.settings import Settings
from panelmill.sources.sector_sheets import FALLBACK_CATEGORY
from panelmill.storage.scratch import materialize


def universe_funnel(screened_tickers: DataFrame) -> DataFrame:
    """Count tickers before and after each screen, as (screen, n_before, n_after)."""
    n_priced = count("*")
    n_liquid = count_if("liquid")
    n_primary = expr("count(DISTINCT IF(liquid, base, NULL))")
    screens = {
        "liquidity": {"n_before": n_priced, "n_after": n_liquid},
        "one_per_company": {"n_before": n_liquid, "n_after": n_primary},
    }
    return aggregate_to_long(screened_tickers, "screen", screens)


def universe_decisions(screened_tickers: DataFrame) -> DataFrame:
    """Return each priced ticker's screening statistics, its screening decision and its company's primary listing."""
    tickers = materialize(screened_tickers)
    primary_listings = select_primary_listings(tickers).selectExpr(
        "base", "ticker AS kept_ticker"
    )
    return tickers.join(primary_listings, "base", "left").select(
        "ticker",
        "base",
        extract_share_class(col("ticker")).alias("suffix"),
        "traded_days",
        "liquid_share",
        "mean_volume",
        "first_date",
        expr(
            "IF(liquid, IF(ticker = kept_ticker, 'kept', 'secondary'), 'illiquid') AS decision"
        ),
        "kept_ticker",
    )


def liquidity_audit(
    observations: DataFrame,
    tickers: DataFrame,
    settings: Settings,
    n_least_liquid: int = 10,
) -> DataFrame:
    """Re-run the liquidity screen on the volumes of `tickers` and flag those with the lowest share of liquid days."""
    counts = observations.groupBy("ticker").agg(*liquidity_counts(settings))
    ticker_counts = (
        tickers.select("ticker").distinct().join(counts, "ticker", "left").fillna(0)
    )
    result_columns = {
        "liquid_share": safe_ratio("days_above", "traded_days"),
        "passed": is_liquid(settings),
    }
    results = materialize(ticker_counts.withColumns(result_columns))
    return flag_top_n(
        results, "weakest", ["liquid_share", "ticker"], n_least_liquid, ["ticker"]
    )


def rolling_liquidity_screen(
    observations: DataFrame,
    settings: Settings,
    window_size: int = 63,
    min_median: float = 5000.0,
    min_share: float = 0.1,
) -> DataFrame:
    """Compare the current liquidity screen with one based on the rolling median of non-zero volumes.

    The median of an odd number of values meets a threshold if and only if most of the values do, so the screen counts
    values instead of sorting each window.
    """
    if window_size % 2 == 0:
        raise ValueError("the window must hold an odd number of days")
    volumes = observations.where("volume IS NOT NULL").selectExpr(
        "date", "ticker", "volume", "volume != 0 AS traded"
    )
    # Zero-volume days get their own window partition, so a ticker that never traded still appears in the output.
    partition_keys = ("ticker", "traded")
    volumes = volumes.repartition("ticker").withColumn(
        "day_no", running_count(*partition_keys)
    )
    rolling_counts = with_rolling_sums(
        volumes,
        {"n_high": (col("volume") >= min_median).cast("int")},
        window_size,
        *partition_keys,
    )
    is_full_window = f"traded AND day_no >= {window_size}"
    ticker_counts = rolling_counts.groupBy("ticker").agg(
        expr(f"count_if({is_full_window}) AS n_windows"),
        expr(f"count_if({is_full_window} AND n_high > {window_size // 2}) AS n_above"),
        *liquidity_counts(settings),
    )
    rolling_passed = coalesce(
        try_divide("n_above", "n_windows") >= min_share, lit(False)
    )
    result_columns = rolling_passed.alias("rolling_passed"), is_liquid(settings).alias(
        "current_passed"
    )
    return ticker_counts.select("ticker", "n_windows", "n_above", *result_columns)


def share_class_groups(screened_tickers: DataFrame) -> DataFrame:
    """Return companies with multiple priced tickers, along with the total number of tickers beyond one per company."""
    groups = screened_tickers.groupBy("base").agg(
        sort_array(collect_list("ticker")).alias("tickers"),
        count("*").alias("n_classes"),
    )
    return with_global_aggregates(
        groups.where("n_classes > 1"), total_surplus=expr("sum(n_classes - 1)")
    )


def sibling_correlation(
    observations: DataFrame, settings: Settings, min_shared_dates: int = 51
) -> DataFrame:
    """Compute training-period return correlations between share classes of the same company.

    A pair needs at least `min_shared_dates` dates in common. Tickers with too little history or no sibling share class
    are filtered out first. The self-join key is (company, date), which pairs only classes that traded on the same day
    and avoids skew from large companies.
    """
    prices = observations.where(
        is_valid_price(settings) & is_in_training_period(settings)
    ).select("date", "ticker", "close")
    eligible_tickers = (
        prices.groupBy("ticker").count().where(col("count") > min_shared_dates)
    )
    tickers = eligible_tickers.select(
        "ticker",
        extract_base_ticker(col("ticker"), settings.company_pattern).alias("base"),
    )
    multi_class_companies = tickers.groupBy("base").count().where("count > 1")
    siblings = materialize(tickers.join(multi_class_companies, "base", "left_semi"))

    returns = with_log_return(prices.join(siblings, "ticker")).dropna()
    left, right = (
        returns.selectExpr(
            "base", "date", f"ticker AS ticker_{side}", f"`return` AS {side}"
        )
        for side in "ab"
    )
    paired_returns = left.join(right.hint("merge"), ["base", "date"]).where(
        "ticker_a < ticker_b"
    )
    correlations = paired_returns.groupBy("base", "ticker_a", "ticker_b").agg(
        count("*").alias("n_shared"), pearson_corr("a", "b").alias("correlation")
    )
    return materialize(correlations.where(col("n_shared") >= min_shared_dates))


def with_median_correlation(correlations: DataFrame) -> DataFrame:
    """Add the overall median correlation as a column to the output of `sibling_correlation`."""
    return correlations.withColumn(
        "median_correlation",
        lit(exact_median(correlations, "correlation")).cast("double"),
    )


def source_match_rates(
    observations: DataFrame, universe: DataFrame, settings: Settings
) -> DataFrame:
    """For each metric, measure the overlap between the universe and the tickers with data in the study period."""
    study_observations = observations.where(col("date") >= day(settings.first_date))
    source_tickers = study_observations.groupBy("ticker").agg(
        *[F.max(metric).alias(metric) for metric in settings.metrics]
    )
    tickers = source_tickers.join(
        universe.selectExpr("ticker", "true AS _priced"), "ticker", "full"
    )
    count_exprs = {
        metric: {
            "n_metric_tickers": count(metric),
            "n_price_tickers": count("_priced"),
            "n_matched": expr(f"count(`{metric}`, _priced)"),
        }
        for metric in settings.metrics
    }
    return aggregate_to_long(tickers, "metric", count_exprs).withColumns(
        {
            "only_in_metric": expr("n_metric_tickers - n_matched"),
            "only_in_prices": expr("n_price_tickers - n_matched"),
            "match_pct": safe_percent("n_matched", "n_price_tickers", of_nothing=None),
        }
    )


def classified_share(
    classifications: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage of tickers outside the fallback subsector, as (*group_by, n_tickers, classified_pct)."""
    n_classified = count_if(col("subsetor") != FALLBACK_CATEGORY)
    agg_exprs = count("*").alias("n_tickers"), safe_percent(
        n_classified, count("*")
    ).alias("classified_pct")
    return classifications.groupBy(*group_by).agg(*agg_exprs)


def subsector_counts(dfs_by_scope: Mapping[str, DataFrame]) -> DataFrame:
    """Count tickers per subsector in each named DataFrame and add that DataFrame's `classified_share`."""
    tickers = union_all(
        df.select(lit(scope).alias("scope"), "subsetor")
        for scope, df in dfs_by_scope.items()
    )
    counts = tickers.groupBy("scope", "subsetor").agg(count("*").alias("n_tickers"))
    return counts.join(
        broadcast(classified_share(tickers, ["scope"]).drop("n_tickers")), "scope"
    )


def ticker_alignment(x_ts: DataFrame, x_static: DataFrame) -> DataFrame:
    """Return (ticker, status, n_rows, subsetor) per ticker, where status is 'both', 'only_x_ts' or 'only_x_static'."""
    counts = x_ts.groupBy("ticker").agg(count("*").alias("n"))
    joined = counts.join(
        x_static.select("ticker", "subsetor", lit(True).alias("static")),
        "ticker",
        "full",
    )
    status = "CASE WHEN n IS NULL THEN 'only_x_static' WHEN static THEN 'both' ELSE 'only_x_ts' END AS status"
    return joined.selectExpr("ticker", status, "coalesce(n, 0) AS n_rows", "subsetor")


def alignment_counts(alignment: DataFrame) -> DataFrame:
    """Summarize `ticker_alignment` in one row with each table's total and unmatched ticker counts."""
    return alignment.selectExpr(
        "count_if(status != 'only_x_static') AS n_x_ts",
        "count_if(status != 'only_x_ts') AS n_x_static",
        "count_if(status = 'only_x_ts') AS n_only_x_ts",
        "count_if(status = 'only_x_static') AS n_only_x_static",
    )
