"""A synthetic feature matrix of configurable size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.operators.scaling import RETURN, SERIES, Moments, Scale
from panelmill.plans.matrix import FeatureMatrix
from panelmill.storage.scratch import materialize


def make_dense_matrix(
    spark: SparkSession, n_tickers: int, n_days: int
) -> tuple[FeatureMatrix, DataFrame]:
    """Build a matrix with a return and one market series for every ticker and date, plus the static ticker table."""
    dates_df = spark.range(n_days).selectExpr("DATE '2010-01-01' + int(id) AS date")
    static_df = spark.range(n_tickers).selectExpr(
        "'T' || id AS ticker", "'Bancos' AS subsetor", "array(1) AS one_hot"
    )
    panel_df = materialize(
        dates_df.crossJoin(static_df).selectExpr(
            "date", "ticker", "randn(7) AS `return`", "1D AS close"
        )
    )
    market_df = materialize(
        dates_df.selectExpr(
            "date", "array(randn(1)) AS series_values", "array(1L) AS series_obs"
        )
    )
    ticker_scales = (Scale("return", RETURN, *Moments()),)
    series_scales = (Scale("s_ret", SERIES, *Moments()),)
    return FeatureMatrix(
        panel_df.drop("close"),
        market_df,
        panel_df.drop("return"),
        ticker_scales,
        series_scales,
    ), materialize(static_df)
