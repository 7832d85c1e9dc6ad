"""Tests for joins with tables that are too large to broadcast."""

from __future__ import annotations

from pyspark.sql.functions import col, count_if

from panelmill.llm.joins import screen, prefiltered_join
from tests.llm.corpus import to_multiset


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(1_000_000).selectExpr("id", "concat('key ', id) AS key")
    filtered_df = screen(df, df.where("id < 500000").select("key"), "key")
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < 500_000), count_if(col("id") >= 500_000)
    ).first()
    assert true_positives == 500_000 and false_positives < 500


def test_prefiltered_join_matches_inner_join_on_skewed_duplicate_and_null_keys(spark):
    df = spark.range(3000).selectExpr(
        "id DIV 2 AS row", "IF(id % 3 = 0, 7, nullif(id % 500, 11)) AS key"
    )
    lookup_df = spark.range(60).selectExpr("nullif(id DIV 2, 11) AS key", "id AS value")
    assert to_multiset(
        prefiltered_join(df, lookup_df, "key", "row", broadcast_rows=0)
    ) == to_multiset(df.join(lookup_df, "key"))
