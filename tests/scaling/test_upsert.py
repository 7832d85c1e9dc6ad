"""Tests that a large upsert shuffles only the rows near the incoming keys, not the whole table."""

from __future__ import annotations

from pyspark.sql.functions import expr, greatest, lit, when

from panelmill.storage import upsert
from panelmill.storage.store import Store
from tests.support.expected import assert_same_rows
from tests.support.work import stages_run


def test_upsert_above_broadcast_threshold_does_not_shuffle_target_table(
    spark, monkeypatch
):
    monkeypatch.setattr(upsert, "BROADCAST_KEYS", 0)
    keys_df = spark.range(30_060).selectExpr(
        "DATE '2020-01-01' + int(id % 60) AS date", "string(id DIV 60) AS ticker"
    )
    is_upserted = expr("ticker = '500' OR ticker IN ('3', '77') AND day(date) > 10")
    store = Store(spark)
    upsert.write_partitioned(
        store, "t", keys_df.where("ticker != '500'").withColumn("value", lit(1.0))
    )
    with stages_run(spark) as stages:
        upsert.upsert(
            store,
            "t",
            keys_df.where(is_upserted).withColumn("value", lit(2.0)),
            keys_df.columns,
            greatest,
        )
    assert_same_rows(
        store.read("t"),
        keys_df.withColumn("value", when(is_upserted, 2.0).otherwise(1.0)),
    )
    assert sum(stage.rows_shuffled for stage in stages) < 1500
