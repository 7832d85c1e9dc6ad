"""Tests for the table store, upserts, scratch storage and concurrent jobs."""

from __future__ import annotations

import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from panelmill.concurrency import run_in_parallel, once
from panelmill.storage import upsert
from panelmill.storage.scratch import create_local_df, materialize, new_scratch_folder
from panelmill.storage.store import MAX_FOLDERS, Store
from tests.support.tables import collect_sorted_rows


def make_yearly_table(spark, values: dict[int, float | None]) -> DataFrame:
    return create_local_df(
        spark,
        [(date(year, 6, 1), value) for year, value in values.items()],
        "date date, value double",
    )


def collect_by_year(df: DataFrame) -> dict[int, float]:
    rows = df.collect()
    assert len({row.date for row in rows}) == len(rows)
    return {row.date.year: row.value for row in rows}


def test_writes_are_visible_to_other_readers_only_after_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write_all({"a": spark.range(1), "b": spark.range(2)})
    assert not Store(spark, tmp_path).has("a")
    store.commit({"batch": 4})
    reader = Store(spark, tmp_path)
    assert (
        reader.read("a").count(),
        reader.read("b").count(),
        reader.note("batch"),
    ) == (1, 2, 4)


def test_failed_job_leaves_last_commit_readable(spark, tmp_path):
    with Store(spark, tmp_path) as store:
        store.write_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"), Store(spark, tmp_path) as store:
        store.write("a", spark.range(5))
        store.write(
            "b",
            spark.range(5).selectExpr("IF(id = 4, raise_error('stopped'), id) AS id"),
        )
    assert [Store(spark, tmp_path).read(name).count() for name in "ab"] == [1, 1]


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    first = Store(spark, tmp_path)
    second = Store(spark, tmp_path)
    first.commit({"by": "first"})
    with pytest.raises(FileExistsError):
        second.commit({"by": "second"})
    assert Store(spark, tmp_path).note("by") == "first"


def test_discard_replaced_deletes_only_versions_from_same_run(spark, tmp_path):
    with Store(spark, tmp_path) as previous_store:
        previous_store.write("a", spark.range(1))
    with Store(spark, tmp_path) as store:
        store.write("a", spark.range(2))
        store.write("a", spark.range(3))
    store.discard_replaced()
    assert set(map(str, (tmp_path / "a").iterdir())) == {
        *previous_store.folders("a"),
        *store.folders("a"),
    }


@pytest.mark.parametrize("broadcast_keys", [upsert.BROADCAST_KEYS, 0])
def test_upsert_rewrites_only_partitions_with_changed_rows(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(upsert, "BROADCAST_KEYS", broadcast_keys)
    store = Store(spark, tmp_path)

    def upsert_values(
        values: dict[int, float | None], resolver: upsert.ConflictResolver
    ) -> upsert.UpsertResult:
        return upsert.upsert(
            store, "t", make_yearly_table(spark, values), ["date"], resolver
        )

    upsert_values({2001: 1.0, 2002: 2.0, 2003: 3.0}, greatest)
    folder_2001, folder_2003 = store.folders("t", ["2001-06-01", "2003-06-01"])
    removed_df, added_df = upsert_values({2002: 9.0, 2003: 0.0, 2004: 4.0}, greatest)
    assert (collect_by_year(removed_df), collect_by_year(added_df)) == (
        {2002: 2.0},
        {2002: 9.0, 2004: 4.0},
    )
    assert collect_by_year(store.read("t")) == {
        2001: 1.0,
        2002: 9.0,
        2003: 3.0,
        2004: 4.0,
    }
    assert store.folders("t", ["2003-06-01"]) == [folder_2003]

    upsert_values(
        {2002: None, 2003: 0.0, 2005: 5.0, 2006: None},
        upsert.overwrite_or_delete("value"),
    )
    assert collect_by_year(store.read("t")) == {
        2001: 1.0,
        2003: 0.0,
        2004: 4.0,
        2005: 5.0,
    }
    assert store.folders("t", ["2001-06-01"]) == [folder_2001]


def test_upsert_appends_new_keys_and_rewrites_partition_on_update(spark, tmp_path):
    def upsert_and_list_folders(day: int, value: float) -> list[str]:
        updates_df = create_local_df(
            spark, [(date(2020, 5, day), value)], "date date, value double"
        )
        upsert.upsert(store, "t", updates_df, ["date"], greatest)
        return store.folders("t", ["2020-05-01"])

    store = Store(spark, tmp_path)
    (initial,), (retained, appended), (rewritten,) = (
        upsert_and_list_folders(4, 1.0),
        upsert_and_list_folders(5, 2.0),
        upsert_and_list_folders(4, 3.0),
    )
    assert initial == retained and rewritten not in (initial, appended)
    assert collect_sorted_rows(store.read("t"), "value") == [(2.0,), (3.0,)]


def test_unpartitioned_table_supports_append_but_not_upsert(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("t", make_yearly_table(spark, {2001: 1.0}))
    store.append("t", make_yearly_table(spark, {2002: 2.0}))
    store.append("t", make_yearly_table(spark, {}))
    assert (collect_by_year(store.read("t")), len(store.folders("t"))) == (
        {2001: 1.0, 2002: 2.0},
        2,
    )
    with pytest.raises(ValueError, match="not divided"):
        upsert.upsert(
            store, "t", make_yearly_table(spark, {2001: 9.0}), ["date"], greatest
        )


def test_small_appends_are_compacted_without_rewriting_large_folders(spark, tmp_path):
    store = Store(spark, tmp_path)
    parity = col("id") % 2
    store.write("t", spark.range(-200_000, 0), parity)
    large_folders = store.folders("t")
    for batch_id in range(100):
        added_df = store.append(
            "t", spark.range(2 * batch_id, 2 * batch_id + 1, 1, 1), parity
        )
        assert len(store.folders("t", ["0"])) <= MAX_FOLDERS
    assert collect_sorted_rows(added_df) == [(198,)] and set(large_folders) < set(
        store.folders("t")
    )
    assert collect_sorted_rows(store.read("t", ["0"]).where("id >= -2")) == [
        (even,) for even in range(-2, 200, 2)
    ]


def test_observed_metrics_avoid_scan_until_table_changes(spark, tmp_path):
    def total_metric(_: DataFrame) -> dict:
        return {"total": F.sum("value")}

    store = Store(spark, tmp_path)
    for name in "ab":
        store.watch(name, total_metric)
    store.write(
        "a",
        make_yearly_table(spark, {2001: 1.0, 2002: 2.0}),
        F.year("date"),
        gather=True,
    )
    store.write_by_ticker(
        "b", make_yearly_table(spark, {2001: 5.0}).withColumn("ticker", lit("AAAA3")), 4
    )
    # Deliberately corrupt the files so that any scan would fail.
    for file in (tmp_path / "b").rglob("*.parquet"):
        file.write_bytes(b"spoiled")
    assert [store.measure(name, total_metric) for name in "ab"] == [
        {"total": 3.0},
        {"total": 5.0},
    ]
    store.append("a", make_yearly_table(spark, {2003: 4.0}), F.year("date"))
    assert store.measure("a", total_metric) == {"total": 7.0}
    with pytest.raises(ValueError, match="buckets"):
        store.append("b", make_yearly_table(spark, {}))


def test_insert_if_absent_returns_only_new_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert collect_by_year(
        upsert.insert_if_absent(store, "t", make_yearly_table(spark, {2001: 1.0}))
    ) == {2001: 1.0}
    assert collect_by_year(
        upsert.insert_if_absent(
            store, "t", make_yearly_table(spark, {2001: 1.0, 2002: 1.0})
        )
    ) == {2002: 1.0}


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(file.startswith(checkpoint_uri) for file in materialized_df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_parallel_jobs_share_cached_property_and_inherit_job_group(spark):
    class SlowResource:
        @once
        def value(self) -> object:
            time.sleep(0.2)
            return object()

    resource = SlowResource()
    context = spark.sparkContext
    assert len(set(run_in_parallel(spark, *[lambda: resource.value] * 4))) == 1
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_in_parallel(
            spark, lambda: context.getLocalProperty("spark.jobGroup.id")
        ) == ["nightly"]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
