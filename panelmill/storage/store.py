"""Versioned output tables with atomic commits, so that readers never see a partial write."""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelmill.concurrency import run_in_parallel
from panelmill.storage.buckets import read_buckets, repartition_by_ticker, write_buckets
from panelmill.storage.filesystem import FileSystem
from panelmill.storage.scratch import (
    create_local_df,
    parquet_writer,
    new_scratch_folder,
)

# A partition is compacted once appends leave it with more folders than this.
MAX_FOLDERS = 8

# Returns named aggregate expressions for a table. Each must yield a single number, and none may use DISTINCT.
MetricsFn = Callable[[DataFrame], Mapping[str, Column]]

# Bump whenever the partitioning scheme changes, since incremental updates would otherwise miss existing rows.
_LAYOUT_VERSION = 2
_PARTITION_COLUMN = "partition"
# The catalog label of an unpartitioned table.
_UNPARTITIONED_LABEL = ""
# A folder appended to a partition is listed as the partition's label, this separator and a unique suffix.
_APPEND_SEPARATOR = "+"
_OBSERVATION_TIMEOUT_SECONDS = 60


class Store:
    """A transactional store for the tables under one output folder.

    Nothing is overwritten in place. Spark writes each new version of a table to a new folder, and `commit` then
    adds one small catalog file that lists the current folders of all tables. Other readers see either all of a
    commit's writes or none of them, so a job that fails at any point leaves the last commit readable.
    Only one job may write at a time. As a context manager, the store commits if the block succeeds.

    Args:
        root: The output folder. Defaults to a new folder in scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_folder(spark)
        self._files = FileSystem(spark, self.root)
        self._made: set[str] = set()
        self._changed = False
        self._watchers: dict[str, list[MetricsFn]] = {}
        self._observed: dict[str, dict[str, Any]] = {}
        latest_catalog_file = self._files.last_name(f"{self.root}/_catalog/*.json")
        catalog = self._read_catalog(latest_catalog_file) if latest_catalog_file else {}
        self._version: int = catalog.get("version", 0)
        self._tables: dict[str, dict[str, Any]] = catalog.get("tables", {})
        self._notes: dict[str, Any] = catalog.get("notes", {})

    def __enter__(self) -> Store:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self.commit()

    def has(self, name: str) -> bool:
        return name in self._tables

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value recorded by `annotate` or an earlier `commit`."""
        return self._notes.get(key, default)

    def annotate(self, notes: Mapping[str, Any]) -> None:
        """Stage metadata values for the next commit."""
        self._changed = True
        self._notes.update(notes)

    def snapshot(self) -> Store:
        """Return a point-in-time view for reading, unaffected by later writes to this store."""
        snapshot = copy.copy(self)
        snapshot._tables, snapshot._notes, snapshot._observed = (
            dict(self._tables),
            dict(self._notes),
            {},
        )
        return snapshot

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's current data folders, for tools that read its files directly."""
        if not self.has(name):
            raise LookupError(f"{self.root} has no table {name}")
        folders_by_label = self._tables[name]["folders"]
        if partitions is not None and _UNPARTITIONED_LABEL in folders_by_label:
            raise ValueError(f"{name} is not divided into partitions")
        selected_labels = [
            label
            for label in folders_by_label
            if partitions is None or _partition_from_label(label) in partitions
        ]
        return [f"{self.root}/{folders_by_label[label]}" for label in selected_labels]

    def partitions(self, name: str) -> list[str]:
        """Return a table's partition labels from the catalog, without reading any data."""
        if not self.has(name):
            raise LookupError(f"{self.root} has no table {name}")
        return sorted(set(map(_partition_from_label, self._tables[name]["folders"])))

    def columns(self, name: str) -> list[str]:
        """Return a table's column names from the catalog, without reading any data."""
        return StructType.fromJson(self._tables[name]["schema"]).names

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions, including this store's uncommitted writes."""
        folders = self.folders(name, partitions)
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        if not folders:
            return create_local_df(self.spark, [], schema)
        if table.get("buckets"):
            return read_buckets(self.spark, *folders, schema, table["buckets"])
        return self.spark.read.load(
            folders, table["format"], schema, **table["options"]
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition: Column | None = None,
        gather: bool = False,
        order: Sequence[Column | str] = (),
        options: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite a table and return it read back from storage.

        Args:
            partition: Expression for each row's partition label, made of letters, digits, hyphens and underscores.
            gather: Whether to rebalance by partition before writing, to avoid one file per task and partition.
                Spark still splits a large partition across several tasks.
            order: Sort columns for each file in a partition.
            options: Parquet writer options.
        """
        self._register(
            name,
            df.schema,
            self._write_parquet(name, df, partition, gather, order, options),
        )
        return self.read(name)

    def write_by_ticker(
        self, name: str, df: DataFrame, n_buckets: int | None
    ) -> DataFrame:
        """Overwrite a table with ticker and date columns and read it back. Buckets by ticker if `n_buckets` is set."""
        if not n_buckets:
            return self.write(name, df)
        folder = self._new_folder(name)
        with self._observing(name, repartition_by_ticker(df, n_buckets)) as observed_df:
            write_buckets(observed_df, f"{self.root}/{folder}", n_buckets)
        self._made.add(folder)
        self._register(name, df.schema, {_UNPARTITIONED_LABEL: folder})
        self._tables[name]["buckets"] = n_buckets
        return self.read(name)

    def watch(self, name: str, metrics_fn: MetricsFn) -> None:
        """Register metrics to observe during a table's next overwrite, so that `measure` can skip the scan."""
        self._watchers.setdefault(name, []).append(metrics_fn)

    def measure(self, name: str, metrics_fn: MetricsFn) -> dict[str, Any]:
        """Return a table's metrics, using the values observed when this instance wrote it or else a scan."""
        table = self.read(name)
        metric_exprs = metrics_fn(table)
        observed = self._observed.get(name, {})
        if metric_exprs.keys() <= observed.keys():
            return {key: observed[key] for key in metric_exprs}
        return dict(
            zip(metric_exprs, table.agg(*metric_exprs.values()).first(), strict=True)
        )

    def write_all(self, frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel and return them read back from storage."""
        written_dfs = run_in_parallel(
            self.spark, *[partial(self.write, name, df) for name, df in frames.items()]
        )
        return dict(zip(frames, written_dfs, strict=True))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition: Column,
        labels: Collection[str],
        gather: bool = False,
        order: Sequence[Column | str] = (),
        options: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Drop the partitions in `labels`, append the rows of `df` to their partitions, and read those rows back.

        No other file is touched, unless a partition now exceeds `MAX_FOLDERS`. Its smallest folders are then compacted.
        """
        table = self._tables.get(name, {"folders": {}})
        if table.get("buckets"):
            raise ValueError(
                f"{name} is stored in buckets, and can only be replaced whole"
            )
        self._watchers.pop(name, None)
        retained = {
            label: folder
            for label, folder in table["folders"].items()
            if _partition_from_label(label) not in labels
        }
        added = self._write_parquet(name, df, partition, gather, order, options)
        folders = _merge_appended_folders(retained, added)
        if small_folders := [folders.pop(label) for label in self._to_compact(folders)]:
            compacted = self._write_parquet(
                name,
                self._read_parquet(small_folders, df.schema),
                partition,
                True,
                order,
                options,
            )
            folders = _merge_appended_folders(folders, compacted)
        self._register(name, df.schema, folders)
        return self._read_parquet(added.values(), df.schema)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition: Column | None = None,
        gather: bool = False,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and read them back. See `replace_partitions`."""
        # Default to a constant partition so that an empty append adds no folder to the catalog.
        partition = lit("appended") if partition is None else partition
        return self.replace_partitions(name, df, partition, (), gather, order)

    def write_lines(self, name: str, lines: DataFrame) -> DataFrame:
        """Overwrite a text table with the single string column of `lines`."""
        folder = self._new_folder(name)
        lines.write.text(f"{self.root}/{folder}")
        self._register(name, lines.schema, {_UNPARTITIONED_LABEL: folder}, "text")
        return self.read(name)

    def write_document(
        self, name: str, document: Mapping[str, Any], schema: StructType
    ) -> DataFrame:
        """Overwrite a JSON document and read it back as a single row with `schema`."""
        folder = self._new_folder(name)
        text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
        self._files.create_text(
            f"{self.root}/{folder}/{name.rpartition('/')[2]}.json", text
        )
        self._register(
            name, schema, {_UNPARTITIONED_LABEL: folder}, "json", multiLine="true"
        )
        return self.read(name)

    def drop(self, *names: str) -> None:
        """Remove tables from the catalog if they exist. Their data files are not deleted."""
        for name in names:
            self._changed |= self._tables.pop(name, None) is not None

    def commit(self, notes: Mapping[str, Any] | None = None) -> None:
        """Atomically publish all pending writes and `notes`. Fails if another job has committed in the meantime."""
        if not (self._changed or notes):
            return
        self._notes.update(notes or {})
        catalog = {
            "layout": _LAYOUT_VERSION,
            "version": self._version + 1,
            "tables": self._tables,
            "notes": self._notes,
        }
        self._files.create_text(
            f"{self.root}/_catalog/{self._version + 1:010d}.json", json.dumps(catalog)
        )
        self._version += 1
        self._changed = False

    def discard_replaced(self) -> None:
        """Delete the folders that this instance wrote and has since replaced. Call only after a commit.

        Versions written by other runs are never deleted; they are left to the storage retention policy.
        """
        current_folders = {
            folder
            for table in self._tables.values()
            for folder in table["folders"].values()
        }
        for folder in self._made - current_folders:
            self._files.remove(f"{self.root}/{folder}")
        self._made &= current_folders

    def unused_folders(self) -> list[str]:
        """Return the folders referenced by earlier commits but not the latest, for use by retention policies."""

        def get_referenced_folders(tables: Mapping[str, Any]) -> set[str]:
            return {
                f"{self.root}/{folder}"
                for table in tables.values()
                for folder in table["folders"].values()
            }

        catalogs = map(
            self._read_catalog, self._files.names(f"{self.root}/_catalog/*.json")
        )
        unreferenced = set().union(
            *[get_referenced_folders(catalog["tables"]) for catalog in catalogs]
        ) - get_referenced_folders(self._tables)
        return sorted(filter(self._files.exists, unreferenced))

    def _read_catalog(self, name: str) -> dict[str, Any]:
        catalog = json.loads(self._files.read_text(f"{self.root}/_catalog/{name}"))
        if catalog.get("layout") != _LAYOUT_VERSION:
            raise ValueError(
                f"{self.root} has its tables divided as an earlier release did; build into a new folder"
            )
        return catalog

    def _new_folder(self, name: str) -> str:
        return f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def _to_compact(self, folders: Mapping[str, str]) -> list[str]:
        """Return the labels of the folders to compact in each partition that exceeds `MAX_FOLDERS`.

        Selects the largest folder that is no bigger than all smaller ones combined, plus those smaller ones, and
        always at least two. This bounds write amplification: a row typically moves to a folder twice as large each
        time, so it is rewritten only a few times in total.
        """
        selected_labels = []
        for _, labels in groupby(
            sorted(folders, key=_partition_from_label), _partition_from_label
        ):
            if len(labels := list(labels)) > MAX_FOLDERS:
                candidates = sorted(
                    (self._files.size(f"{self.root}/{folders[label]}"), label)
                    for label in labels
                )
                while len(candidates) > 2 and candidates[-1][0] > sum(
                    size for size, _ in candidates[:-1]
                ):
                    candidates.pop()
                selected_labels += [label for _, label in candidates]
        return selected_labels

    def _read_parquet(self, folders: Collection[str], schema: StructType) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    @contextmanager
    def _observing(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Yield `df` with the metrics registered by `watch` attached, and record their values on exit.

        No shuffle may follow, because Spark counts each task exactly once only in a job's final stage.
        """
        self._observed.pop(name, None)
        data_df = df.drop(_PARTITION_COLUMN)
        metric_exprs = {
            key: expr
            for metrics_fn in self._watchers.pop(name, [])
            for key, expr in metrics_fn(data_df).items()
        }
        observation = Observation()
        aliased_exprs = [
            expr.alias(f"m{i}") for i, expr in enumerate(metric_exprs.values())
        ]
        yield df.observe(observation, *aliased_exprs) if metric_exprs else df
        if metric_exprs and (observed := _get_observed_metrics(observation)):
            self._observed[name] = {
                key: observed[f"m{i}"] for i, key in enumerate(metric_exprs)
            }

    def _write_parquet(
        self,
        name: str,
        df: DataFrame,
        partition: Column | None,
        gather: bool,
        order: Sequence[Column | str] = (),
        options: Mapping[str, Any] | None = None,
    ) -> dict[str, str]:
        folder = self._new_folder(name)
        if df.isLocal():
            # A small local DataFrame, such as fitted parameters, would otherwise be written as one file per core.
            df = df.coalesce(1)
        if partition is None:
            with self._observing(name, df) as output_df:
                parquet_writer(output_df).options(**options or {}).save(
                    f"{self.root}/{folder}"
                )
            written_folders = {_UNPARTITIONED_LABEL: folder}
        else:
            with_partition = df.withColumn(_PARTITION_COLUMN, partition)
            with self._observing(
                name,
                (
                    with_partition.hint("rebalance", _PARTITION_COLUMN)
                    if gather
                    else with_partition
                ),
            ) as output_df:
                output_df = (
                    output_df.sortWithinPartitions(_PARTITION_COLUMN, *order)
                    if order
                    else output_df
                )
                parquet_writer(output_df).options(**options or {}).partitionBy(
                    _PARTITION_COLUMN
                ).save(f"{self.root}/{folder}")
            partition_folders = self._files.names(
                f"{self.root}/{folder}/{_PARTITION_COLUMN}=*"
            )
            written_folders = {
                subfolder.partition("=")[2]: f"{folder}/{subfolder}"
                for subfolder in partition_folders
            }
        self._made.update(written_folders.values())
        return written_folders

    def _register(
        self,
        name: str,
        schema: StructType,
        folders: dict[str, str],
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        self._changed = True
        self._tables[name] = {
            "format": file_format,
            "options": options,
            "schema": schema.jsonValue(),
            "folders": folders,
        }


def _partition_from_label(label: str) -> str:
    return label.partition(_APPEND_SEPARATOR)[0]


def _merge_appended_folders(
    folders: Mapping[str, str], added: Mapping[str, str]
) -> dict[str, str]:
    suffix = f"{_APPEND_SEPARATOR}{uuid.uuid4().hex}"
    return {
        **folders,
        **{
            label + suffix if label in folders else label: folder
            for label, folder in added.items()
        },
    }


def _get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict on timeout. A busy driver may drop the event that delivers them."""
    metrics: dict[str, Any] = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(_OBSERVATION_TIMEOUT_SECONDS)
    return metrics
