"""Side inputs: tables that every task reads in full and that may be too large to serialize with the task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from panelmill.storage.filesystem import FileSystem
from panelmill.storage.scratch import new_scratch_folder

Part = TypeVar("Part")


class SideInput(Generic[Part]):
    """A table split into size-bounded partitions. Iterating yields the result of `prepare` for each partition.

    A single partition is serialized with the tasks. Multiple partitions are never collected to the driver: they are
    written to shared scratch storage, and the tasks read them with PyArrow.

    Args:
        rows: Must have a `part` column with values in [0, `n_parts`).
    """

    def __init__(
        self, rows: DataFrame, n_parts: int, prepare: Callable[[pa.Table], Part]
    ) -> None:
        self.n_parts = n_parts
        self._prepare = prepare
        self._folders: dict[str, str] = {}
        self._at_hand = prepare(
            (rows if n_parts == 1 else rows.limit(0)).drop("part").toArrow()
        )
        if n_parts > 1:
            scratch_dir = new_scratch_folder(rows.sparkSession)
            rows.repartition("part").write.partitionBy("part").parquet(scratch_dir)
            fs = FileSystem(rows.sparkSession, scratch_dir)
            uri = quote(fs.qualified(scratch_dir).replace("s3a:", "s3:", 1), safe="/:@")
            self._folders = {
                name: f"{uri}/{name}" for name in fs.names(f"{scratch_dir}/part=*")
            }

    def __iter__(self) -> Iterator[Part]:
        for partition_id in range(self.n_parts):
            partition_uri = self._folders.get(f"part={partition_id}")
            yield (
                self._prepare(pq.read_table(partition_uri, partitioning=None))
                if partition_uri
                else self._at_hand
            )
