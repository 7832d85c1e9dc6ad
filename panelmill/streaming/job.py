"""Run a streaming job against a store with exactly-once semantics.

Vendors restate figures years later, so late data is unbounded and no watermark could safely evict a key's state. The
jobs therefore keep their state in stored tables, and each micro-batch is merged into the partitions it affects.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelmill.storage.filesystem import FileSystem
from panelmill.storage.scratch import create_local_df
from panelmill.storage.store import Store


class CheckpointMismatchError(Exception):
    """A stream's checkpoint does not match its stored tables, so resuming would lose or duplicate rows."""

    def __init__(self, table: str, reason: str) -> None:
        super().__init__(
            f"{table}: {reason}. Restore the two together, or start again in a new output folder."
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that merges its micro-batches into a store.

    Attributes:
        table: Name of the output table.
        stream: The parsed input stream.
        merge: Applies a micro-batch to the output table and any state tables, without committing.
    """

    table: str
    stream: DataFrame
    merge: Callable[[DataFrame, Store], None]

    def start(self, output: str, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from any checkpoint in `output`. Without an `interval`, stop once caught up.

        Raises:
            CheckpointMismatchError: If the checkpoint is missing, belongs to another stream, or is older than the
                stored tables.
        """
        store = Store(self.stream.sparkSession, output)
        self._verify_checkpoint(store)
        writer = self.stream.writeStream.foreachBatch(
            lambda batch, batch_id: self.apply(batch, batch_id, store)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self._checkpoint(store)).start()

    def apply(self, batch: DataFrame, batch_id: int, store: Store) -> None:
        """Merge a micro-batch idempotently. The batch id is committed with the changes, so replays are skipped."""
        last_batch_id = store.note(self.table, -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise CheckpointMismatchError(
                self.table,
                f"the checkpoint is at batch {batch_id}, the store awaits {last_batch_id + 1}",
            )
        store.discard_replaced()
        self.merge(batch, store)
        store.commit(
            {self.table: batch_id, f"{self.table}:stream": self._stream_id(store)}
        )

    def catch_up(self, output: str | None = None) -> DataFrame:
        """Process all available input and return the output table."""
        spark = self.stream.sparkSession
        root = Store(spark, output).root
        self.start(root).awaitTermination()
        store = Store(spark, root)
        if not store.has(self.table):
            self.merge(create_local_df(spark, [], self.stream.schema), store)
            store.commit()
        return store.read(self.table)

    def _checkpoint(self, store: Store) -> str:
        return f"{store.root}/_streams/{self.table}"

    def _stream_id(self, store: Store) -> str:
        """Return the query id that Spark assigned when it created the checkpoint."""
        return json.loads(
            FileSystem(store.spark, store.root).read_text(
                f"{self._checkpoint(store)}/metadata"
            )
        )["id"]

    def _verify_checkpoint(self, store: Store) -> None:
        """Check that the checkpoint matches the store, since batch ids restart from 0 in a new checkpoint."""
        last_batch_id = store.note(self.table)
        stream_id = store.note(f"{self.table}:stream")
        if last_batch_id is None:
            return
        if not FileSystem(store.spark, store.root).exists(
            f"{self._checkpoint(store)}/offsets/{last_batch_id}"
        ):
            raise CheckpointMismatchError(
                self.table,
                f"the checkpoint has no record of batch {last_batch_id}, which is stored",
            )
        if stream_id != self._stream_id(store):
            raise CheckpointMismatchError(
                self.table,
                "the checkpoint is not that of the stream that wrote the table",
            )
