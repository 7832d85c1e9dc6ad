"""Upserts into stored tables.

Tables are partitioned by month by default. New keys are appended, and a partition is rewritten only if one of its
existing rows is updated or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from panelmill.operators.joins import bloom_prefilter
from panelmill.storage.scratch import materialize
from panelmill.storage.store import Store

# Up to this many source keys are broadcast; above it, a Bloom filter is used. Both avoid shuffling unaffected rows.
BROADCAST_KEYS = 1_000_000

# Takes a key's existing and incoming values as two structs, the first of which is null for a new key, and returns the
# struct to store. A null result deletes the key. For example, `F.greatest` compares the structs field by field.
ConflictResolver = Callable[[Column, Column], Column]


class UpsertResult(NamedTuple):
    """The rows that an upsert `removed` and `added`. An updated key appears in both."""

    removed: DataFrame
    added: DataFrame


def month_partition(date_column: str = "date") -> Column:
    """Return the monthly partition expression: the date truncated to its month, such as 2024-05-01."""
    return trunc(date_column, "month")


def write_partitioned(
    store: Store, name: str, rows: DataFrame, partition: Column | None = None
) -> DataFrame:
    """Overwrite a table, partitioned for `upsert`: by month, unless another `partition` is given."""
    partition = month_partition() if partition is None else partition
    return store.write(name, rows, partition, gather=True)


def upsert(
    store: Store,
    name: str,
    source_df: DataFrame,
    keys: Sequence[str],
    resolver: ConflictResolver,
    partition: Column | None = None,
) -> UpsertResult:
    """Merge `source_df`, which must have one row per key, into a table, creating the table if needed.

    `partition` must be derived from the keys and match the table's partitioning. It defaults to the month of `date`.
    """
    keys, partition = list(keys), month_partition() if partition is None else partition
    value_struct = struct(
        *[column for column in source_df.columns if column not in keys]
        or [lit(True).alias("present")]
    )

    def resolve_changes(pairs: DataFrame) -> DataFrame:
        # Exploding a single-element array keeps Spark from evaluating `resolver` again for the filter.
        resolved = pairs.select(
            *keys, "old", explode(array(resolver(col("old"), col("new")))).alias("new")
        )
        return resolved.where("old IS DISTINCT FROM new")

    def extract_rows(changes_df: DataFrame, side: str) -> DataFrame:
        return (
            changes_df.where(isnotnull(side))
            .select(*keys, f"{side}.*")
            .select(source_df.columns)
        )

    if not store.has(name):
        pairs = source_df.select(
            *keys,
            when(lit(False), value_struct).alias("old"),
            value_struct.alias("new"),
        )
        created = write_partitioned(
            store, name, extract_rows(resolve_changes(pairs), "new"), partition
        )
        return UpsertResult(created.limit(0), created)

    incoming = materialize(source_df.select(*keys, value_struct.alias("new")))
    counts_by_partition = dict(
        incoming.groupBy(partition.cast("string")).count().collect()
    )
    use_broadcast = sum(counts_by_partition.values()) <= BROADCAST_KEYS
    target_df = store.read(name, counts_by_partition)
    if use_broadcast:
        existing = target_df.join(broadcast(incoming.select(keys)), keys, "semi")
    else:
        # Batches cover consecutive days, so hashing the partition instead of the date greatly shrinks the Bloom filter.
        bloom_key = xxhash64(partition, *[key for key in keys if key != "date"])
        incoming_hashes = materialize(
            incoming.select(bloom_key.alias("run")).distinct()
        )
        existing = bloom_prefilter(target_df, bloom_key, incoming_hashes)
    changes = materialize(
        resolve_changes(
            incoming.join(
                existing.select(*keys, value_struct.alias("old")), keys, "left"
            )
        )
    )
    removed = extract_rows(changes, "old")
    added = extract_rows(changes, "new")

    partitions_to_rewrite = [
        label
        for (label,) in removed.select(partition.cast("string")).distinct().collect()
    ]
    target_df = store.read(name, partitions_to_rewrite)
    removed_keys = removed.select(keys)
    if use_broadcast:
        rows = target_df.join(broadcast(removed_keys), keys, "anti").unionByName(added)
    else:
        merged_candidates = (
            bloom_prefilter(target_df, bloom_key, incoming_hashes)
            .join(removed_keys, keys, "anti")
            .unionByName(added)
        )
        merged_candidates = (
            merged_candidates.withColumn("_label", partition)
            .hint("rebalance", "_label")
            .drop("_label")
        )
        # Rows that miss the Bloom filter are copied to the new files without a shuffle.
        rows = bloom_prefilter(
            target_df, bloom_key, incoming_hashes, "anti"
        ).unionByName(merged_candidates)
    store.replace_partitions(
        name,
        rows.select(store.columns(name)),
        partition,
        partitions_to_rewrite,
        gather=use_broadcast,
    )
    return UpsertResult(removed, added)


def insert_if_absent(
    store: Store, name: str, rows: DataFrame, partition: Column | None = None
) -> DataFrame:
    """Insert and return the `rows` that are not in the table yet. All columns form the key; `rows` must be distinct."""
    return upsert(store, name, rows, rows.columns, coalesce, partition).added


def overwrite_or_delete(value: str) -> ConflictResolver:
    """Return a resolver that overwrites the existing row, or deletes it if the incoming `value` column is null."""
    return lambda _, new: when(new[value].isNotNull(), new)
