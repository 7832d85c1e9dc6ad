"""Join helpers for ticker and company lookup tables. These grow with the data, so they are counted before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from panelmill.storage.scratch import materialize

BROADCAST_ROWS = 1_000_000
BLOOM_FILTER_WORDS = 1 << 20


def broadcast_if_small(lookup_df: DataFrame, row_weight: int = 1) -> DataFrame:
    """Add a broadcast hint if `lookup_df` is small enough. Each row counts as `row_weight` narrow rows."""
    return (
        broadcast(lookup_df)
        if lookup_df.count() * row_weight <= BROADCAST_ROWS
        else lookup_df
    )


def join_for_reuse(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join `rows` with `lookup_df` so that the result can be reused without repeating a shuffle.

    A small `lookup_df` is broadcast on each use. For a large one, a sort-merge join runs once and is materialized.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key)
    return materialize(rows.join(lookup_df.hint("merge"), key))


def bloom_prefilter(
    rows: DataFrame, key: Column, keys_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep rows whose `key` is in the single-column `keys_df`, plus some false positives, without shuffling `rows`.

    The keys are hashed into a Bloom filter of at most `BLOOM_FILTER_WORDS` rows, regardless of key count. Rows with
    the same key are all kept or all dropped. Use this to reduce the input to a shuffle, and follow it with an exact
    join. With `how="anti"`, it returns the exact complement.
    """

    def word_index_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        mask = call_function(
            "shiftleft", lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(hashed, 6), lit(BLOOM_FILTER_WORDS)), mask

    word_index, mask = word_index_and_mask(col(*keys_df.columns))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = word_index_and_mask(key)
    return rows.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        how,
    )
