"""Join strategies for tables that grow with the corpus and whose join keys may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

from panelmill.storage.scratch import materialize

# The lookup tables have only a few fixed-width columns, so this many rows take at most some tens of megabytes.
BROADCAST_ROWS = 200_000
NUM_SALTS = 1024
HOT_KEYS = 16_384
# Size of the `prefiltered_join` Bloom filter in 64-bit words, and the number of bits each key sets within its word.
FILTER_WORDS, FILTER_BITS = 1 << 20, 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and count a narrow table, adding a broadcast hint if it has at most `BROADCAST_ROWS` rows."""
    df = materialize(df)
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left join to a narrow lookup table with one row per key, without sending all rows of a hot key to one task.

    Broadcasts the lookup table if it is small, and falls back to `salted_join` otherwise.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, "left")
    return salted_join(rows, lookup_df, key, salt_by, "left")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join on `key` salted with a hash of `salt_by`, replicating lookup rows only for the salts that occur.

    `rows` is read twice.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)))
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def hot_key_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join to a large, narrow lookup table with one row per key. `rows` is read three times.

    Lookup rows for the `HOT_KEYS` most frequent keys are broadcast. Only the remaining rows are shuffled, and none of
    their keys can account for more than 1 / `HOT_KEYS` of all rows.
    """
    key_counts = rows.groupBy(F.hash(key).alias("_hot")).count()
    hot_hashes = broadcast(
        materialize(key_counts.orderBy(desc("count")).limit(HOT_KEYS).select("_hot"))
    )
    is_hot = F.hash(key) == col("_hot")
    hot_joined_df = rows.join(
        broadcast(lookup_df.join(hot_hashes, is_hot, "semi")), key
    )
    return hot_joined_df.union(
        rows.join(hot_hashes, is_hot, "anti").join(lookup_df, key)
    )


def prefiltered_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Inner join a very large DataFrame to a narrow lookup table that few of its rows match. `rows` is read once.

    Broadcasts the lookup table if it is small. Otherwise, only the rows that pass the Bloom filter in `screen` are
    shuffled, using `salted_join`.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= broadcast_rows:
        return rows.join(broadcast(lookup_df), key)
    return salted_join(
        materialize(screen(rows, lookup_df, key)), lookup_df, key, salt_by
    )


def screen(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in the lookup table, plus a few false positives, without shuffling `rows`.

    Builds a blocked Bloom filter over the lookup keys. It has at most `FILTER_WORDS` rows, so it can be broadcast.
    """
    word_index = pmod(xxhash64(key), lit(FILTER_WORDS))
    bit_positions = [
        f"int(shiftright(xxhash64(`{key}`), {58 - 6 * i}) & 63)"
        for i in range(FILTER_BITS)
    ]
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (bitmask.bitwiseAND(expr("~_bits")) == 0),
        "semi",
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_labelled: int
) -> DataFrame:
    """Sample up to `max_labelled` labelled ids by hash and return their documents as (doc_id, text, label).

    Label rows with a null label or id are dropped. If an id has several labels, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", col(label).cast("int").alias("label")
    ).dropna()
    shuffled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    return docs.select("doc_id", "text").join(
        broadcast(shuffled_labels.limit(max_labelled)), "doc_id"
    )
