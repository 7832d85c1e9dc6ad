"""Near-duplicate detection using SimHash fingerprints, pigeonring filtering and connected components."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from panelmill.llm.blocks import (
    NOT_SPACE,
    count_bits,
    map_text_blocks,
    concat_ranges,
    split_words,
)
from panelmill.llm.columns import document_key
from panelmill.llm.components import connected_components
from panelmill.llm.joins import broadcast_if_small, lookup_join
from panelmill.llm.pigeonring import find_spanning_edges
from panelmill.storage.scratch import materialize

HASH_SEED = 42


def simhash_fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle is counted. A text with
    fewer than `shingle_words` words forms a single shingle. Null texts and texts with no words have fingerprint zero.
    """
    return map_text_blocks(text, partial(_compute_fingerprints, shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Fingerprints are deduplicated before the search, so any number of exact duplicates adds only one row to it. Long
    texts are not truncated: every shingle is used. Empty input produces no rows.

    Returns:
        One row per input row, including duplicates: (doc_id, fingerprint, component_id), where `component_id` is the
        minimum id in the group. Null and empty texts have fingerprint zero and are linked like any other text. Rows
        with a null id are grouped too, but `component_id` is null only if every id in the group is null.
    """
    groups_df = _assign_canonical_keys(docs, shingle_words, max_distance)
    return groups_df.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, preserving all columns.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by row content, and identical rows
    are deduplicated.
    """
    key_counts_df = (
        _assign_canonical_keys(docs, shingle_words, max_distance)
        .groupBy("key", "leader")
        .count()
    )
    duplicate_keys_df = materialize(
        key_counts_df.where("key != leader OR count > 1").selectExpr(
            "key", "key = leader AS leads"
        )
    )
    keyed_df = docs.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df.select("key")), "key", "anti"
    )

    tied_keys_df = duplicate_keys_df.where("leads").select("key")
    if not tied_keys_df.isEmpty():
        tied_rows_df = keyed_df.join(broadcast_if_small(tied_keys_df), "key", "semi")
        deduplicated_df = deduplicated_df.union(
            tied_rows_df.groupBy("key").agg(min_by("row", col("row").cast("string")))
        )
    return deduplicated_df.select("row.*")


def _assign_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (key, fingerprint, leader) per row, where `leader` is the canonical (minimum) key of the row's group."""
    fingerprint = simhash_fingerprint(col("text"), shingle_words)
    fingerprints_df = materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("n")
        )
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "label")

    # Most documents have no exact or near duplicates. They are their own canonical row and skip the remaining steps.
    duplicates_df = lookup_join(
        distinct_df, components_df, "fingerprint", "first"
    ).where("n > 1 OR label IS NOT NULL")
    duplicates_df = duplicates_df.withColumn("label", coalesce("label", "fingerprint"))
    canonical_df = lookup_join(
        duplicates_df,
        duplicates_df.groupBy("label").agg(F.min("first").alias("leader")),
        "label",
        "fingerprint",
    )
    joined_df = lookup_join(
        fingerprints_df,
        canonical_df.select("fingerprint", "leader"),
        "fingerprint",
        "key",
    )
    return joined_df.withColumn("leader", coalesce("leader", "key"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_ids = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)

    data, offsets = words.spaced()
    spans = zip(
        offsets[shingle_starts].tolist(),
        (
            offsets[shingle_starts + np.minimum(n_words, shingle_words)[text_ids]] - 1
        ).tolist(),
    )
    data, hash_fn = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(data[start:end], HASH_SEED) for start, end in spans], "<u8"
    )

    bit_counts = np.hstack(
        [
            count_bits(byte_lane, text_ids, len(texts))
            for byte_lane in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )
