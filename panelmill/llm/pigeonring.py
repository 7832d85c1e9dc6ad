"""Exact Hamming-distance search over 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of m = distance + 1 segments. If two fingerprints differ in at most `distance` bits,
there is a starting segment from which every chain of l consecutive segments contains at most l * distance / m of the
differing bits. For l = 1 that threshold is zero, so fingerprints are bucketed by segment and segment value. The longer
chains then prune the candidate pairs in each bucket before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from panelmill.llm.components import connected_components, union_sets
from panelmill.llm.joins import lookup_join
from panelmill.storage.scratch import materialize

_MEMBER_COLUMNS = ("bucket", "fingerprint", "label", "start")


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, bucket_rows: int = 8192
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all distinct fingerprint pairs within `max_distance`.

    A bucket yields fewer edges than it has members, regardless of how many of its pairs match. Buckets with more than
    `bucket_rows` members are split recursively on the bits that still vary, which loses no matches. Bucket keys
    therefore cover more bits for larger corpora and around near-duplicate clusters, keeping every group bounded.

    Before each split, the edges found so far are contracted and every member is labelled with its component's
    representative fingerprint. From then on only members with different labels are compared, and oversized buckets
    with a single label are dropped. A dense cluster thus costs about one edge per member.
    """
    if max_distance < 0 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and bucket_rows must be at least 2 ** max_distance"
        )
    segment_masks = array(
        *[
            lit(int(mask)).cast("long")
            for mask in _build_segment_masks(max_distance).view(np.int64)
        ]
    )
    members_df = fingerprints_df.select(
        "fingerprint", posexplode(segment_masks).alias("start", "mask")
    )
    members_df = members_df.select(
        "fingerprint",
        col("fingerprint").alias("label"),
        "start",
        _bucket_key(col("start")),
    )

    edge_dfs = []
    while not (
        oversized_df := _find_oversized_buckets(members_df, max_distance, bucket_rows)
    ).isEmpty():
        members_df = materialize(
            lookup_join(members_df, oversized_df, "bucket", "fingerprint").where(
                "united IS NOT TRUE"
            )
        )
        components_df = materialize(
            connected_components(
                _find_bucket_edges(
                    members_df.withColumn("bucket", _sub_bucket_key()), max_distance
                )
            )
        )
        edge_dfs.append(components_df.where("node != label").toDF("a", "b"))
        members_df = lookup_join(
            members_df.where("masks IS NOT NULL"),
            components_df.toDF("label", "merged"),
            "label",
            "fingerprint",
        )
        members_df = members_df.withColumns(
            {"label": coalesce("merged", "label"), "mask": explode("masks")}
        )
        members_df = members_df.select(
            "fingerprint", "label", "start", _bucket_key(col("bucket"))
        )
    return reduce(
        DataFrame.unionByName, edge_dfs, _find_bucket_edges(members_df, max_distance)
    )


def build_chain_masks(max_distance: int) -> list[tuple[np.ndarray, int]]:
    """Return (bit masks by starting segment, distance threshold) for each chain length, from 1 to the full ring."""
    segments = _build_segment_masks(max_distance)
    masks = np.bitwise_or.accumulate(
        [np.roll(segments, -shift) for shift in range(len(segments))]
    )
    return [
        (mask, length * max_distance // len(segments))
        for length, mask in enumerate(masks, 1)
    ]


def _build_segment_masks(max_distance: int) -> np.ndarray:
    bounds = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    return np.array(
        [(1 << high) - (1 << low) for low, high in pairwise(bounds)], np.uint64
    )


def _bucket_key(parent_key: Column) -> Column:
    return xxhash64(parent_key, "mask", expr("fingerprint & mask")).alias("bucket")


def _sub_bucket_key() -> Column:
    """Salt oversized buckets into bounded sub-buckets, leaving the keys of small buckets unchanged.

    Searching the sub-buckets finds most of a cluster's edges cheaply.
    """
    salt = pmod(xxhash64("bucket", "fingerprint"), "n_pieces")
    salted_key = xxhash64("bucket", expr("fingerprint & masks[0]"), salt)
    return when(isnull("masks"), col("bucket")).otherwise(salted_key)


def _find_oversized_buckets(
    members_df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return (bucket, masks, n_pieces, united) for each bucket with more than `bucket_rows` members.

    `masks` splits the bucket's varying bits into `max_distance + 1` groups, so any matching pair agrees on at least
    one group. `united` is true if all members have the same label.
    """
    varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying")
    has_single_label = (F.min("label") == F.max("label")).alias("united")
    n_sub_buckets = ceil(count("*") / bucket_rows).alias("n_pieces")
    oversized_df = (
        members_df.groupBy("bucket")
        .agg(n_sub_buckets, varying_bits, has_single_label)
        .where("n_pieces > 1")
    )
    masks_sql = f"""transform(sequence(0, {max_distance}), part -> aggregate(
        filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1), (bit, n) -> n % {max_distance + 1} = part),
        0L, (mask, bit) -> mask | shiftleft(1L, bit)))"""
    return materialize(
        oversized_df.select(
            "bucket", expr(masks_sql).alias("masks"), "n_pieces", "united"
        )
    )


def _find_bucket_edges(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) connecting the labels of members that share a bucket and are within `max_distance`."""
    # This stage is CPU-heavy on little data, so set the partition count explicitly to stop AQE coalescing by size.
    n_partitions = int(members_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = (
        members_df.select(*_MEMBER_COLUMNS)
        .repartition(n_partitions, "bucket")
        .sortWithinPartitions("bucket", "label")
    )
    return partitioned_df.mapInArrow(
        partial(_link_buckets, max_distance), "a long, b long"
    )


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for batches sorted by bucket, buffering each batch's last bucket as it may continue in the next."""
    buffered = []
    for batch in batches:
        members = pa.concat_batches([*buffered, batch])
        buckets = members["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        buffered = [members[last_bucket_start:]]
        yield _build_spanning_forest(members[:last_bucket_start], max_distance)
    for members in buffered:
        yield _build_spanning_forest(members, max_distance)


def _build_spanning_forest(
    members: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest over the labels. `members` must hold complete buckets, sorted by bucket and label."""
    order, candidates = _order_by_label_frequency(
        members["bucket"].to_numpy(), members["label"].to_numpy()
    )
    buckets, fingerprints, labels, starts = (
        members[name].to_numpy()[order] for name in _MEMBER_COLUMNS
    )
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    chain_filters = [
        (masks[starts], threshold)
        for masks, threshold in build_chain_masks(max_distance)[1:-1]
    ]
    nodes, node_indices = np.unique(labels, return_inverse=True)

    roots = np.arange(len(nodes))
    rows = np.arange(len(members))
    # Each iteration compares every member with one candidate, then advances to the next candidate in the same bucket.
    while (in_bucket := candidates < bucket_ends[rows]).any():
        rows = rows[in_bucket]
        candidates = candidates[in_bucket]
        left = rows
        right = candidates
        diff_bits = bits[rows] ^ bits[candidates]
        for masks, threshold in chain_filters:
            viable = np.flatnonzero(
                np.bitwise_count(diff_bits & masks[left]) <= threshold
            )
            left = left[viable]
            right = right[viable]
            diff_bits = diff_bits[viable]
        is_match = np.bitwise_count(diff_bits) <= max_distance
        roots = union_sets(
            roots, node_indices[left[is_match]], node_indices[right[is_match]]
        )
        candidates += 1
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _order_by_label_frequency(
    buckets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order with each bucket's most frequent label first, and the end of each member's label run in it.

    A bucket then needs only as many iterations as it has members outside its most frequent label.
    """
    is_run_start = (buckets != np.roll(buckets, 1)) | (labels != np.roll(labels, 1))
    run_ids = np.cumsum(is_run_start)
    order = np.lexsort((-np.bincount(run_ids)[run_ids], buckets))
    run_ends = np.flatnonzero(np.diff(run_ids[order], append=-1)) + 1
    return order, np.repeat(run_ends, np.diff(run_ends, prepend=0))
