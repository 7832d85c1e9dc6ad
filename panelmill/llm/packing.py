"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling").
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from panelmill.llm.blocks import iter_block_slices
from panelmill.llm.columns import text_or_empty
from panelmill.llm.joins import broadcast_if_small
from panelmill.llm.tokenizer import BlockTokenizer

_TOKENIZED_BYTES = 6 << 20
_SEQUENCES_PER_SHARD = 1 << 32
_CHUNK_SCHEMA = "start long, length long, doc_tokens long, token_ids binary, sequence_id long, offset long"


class _Chunk(NamedTuple):
    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


class OpenWindows:
    """Windows bucketed by remaining capacity, indexed by a segment tree that counts the windows in each range."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, remaining: int) -> None:
        self._windows[remaining].append(window)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting window for `length` and return (window, remaining capacity), or None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            # Move to the next range on the right: climb to the nearest left child, then take its sibling.
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._windows[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node //= 2


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return the (0-based window, offset) assigned to each item. Items of equal length are placed in input order."""
    windows, n_windows = OpenWindows(capacity), 0
    placements = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, remaining = windows.take_tightest(lengths[i]) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        placements[i] = (window, capacity - remaining)
        windows.add(window, remaining - lengths[i])
    return placements


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    window: int = 2048,
    end_id: int = 1,
    shard_documents: int = 8192,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize documents and assign each token to exactly one position in a sequence of at most `window` tokens.

    Each document is encoded as its token ids followed by `end_id`, so a null or empty text yields only `end_id`. It is
    then split into full-window chunks and a remainder. Documents are hash-partitioned into shards limited to roughly
    `shard_documents` documents and `shard_bytes` of text, which mixes sources and duplicates. The remainders in each
    shard are packed together using best-fit decreasing. The result does not depend on input order or partitioning.
    Null ids are preserved. Duplicate rows are packed once per occurrence, and are spread across multiple shards if
    they exceed the shard size. Empty input produces no chunks.

    Returns:
        One row per chunk: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, `token_ids`
        (little-endian unsigned 32-bit integers), `sequence_id` (not consecutive) and `offset` in that sequence.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    n_documents, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    shard_documents = max(
        1, min(shard_documents, shard_bytes * n_documents // max(n_bytes, 1))
    )
    n_shards = max(1, -(-n_documents // shard_documents))
    row_hash = xxhash64("doc_id", "text", "bundle")
    assigned = _group_duplicates(texts, shard_documents).withColumn(
        "shard", pmod(row_hash, lit(n_shards)).cast("int")
    )
    shards = assigned.repartitionById(n_shards, "shard").sortWithinPartitions(
        row_hash, "doc_id"
    )
    shards = shards.selectExpr(
        "doc_id", "text", "shard", "explode(sequence(1, copies)) AS copy"
    )
    pack_fn = partial(_pack_shard, BlockTokenizer(tokenizer_path), window, end_id)
    return shards.mapInArrow(
        pack_fn,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_CHUNK_SCHEMA}",
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from `pack_documents` into one row per training sequence.

    Returns:
        `sequence_id`, `n_tokens` (excluding padding), the `offsets` and `doc_ids` of its chunks, and `token_ids`.
        Token ids are padded to `window` with `pad_id`, unless their count is a power of two and can be batched as is.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
        concat(token_ids, padding).alias("token_ids"),
    )


def _group_duplicates(texts: DataFrame, size: int) -> DataFrame:
    """Collapse duplicate rows into (doc_id, text, bundle, copies) groups of up to `size` copies.

    The `bundle` number salts the shard hash. Only ids with more than `size` rows are checked for duplicates; all other
    rows pass through with a null `bundle` and one copy.
    """
    ungrouped = texts.selectExpr("*", "bigint(NULL) AS bundle", "1L AS copies")
    id_counts = texts.groupBy(col("doc_id").alias("frequent_id")).agg(
        count("*").alias("n")
    )
    skewed_ids = broadcast_if_small(id_counts.where(col("n") > size).drop("n"))
    if skewed_ids.isEmpty():
        return ungrouped
    join_condition = expr("doc_id <=> frequent_id")
    row_counts = (
        texts.join(skewed_ids, join_condition, "semi")
        .groupBy("doc_id", "text")
        .agg(count("*").alias("n"))
    )
    salted = row_counts.selectExpr(
        "*", f"explode(sequence(0, (n - 1) DIV {size})) AS bundle"
    )
    salted = salted.selectExpr(
        "doc_id", "text", "bundle", f"least(n - bundle * {size}, {size}) AS copies"
    )
    return ungrouped.join(skewed_ids, join_condition, "anti").union(salted)


def _pack_shard(
    tokenizer: BlockTokenizer,
    window: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = 0
    remainders: list[_Chunk] = []

    def pack_chunks(chunks: list[_Chunk]) -> Iterator[pa.RecordBatch]:
        nonlocal next_sequence_id
        if chunks:
            windows, offsets = np.array(
                best_fit_decreasing([chunk.length for chunk in chunks], window)
            ).T
            doc_ids, *columns = zip(*chunks, strict=True)
            arrays = [
                pa.array(doc_ids, id_type),
                *map(pa.array, [*columns, windows + next_sequence_id, offsets]),
            ]
            next_sequence_id += int(windows.max()) + 1
            yield pa.record_batch(arrays, [*_Chunk._fields, "sequence_id", "offset"])

    for batch in batches:
        id_type = batch["doc_id"].type
        next_sequence_id = max(
            next_sequence_id, batch["shard"][0].as_py() * _SEQUENCES_PER_SHARD
        )
        for rows in iter_block_slices(batch["text"], _TOKENIZED_BYTES):
            documents = zip(
                batch["doc_id"][rows].to_pylist(),
                tokenizer.encode(batch["text"][rows]),
                strict=True,
            )
            chunks = list(_split_into_chunks(documents, window, end_id))
            yield from pack_chunks(
                [chunk for chunk in chunks if chunk.length == window]
            )
            remainders += [chunk for chunk in chunks if chunk.length < window]
    yield from pack_chunks(remainders)


def _split_into_chunks(
    documents: Iterable[tuple[Any, np.ndarray]], window: int, end_id: int
) -> Iterator[_Chunk]:
    for doc_id, token_ids in documents:
        data = token_ids.astype("<u4", copy=False).tobytes() + end_id.to_bytes(
            4, "little"
        )
        n_tokens = len(token_ids) + 1
        for start in range(0, n_tokens, window):
            yield _Chunk(
                doc_id,
                start,
                min(window, n_tokens - start),
                n_tokens,
                data[4 * start : 4 * (start + window)],
            )
