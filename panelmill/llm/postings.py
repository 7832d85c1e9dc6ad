"""Block-compressed posting lists for one shard, storing each block's last document id and maximum impact.

Document ids are local to the shard and start at 0. A block holds up to `BLOCK_POSTINGS` varint-encoded pairs of
(document id gap, term frequency). Its first gap is relative to 0, so each block can be decompressed independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelmill.llm.blocks import (
    binary_array_from_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_bytes,
)

BLOCK_POSTINGS = 64
POSTING_LIST_SCHEMA = (
    "n_docs int, last_docs array<int>, maxima array<int>, blocks array<binary>"
)
# Sentinel for the block past the end of a list. It has no postings and a maximum impact of 0.
NO_BLOCK = -1


class Postings(NamedTuple):
    """Decompressed postings: the document id, the impact and the block's index among the requested blocks."""

    docs: np.ndarray
    impacts: np.ndarray
    places: np.ndarray


def impacts(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Compute the BM25 saturated term frequency, tf / (tf + norm / 1000), in millionths and rounded down."""
    return 10**9 * frequencies // (1000 * frequencies + norms)


def compress_lists(
    n_docs: np.ndarray, doc_ids: np.ndarray, frequencies: np.ndarray, norms: np.ndarray
) -> dict[str, pa.Array]:
    """Compress concatenated posting lists into the columns of `POSTING_LIST_SCHEMA`.

    `n_docs` gives the length of each list, and the postings within a list must be sorted by document id.
    """
    list_offsets, block_sizes = _compute_block_sizes(n_docs)
    block_bounds = lengths_to_offsets(block_sizes)
    gaps = np.diff(doc_ids, prepend=0)
    gaps[block_bounds[:-1]] = doc_ids[block_bounds[:-1]]
    data, byte_offsets = _encode_varint(
        np.column_stack([gaps, frequencies]).astype(np.uint32).ravel()
    )

    def group_by_list(values: np.ndarray | pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), values)

    return {
        "n_docs": pa.array(n_docs, pa.int32()),
        "last_docs": group_by_list(doc_ids[block_bounds[1:] - 1].astype(np.int32)),
        "maxima": group_by_list(
            np.maximum.reduceat(
                impacts(frequencies, norms[doc_ids]), block_bounds[:-1]
            ).astype(np.int32)
        ),
        "blocks": group_by_list(
            binary_array_from_bytes(data, byte_offsets[2 * block_bounds]).cast(
                pa.binary()
            )
        ),
    }


class PostingLists:
    """Compressed `POSTING_LIST_SCHEMA` rows from one shard. List ids start at 0, and block ids run across all lists."""

    def __init__(self, rows: pa.Table, norms: np.ndarray) -> None:
        block_columns = rows.select(["last_docs", "maxima", "blocks"]).columns
        last_docs, maxima, blocks = (
            column.combine_chunks().flatten() for column in block_columns
        )
        self.n_docs = len(norms)
        self._norms = norms
        self._first_blocks, self._sizes = _compute_block_sizes(
            rows["n_docs"].to_numpy()
        )
        self._ends = (
            offsets_to_segment_ids(self._first_blocks) * self.n_docs
            + last_docs.to_numpy()
        )
        self._data, self._offsets = to_bytes(blocks)
        self.block_maxima = np.append(maxima.to_numpy(), 0)
        self.list_maxima = np.maximum.reduceat(
            self.block_maxima, self._first_blocks[:-1]
        )

    def blocks_at(self, list_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the block of each list that could contain each document, or `NO_BLOCK`. The inputs are broadcast."""
        block_ids = np.searchsorted(self._ends, list_ids * self.n_docs + doc_ids)
        return np.where(
            block_ids < self._first_blocks[list_ids + 1], block_ids, NO_BLOCK
        )

    def blocks_between(
        self, list_ids: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks that could contain a document in [start, stop), grouped by list, and the count per list."""
        first, last = (
            np.searchsorted(self._ends, list_ids * self.n_docs + doc_id)
            for doc_id in (start, stop - 1)
        )
        counts = np.minimum(last + 1, self._first_blocks[list_ids + 1]) - first
        return concat_ranges(first, counts), counts

    def decompress(self, block_ids: np.ndarray) -> Postings:
        starts = self._offsets[block_ids]
        gaps, frequencies = (
            _decode_varint(
                self._data[concat_ranges(starts, self._offsets[block_ids + 1] - starts)]
            )
            .reshape(-1, 2)
            .T
        )
        block_bounds = lengths_to_offsets(self._sizes[block_ids])
        prefix_sums = lengths_to_offsets(gaps)
        block_indices = offsets_to_segment_ids(block_bounds)
        doc_ids = prefix_sums[1:] - prefix_sums[block_bounds[block_indices]]
        return Postings(
            doc_ids, impacts(frequencies, self._norms[doc_ids]), block_indices
        )


def _compute_block_sizes(n_docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's block offset and each block's posting count. Only a list's last block can be partial."""
    list_offsets = lengths_to_offsets(-(-n_docs // BLOCK_POSTINGS))
    block_sizes = np.full(list_offsets[-1], BLOCK_POSTINGS)
    block_sizes[list_offsets[1:] - 1] = (n_docs - 1) % BLOCK_POSTINGS + 1
    return list_offsets, block_sizes


def _encode_varint(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as little-endian varints with a high continuation bit, returning the bytes and their offsets."""
    offsets = lengths_to_offsets(
        1 + np.searchsorted(128 ** np.arange(1, 5, dtype=np.uint32), values, "right")
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values & 127 | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def _decode_varint(data: np.ndarray) -> np.ndarray:
    offsets = np.append(0, np.flatnonzero(data < 128) + 1)
    byte_positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(
        (data & 127).astype(np.int64) << 7 * byte_positions, offsets[:-1]
    )
