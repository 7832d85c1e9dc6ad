"""Arrow and NumPy helpers for processing text on executors in size-bounded blocks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use about 20x the block size. A text that exceeds this limit gets its own block.
BLOCK_BYTES = 2 << 20

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Lookup tables for word bytes. All non-ASCII bytes are included, so multi-byte characters are never split.
NOT_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = _build_byte_mask(rb"[A-Za-z\x80-\xFF]")


class TokenizedBlock(NamedTuple):
    """A block's words as a flat array. The words of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by a space, and the word offsets into it."""
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        return to_bytes(pc.binary_join_element_wise(self.values, empty, space))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totaling at most `limit` elements. A longer segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of all texts and their offsets into it. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_bytes(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of `data` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield the row slice for each block in a batch."""
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), block_bytes
    )


def iter_blocks_by_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.Scalar, pa.Array]]:
    """Group each batch's `text` values by `column` and yield (key, text block) pairs."""
    for batch in batches:
        for key in batch[column].unique():
            texts = batch["text"].filter(pc.equal(batch[column], key))
            for rows in iter_block_slices(texts):
                yield key, texts[rows]


def map_text_blocks(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of `text` in an Arrow UDF. Nulls are replaced with empty strings first."""

    def map_blocks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_block_slices(texts, block_bytes)]
        )

    return arrow_udf(map_blocks, schema)(text.cast("string"))


def split_words(texts: pa.Array, word_mask: bytes) -> TokenizedBlock:
    """Tokenize each text into maximal runs of the bytes selected by `word_mask`."""
    data, text_offsets = to_bytes(texts)
    in_word = np.frombuffer(b"\0" + data.tobytes().translate(word_mask) + b"\0", bool)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    words_and_gaps = binary_array_from_bytes(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return TokenizedBlock(
        words_and_gaps.take(np.arange(0, 2 * len(starts), 2)),
        np.searchsorted(starts, text_offsets),
    )


def split_unicode_words(texts: pa.Array) -> TokenizedBlock:
    """Tokenize each text into lowercase runs of Unicode letters and combining marks."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
    return split_words(pc.utf8_lower(cleaned), ALPHABETIC)


def count_bits(values: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Count the byte `values` that have each of the eight bits set, per group, least significant bit first."""
    return (
        np.bincount(group_ids * 256 + values, minlength=n_groups * 256).reshape(
            n_groups, 256
        )
        @ _BYTE_TO_BITS
    )
