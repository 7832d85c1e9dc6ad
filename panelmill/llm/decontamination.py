"""Benchmark decontamination: find benchmark items that appear in the training corpus and drop the affected documents.

Each task splits its documents into shards, builds a suffix array over each shard's words, and binary-searches it for
every suffix of every benchmark item. The corpus is read once and never shuffled, regardless of benchmark size. The
cross product of positions and items is never materialized, so memory stays proportional to the shard size even for
long, repetitive documents and items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null or empty text has no
words: such a document is clean, and such an item matches nothing. Duplicate documents and documents with a null id are
processed like any other. Items are deduplicated. An item with a null id still marks a document as contaminated, but is
omitted from `item_ids`. An empty corpus yields no rows, and with an empty benchmark every document is clean.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from panelmill.llm import blocks
from panelmill.llm.blocks import (
    bounded_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from panelmill.llm.side_table import SideInput
from panelmill.llm.suffix_array import (
    NearestSuffixIndex,
    find_ranges,
    build_suffix_array,
)

SHARD_BYTES = 4 << 20
# Approximate amount of benchmark text that a task holds in memory at a time.
PART_BYTES = 8 << 20

_PAIR_BATCH_SIZE = 1 << 20
_MATCH_SCHEMA = "struct<start long, length long, item_id string, item_start long>"
# Word ids start at 0. These end-of-text sentinels differ so that a match cannot cross a text boundary.
_CORPUS_BREAK, _ITEM_BREAK = -1, -2


class _EncodedItems(NamedTuple):
    """Benchmark items as concatenated word ids, with the suffixes to search and the minimum match length of each."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray
    suffixes: np.ndarray
    needed: np.ndarray


class _NgramHits(NamedTuple):
    """N-gram hits in `symbols`: each hit's start and n-gram id (`windows`), and a mask of the `covered` words."""

    symbols: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    covered: np.ndarray


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find the passages that documents share with benchmark items (item_id, text).

    A match is a run of identical words that is at least `min_words` long, or that spans the whole of a shorter item.

    Returns:
        One row per input row: `doc_id`, `n_words`, `matches` (start, length, item_id, item_start; positions are
        0-based word offsets), `longest_match`, `n_hit` (words covered by any match), `item_ids` (distinct, sorted
        strings) and `contaminated`. `matches` holds the longest match per item, with ties broken by the earliest
        position in the item, then in the document.
    """
    overlap_df = docs.select(
        "doc_id",
        _build_overlap_column(benchmark, min_words, part_bytes, locate=True).alias(
            "found"
        ),
    )
    return overlap_df.select(
        "doc_id",
        "found.n_words",
        sort_array("found.matches").alias("matches"),
        coalesce(array_max("found.matches.length"), lit(0)).alias("longest_match"),
        "found.n_hit",
        sort_array(array_distinct(array_compact("found.matches.item_id"))).alias(
            "item_ids"
        ),
        (col("found.n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows for which `find_overlap` finds no match, preserving all columns."""
    return docs.where(
        _build_overlap_column(benchmark, min_words, part_bytes, locate=False)["n_hit"]
        == 0
    )


def _build_overlap_column(
    benchmark: DataFrame, min_words: int, part_bytes: int, locate: bool
) -> Column:
    """Build a struct column of `n_words`, `n_hit` and `matches`. `matches` is populated only if `locate` is set."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).where("text != ''")
    n_parts = 1 + (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // part_bytes
    partitioned_items = items.distinct().withColumn(
        "part", pmod(xxhash64("item_id", "text"), lit(n_parts))
    )
    search_fn = partial(
        _search_shard,
        SideInput(partitioned_items, n_parts, partial(_encode_items, min_words)),
        locate,
    )
    return blocks.map_text_blocks(
        col("text"),
        search_fn,
        f"n_words long, n_hit long, matches array<{_MATCH_SCHEMA}>",
        SHARD_BYTES,
    )


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode words, returning the vocabulary, the word ids (with -1 after each text) and text offsets."""
    words = blocks.split_words(pc.ascii_lower(texts), blocks.ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    word_ids = np.insert(encoded.indices.to_numpy(), words.offsets[1:], -1)
    return encoded.dictionary, word_ids, words.offsets + np.arange(len(words.offsets))


def _encode_items(min_words: int, items: pa.Table) -> _EncodedItems:
    vocabulary, symbols, offsets = _encode_words(items["text"].combine_chunks())
    n_words = np.diff(offsets) - 1
    n_suffixes = np.maximum(n_words - min_words + 1, n_words > 0)
    suffixes = concat_ranges(offsets[:-1], n_suffixes)
    min_lengths = np.repeat(np.minimum(n_words, min_words), n_suffixes)
    return _EncodedItems(
        items["item_id"].combine_chunks(),
        vocabulary,
        symbols,
        offsets,
        suffixes,
        min_lengths,
    )


def _search_shard(
    parts: SideInput[_EncodedItems], locate: bool, texts: pa.Array
) -> pa.Array:
    vocabulary, word_ids, offsets = _encode_words(texts)
    positions, symbols = _select_indexable_symbols(vocabulary, word_ids, parts)
    suffix_array = build_suffix_array(symbols)
    text_indices = np.searchsorted(offsets, positions, "right") - 1

    covered = np.zeros(len(symbols), bool)
    match_chunks = [np.empty((4, 0), np.int64)]
    id_chunks = [pa.array([], pa.string())]
    for items in parts:
        shard_word_ids = (
            pc.index_in(items.vocabulary, vocabulary).fill_null(_ITEM_BREAK).to_numpy()
        )
        text_hits, item_hits = _find_shared_ngrams(
            symbols,
            suffix_array,
            np.append(shard_word_ids, _ITEM_BREAK)[items.symbols],
            items,
        )
        covered |= text_hits.covered
        if locate and len(item_hits.starts):
            text_idx, item_idx, start, length, item_start = _find_longest_matches(
                text_hits,
                text_indices,
                item_hits,
                offsets_to_segment_ids(items.offsets),
            )
            match_chunks.append(
                np.stack(
                    [
                        text_idx,
                        positions[start] - offsets[text_idx],
                        length,
                        item_start - items.offsets[item_idx],
                    ]
                )
            )
            id_chunks.append(items.ids.take(item_idx))

    text_idx, start, length, item_start = np.hstack(match_chunks)
    matches = {
        "start": start,
        "length": length,
        "item_id": pa.concat_arrays(id_chunks),
        "item_start": item_start,
    }
    match_offsets = lengths_to_offsets(
        np.bincount(text_idx, minlength=len(texts))
    ).astype(np.int32)
    columns = {
        "n_words": np.diff(offsets) - 1,
        "n_hit": np.bincount(text_indices[covered], minlength=len(texts)),
        "matches": pa.ListArray.from_arrays(
            match_offsets,
            pa.record_batch(matches).take(np.argsort(text_idx)).to_struct_array(),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _select_indexable_symbols(
    vocabulary: pa.Array, word_ids: np.ndarray, parts: SideInput[_EncodedItems]
) -> tuple[np.ndarray, ...]:
    """Return the positions and symbols to index.

    Words that appear in no benchmark item act as separators, and runs too short to match are skipped.
    """
    in_benchmark = np.zeros(len(vocabulary) + 1, bool)
    min_length = len(word_ids)
    for items in parts:
        in_benchmark[:-1] |= pc.is_in(vocabulary, items.vocabulary).to_numpy(
            zero_copy_only=False
        )
        min_length = items.needed.min(initial=min_length)
    breaks = np.flatnonzero(~in_benchmark[word_ids])
    run_lengths = np.diff(breaks, prepend=-1) - 1
    is_long_enough = run_lengths >= min_length
    positions = concat_ranges(
        (breaks - run_lengths)[is_long_enough], run_lengths[is_long_enough] + 1
    )
    return positions, np.where(
        in_benchmark[word_ids[positions]], word_ids[positions], _CORPUS_BREAK
    )


def _find_shared_ngrams(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    items: _EncodedItems,
) -> tuple[_NgramHits, _NgramHits]:
    """Return the hits of shared n-grams in the shard and in the items.

    N-grams are deduplicated across items, so the shard's hits are listed once however many items contain the n-gram.
    """
    low, high = find_ranges(
        symbols, suffix_array, patterns, items.suffixes, items.needed
    )
    has_match = low < high
    (low, high, lengths), item_ngram_ids = np.unique(
        np.stack([low, high, items.needed])[:, has_match], False, True, axis=1
    )

    def build_hits(
        word_ids: np.ndarray, starts: np.ndarray, ngram_ids: np.ndarray
    ) -> _NgramHits:
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(word_ids))
            for positions in (starts, starts + lengths[ngram_ids])
        )
        return _NgramHits(
            word_ids, starts, ngram_ids, np.cumsum(start_counts - end_counts) > 0
        )

    text_hits = build_hits(
        symbols,
        suffix_array[concat_ranges(low, high - low)],
        offsets_to_segment_ids(lengths_to_offsets(high - low)),
    )
    return text_hits, build_hits(
        patterns, items.suffixes[has_match], item_ngram_ids.ravel()
    )


def _find_longest_matches(
    text_hits: _NgramHits,
    text_indices: np.ndarray,
    item_hits: _NgramHits,
    item_indices: np.ndarray,
) -> np.ndarray:
    """Find the longest match for each (text, item) pair that shares an n-gram.

    The result has one column per pair and five rows: text index, item index, start, length and item start.
    """
    # Matches lie entirely within covered runs, so keep only those runs and the word that terminates each one.
    kept_positions = [
        np.flatnonzero(hits.covered | np.roll(hits.covered, 1))
        for hits in (text_hits, item_hits)
    ]
    starts = np.unique(text_hits.starts)
    combined_symbols = np.concatenate(
        [text_hits.symbols[kept_positions[0]], item_hits.symbols[kept_positions[1]]]
    )
    suffix_index = NearestSuffixIndex(
        combined_symbols,
        np.searchsorted(kept_positions[0], starts),
        text_indices[starts],
    )

    def to_combined_positions(item_starts: np.ndarray) -> np.ndarray:
        return len(kept_positions[0]) + np.searchsorted(kept_positions[1], item_starts)

    def keep_longest_per_pair(candidates: np.ndarray) -> np.ndarray:
        text_idx, item_idx, length, item_start = candidates
        candidates = candidates[
            :, np.lexsort((item_start, -length, item_idx, text_idx))
        ]
        return candidates[:, np.diff(candidates[:2], prepend=-1).any(axis=0)]

    ngram_ids, postings = np.unique(
        np.stack([text_hits.windows, text_indices[text_hits.starts]]), axis=1
    )
    posting_starts = np.searchsorted(ngram_ids, item_hits.windows)
    counts = np.bincount(ngram_ids)[item_hits.windows]
    batch_matches = []
    for batch in bounded_slices(lengths_to_offsets(counts), _PAIR_BATCH_SIZE):
        text_idx, suffix = postings[
            concat_ranges(posting_starts[batch], counts[batch])
        ], np.repeat(item_hits.starts[batch], counts[batch])
        batch_matches.append(
            keep_longest_per_pair(
                np.stack(
                    [
                        text_idx,
                        item_indices[suffix],
                        suffix_index.longest(text_idx, to_combined_positions(suffix)),
                        suffix,
                    ]
                )
            )
        )
    text_idx, item_idx, length, suffix = keep_longest_per_pair(np.hstack(batch_matches))
    return np.stack(
        [
            text_idx,
            item_idx,
            kept_positions[0][
                suffix_index.first_start(
                    text_idx, to_combined_positions(suffix), length
                )
            ],
            length,
            suffix,
        ]
    )
