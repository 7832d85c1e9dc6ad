"""Language identification with one Bloom filter of n-grams per language, stored bit-sliced.

Each table slot holds one bit per language, so ANDing the few slots an n-gram hashes to gives a bitmask of all
languages that contain it. A text's hits are counted per language and corrected for expected false positives, and the
language with the highest count is predicted.

N-grams are taken from the UTF-8 bytes of the whole text, normalized to lowercase alphabetic words delimited by single
spaces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, desc, expr, get, lit

from panelmill.llm.blocks import (
    iter_blocks_by_column,
    count_bits,
    split_unicode_words,
    map_text_blocks,
    offsets_to_segment_ids,
)
from panelmill.llm.side_table import SideInput
from panelmill.storage.scratch import materialize

UNDETERMINED = "und"
# The filters grow with the number of n-grams, so they are hash-partitioned and a task holds this many bytes at a time.
PART_BYTES = 64 << 20

_NUM_PROBES = 3
_POSITIONS_AT_ONCE = 1 << 19


class FilterShard(NamedTuple):
    """Bloom filters for one hash partition of the n-grams. Language `n` uses bit `n % 8` of `table[n // 8, slot]`."""

    table: np.ndarray
    false_positive_rates: np.ndarray


class LanguageFilters(NamedTuple):
    """The languages, in descending order of training text size, and their Bloom filters."""

    languages: tuple[str, ...]
    parts: SideInput[FilterShard]
    orders: tuple[int, ...]


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (3, 5),
    false_positive_rate: float = 0.01,
    min_relative_rate: float = 0.25,
) -> LanguageFilters:
    """Build Bloom filters from all (text, lang) rows. Rows with a null language or no letters are ignored.

    Args:
        orders: N-gram lengths in bytes, from 1 to 8.
        false_positive_rate: Target rate used to size the filters, for the language with the most distinct n-grams.
        min_relative_rate: An n-gram, however rare, is added to a language's filter if its relative frequency there is
            at least this fraction of its maximum across languages. This excludes foreign quotations and boilerplate.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    ngram_counts = labelled_df.mapInArrow(
        partial(_count_ngrams, orders), "lang string, ngram long, n long"
    )
    ngram_counts = materialize(
        ngram_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = ngram_counts.groupBy("lang").agg(
        F.sum("n").alias("n"), count("*").alias("n_distinct")
    )
    totals = totals.orderBy(desc("n"), "lang").collect()
    languages = [row.lang for row in totals]
    n_planes = max(1, -(-len(totals) // 8))

    max_distinct = max((row.n_distinct for row in totals), default=0)
    required_slots = max(
        8,
        math.ceil(
            -_NUM_PROBES
            * max_distinct
            / math.log1p(-(false_positive_rate ** (1 / _NUM_PROBES)))
        ),
    )
    n_slots = 1 << min(
        (required_slots - 1).bit_length(),
        max(3, (PART_BYTES // n_planes).bit_length() - 1),
    )
    # An odd partition count keeps an n-gram's partition independent of its slots.
    n_parts = -(-required_slots // n_slots) | 1

    lang_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    ).cast("int")
    rates_df = ngram_counts.withColumn("number", lang_index)
    rates_df = rates_df.withColumn(
        "rate",
        col("n") / get(lit([row.n for row in totals]).cast("array<long>"), "number"),
    )
    rates_df = rates_df.withColumn(
        "top", F.max("rate").over(Window.partitionBy("ngram"))
    )
    slot_exprs = [
        f"((ngram & {n_slots - 1}) + {probe} * (shiftright(ngram, 32) | 1)) & {n_slots - 1}"
        for probe in range(_NUM_PROBES)
    ]
    bits_df = rates_df.where(col("rate") >= min_relative_rate * col("top")).selectExpr(
        f"pmod(ngram, {n_parts}) AS part",
        "number",
        f"explode(array({', '.join(slot_exprs)})) AS slot",
    )
    filter_words = bits_df.groupBy(
        "part", expr(f"(number div 8 * {n_slots} + slot) div 8 AS word")
    ).agg(expr("bit_or(shiftleft(1L, int(slot % 8) * 8 + number % 8)) AS bits"))
    parts = SideInput(
        filter_words,
        n_parts,
        partial(_unpack_filter_shard, len(languages), (n_planes, n_slots)),
    )
    return LanguageFilters(tuple(languages), parts, tuple(orders))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language from its text alone, returning one (doc_id, lang_pred, score) row per input row.

    The score is the predicted language's fraction of the corrected hits across all languages. Ties and texts with no
    hits resolve to the language with the most training text. Null texts and texts with no letters get `und` with a
    score of 0, as does every text if the filters contain no languages. Duplicate rows and rows with a null id are
    processed like any other.
    """
    prediction = map_text_blocks(
        col("text"), partial(_identify_block, filters), "lang_pred string, score double"
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def _iter_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-grams packed into integers, along with the index of each n-gram's text."""
    words = split_unicode_words(texts)
    data, offsets = words.spaced()
    text_offsets = offsets[words.offsets]
    # The trailing space of one text doubles as the leading space of the next.
    padded = b" " + data.tobytes() + bytes(8)
    byte_windows = np.ndarray(len(data), "<u8", padded, strides=1)
    for start in range(0, len(data), _POSITIONS_AT_ONCE):
        stop = min(start + _POSITIONS_AT_ONCE, len(data))
        text_indices = offsets_to_segment_ids(text_offsets.clip(start, stop))
        remaining_bytes = text_offsets[1:][text_indices] + 1 - np.arange(start, stop)
        for order in orders:
            in_bounds = remaining_bytes >= order
            yield (byte_windows[start:stop] & np.uint64(256**order - 1))[
                in_bounds
            ], text_indices[in_bounds]


def _hash(ngrams: np.ndarray) -> np.ndarray:
    """Hash packed n-grams with the SplitMix64 finalizer."""
    mixed = (ngrams ^ ngrams >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31).view(np.int64)


def _count_ngrams(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lang, texts in iter_blocks_by_column(batches, "lang"):
        for ngrams, _ in _iter_ngrams(texts, orders):
            distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "ngram": _hash(distinct_ngrams),
                    "n": counts,
                }
            )


def _unpack_filter_shard(
    n_languages: int, shape: tuple[int, int], words: pa.Table
) -> FilterShard:
    """Rebuild a dense filter table from its sparse representation, which stores only the nonzero 64-bit words."""
    table = np.zeros(shape, np.uint8)
    table.ravel().view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    fill_ratios = np.array(
        [
            np.count_nonzero(table[n // 8] & 1 << n % 8) / shape[1]
            for n in range(n_languages)
        ]
    )
    return FilterShard(table, fill_ratios**_NUM_PROBES)


def _estimate_true_hits(
    filters: LanguageFilters, shard_index: int, shard: FilterShard, texts: pa.Array
) -> np.ndarray:
    """Estimate the n-gram hits per text and language in one filter shard, corrected for false positives."""
    n_planes, n_slots = shard.table.shape
    hits = np.zeros((len(texts), n_planes, 8))
    n_ngrams = np.zeros(len(texts))
    for ngrams, text_indices in _iter_ngrams(texts, filters.orders):
        hashes = _hash(ngrams)
        if filters.parts.n_parts > 1:
            in_shard = hashes % filters.parts.n_parts == shard_index
            hashes, text_indices = hashes[in_shard], text_indices[in_shard]
        strides = hashes >> 32 | 1
        slots = [hashes + probe * strides & n_slots - 1 for probe in range(_NUM_PROBES)]
        n_ngrams += np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
        for plane_index, plane in enumerate(shard.table):
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            hits[:, plane_index] += count_bits(masks, text_indices, len(texts))

    # With t true hits among n n-grams, a filter with false-positive rate f is expected to report t + (n - t) f hits.
    fp_rates = shard.false_positive_rates
    return (
        hits.reshape(len(texts), -1)[:, : len(fp_rates)] - np.outer(n_ngrams, fp_rates)
    ) / np.maximum(1 - fp_rates, 1e-9)


def _identify_block(filters: LanguageFilters, texts: pa.Array) -> pa.Array:
    corrected_hits = sum(
        _estimate_true_hits(filters, *indexed_shard, texts)
        for indexed_shard in enumerate(filters.parts)
    ).clip(min=0)
    is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(filters.languages)
    predicted_indices = np.where(
        is_classifiable,
        corrected_hits.argmax(axis=1) if filters.languages else 0,
        len(filters.languages),
    )
    scores = (
        is_classifiable
        * corrected_hits.max(axis=1, initial=0)
        / np.maximum(corrected_hits.sum(axis=1), 1e-9)
    )
    labels = pa.array([*filters.languages, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(predicted_indices), scores], ["lang_pred", "score"]
    )
