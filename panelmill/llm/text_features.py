"""Compact dense feature vectors for text: character class ratios, repetition statistics and a hashed bag of words.

Words are split on ASCII whitespace and ASCII-lowercased. All features except the length feature are ratios, so they
are comparable across text lengths. All word ratios are zero for a text with no words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelmill.llm.blocks import (
    NOT_SPACE,
    TokenizedBlock,
    offsets_to_segment_ids,
    split_words,
    to_bytes,
)

# Each byte belongs to the first class that matches it.
BYTE_CLASSES = {
    "letters": rb"[a-z\x80-\xFF]",
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "line_breaks": rb"\n",
    "spaces": rb"\s",
    "punctuation": rb"""[.,;:'"()-]""",
    "emphasis": rb"[!?]",
    "symbols": rb"[!-~]",
    "controls": rb"[\x00-\x7F]",
}
STATISTICS = (
    *BYTE_CLASSES,
    "shortness",
    "short_words",
    "long_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_runs",
    "repeated_lines",
)
# Number of word hash buckets. The square roots of their relative frequencies follow `STATISTICS` in the vector.
WORD_BUCKETS = 111
N_FEATURES = len(STATISTICS) + WORD_BUCKETS
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
RUN_WORDS = 5

_BYTE_TO_CLASS = np.array(
    [
        next(
            i
            for i, pattern in enumerate(BYTE_CLASSES.values())
            if re.match(pattern, bytes([byte]))
        )
        for byte in range(256)
    ]
)
_NOT_LINE_BREAK = bytes(byte != ord("\n") for byte in range(256))
# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of `N_FEATURES` values in [0, 1] per text, computed from the full text independently of the others."""
    data, byte_offsets = to_bytes(texts)
    lowercased = pc.ascii_lower(texts)
    words = split_words(lowercased, NOT_SPACE)
    lines = split_words(lowercased, _NOT_LINE_BREAK)
    text_ids = offsets_to_segment_ids(words.offsets)
    n_words = np.diff(words.offsets)
    hashes = _hash_words(words)
    word_lengths = pc.binary_length(words.values).to_numpy()

    def smoothed_ratio(counts: np.ndarray) -> np.ndarray:
        """Divide by the word count plus a pseudocount of two, which avoids extreme ratios for very short texts."""
        return counts / (n_words + 2)

    statistics = [
        np.sqrt(
            _normalized_histogram(
                offsets_to_segment_ids(byte_offsets),
                _BYTE_TO_CLASS[data],
                len(texts),
                len(BYTE_CLASSES),
            )
        ),
        1 / np.sqrt(1 + n_words),
        smoothed_ratio(
            np.bincount(
                text_ids[word_lengths <= SHORT_WORD_BYTES], minlength=len(texts)
            )
        ),
        smoothed_ratio(
            np.bincount(text_ids[word_lengths >= LONG_WORD_BYTES], minlength=len(texts))
        ),
        smoothed_ratio(_count_top_word_repeats(hashes, text_ids, len(texts))),
        *[
            smoothed_ratio(
                _count_repeated_ngrams(hashes, text_ids, len(texts), ngram_size)
            )
            for ngram_size in (2, RUN_WORDS)
        ],
        _count_repeated_ngrams(
            _hash_words(lines), offsets_to_segment_ids(lines.offsets), len(texts), 1
        )
        / (np.diff(lines.offsets) + 2),
    ]
    buckets = ((hashes >> 32) % WORD_BUCKETS).astype(np.int64)
    return np.column_stack(
        [
            *statistics,
            np.sqrt(_normalized_histogram(text_ids, buckets, len(texts), WORD_BUCKETS)),
        ]
    )


def _normalized_histogram(
    text_ids: np.ndarray, bin_ids: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(
        text_ids * n_bins + bin_ids, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 29) * _HASH_MULTIPLIER


def _hash_words(words: TokenizedBlock) -> np.ndarray:
    """Compute a 64-bit hash per word by summing its (byte, position) hashes. Each distinct word is hashed once."""
    encoded = words.values.dictionary_encode()
    data, offsets = to_bytes(encoded.dictionary)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    vocab_hashes = _mix_hash(
        np.add.reduceat(
            _mix_hash((positions * 256 + data + 1).astype(np.uint64)), offsets[:-1]
        )
    )
    return vocab_hashes[encoded.indices.to_numpy()]


def _sort_hashes_by_text(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return sorted keys that pack the text id above 40 hash bits, so equal hashes within a text are adjacent."""
    return np.sort(text_ids << 40 | (hashes >> 24).astype(np.int64))


def _count_top_word_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the occurrences of each text's most frequent word, excluding the first."""
    keys = _sort_hashes_by_text(hashes, text_ids)
    max_repeats = np.zeros(n_texts, np.int64)
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    np.maximum.at(
        max_repeats, keys[run_starts] >> 40, np.diff(run_starts, append=len(keys)) - 1
    )
    return max_repeats


def _count_repeated_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int, ngram_size: int
) -> np.ndarray:
    """Count the n-grams in each text that duplicate an earlier one."""
    ngram_hashes = hashes
    for offset in range(1, ngram_size):
        ngram_hashes = _mix_hash(ngram_hashes[:-1]) + hashes[offset:]
    start_text_ids = text_ids[: len(ngram_hashes)]
    end_text_ids = text_ids[ngram_size - 1 :]
    keys = _sort_hashes_by_text(
        ngram_hashes[start_text_ids == end_text_ids],
        start_text_ids[start_text_ids == end_text_ids],
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=n_texts)
