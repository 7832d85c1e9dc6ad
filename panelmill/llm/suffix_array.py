"""Suffix arrays over sequences of word ids, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order, using prefix doubling. Only tied suffixes are re-sorted."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    # Ranks are 1-based, and tied suffixes share the minimum rank. Offsets past the end have rank 0.
    ranks = np.zeros(size + 1, np.int64)
    keys, prefix_length = symbols, 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied[sort_order]], keys[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied + 1, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = (
            ranks[suffix_array[tied]] * (size + 1)
            + ranks[np.minimum(suffix_array[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def find_ranges(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array range [low, high) that matches each pattern `patterns[start:start + length]`.

    Each range is narrowed by binary search, one word at a time, and a pattern is skipped once its range is empty.
    `symbols` must end with a sentinel that occurs in no pattern.
    """
    first_words = symbols[suffix_array]
    low, high = (
        np.searchsorted(first_words, patterns[starts], side)
        for side in ("left", "right")
    )
    active = np.arange(len(starts))
    for depth in range(1, lengths.max(initial=0)):
        active = active[(low[active] < high[active]) & (lengths[active] > depth)]
        targets = patterns[starts[active] + depth]
        low[active] = _bisect_left(
            symbols[depth:], suffix_array, low[active], high[active], targets
        )
        high[active] = _bisect_left(
            symbols[depth:], suffix_array, low[active], high[active], targets + 1
        )
    return low, high


class NearestSuffixIndex:
    """Longest common prefix (LCP) index over the suffixes of `symbols` at `starts`, grouped by text id.

    Suffixes are sorted within each text, so the best matches for a query suffix are adjacent to its insertion point.
    Every substring of 2^k symbols is assigned a rank, which allows an LCP to be computed in logarithmic time.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, text_ids: np.ndarray
    ) -> None:
        self._size = len(symbols)
        self._names = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
        while (ranks := self._names[-1].astype(np.int64)).max() < self._size - 1:
            span = 1 << len(self._names) - 1
            rank_pairs = ranks * (self._size + 1) + np.pad(ranks[span:] + 1, (0, span))
            self._names.append(
                np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32)
            )
        sort_order = np.argsort(self._key(text_ids, starts))
        self._starts, self._texts, self._keys = (
            starts[sort_order],
            text_ids[sort_order],
            self._key(text_ids, starts)[sort_order],
        )

    def longest(self, text_ids: np.ndarray, query_starts: np.ndarray) -> np.ndarray:
        """Return the maximum LCP length between each query suffix and the indexed suffixes of the given text."""
        positions = np.searchsorted(self._keys, self._key(text_ids, query_starts))
        return np.maximum(
            self._shared(positions - 1, text_ids, query_starts),
            self._shared(positions, text_ids, query_starts),
        )

    def first_start(
        self, text_ids: np.ndarray, query_starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the earliest start in each text whose LCP with the query is at least `min_lengths`. One must exist."""
        low = high = np.searchsorted(self._keys, self._key(text_ids, query_starts))
        for step in 1 << np.arange(len(self._keys).bit_length())[::-1]:
            low = low - step * (
                self._shared(low - step, text_ids, query_starts) >= min_lengths
            )
            high = high + step * (
                self._shared(high + step - 1, text_ids, query_starts) >= min_lengths
            )
        return np.minimum.reduceat(
            np.append(self._starts, 0), np.column_stack([low, high]).ravel()
        )[::2]

    def _key(self, text_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return text_ids * self._size + self._names[-1][starts]

    def _shared(
        self, positions: np.ndarray, text_ids: np.ndarray, query_starts: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length of each query and the suffix at its index position, or 0 if that is outside the text."""
        clipped = positions.clip(0, len(self._keys) - 1)
        starts = self._starts[clipped]
        lcp_lengths = np.zeros(len(positions), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            lcp_lengths += (
                ranks[starts + lcp_lengths] == ranks[query_starts + lcp_lengths]
            ) * (1 << level)
        return lcp_lengths * (
            (clipped == positions) & (self._texts[clipped] == text_ids)
        )


def _bisect_left(
    words: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the first position in each range whose word is greater than or equal to the target."""
    active = np.arange(len(low))
    while len(active := active[low[active] < high[active]]):
        mid = (low[active] + high[active]) // 2
        is_less = words[suffix_array[mid]] < targets[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
    return low
