"""Block-Max MaxScore: exact top-k retrieval for one query on one shard, skipping most postings.

Posting lists are sorted by their score upper bound. Lists whose cumulative bound does not exceed the lowest score in
the heap are non-essential: a document that appears only in them cannot reach the top k (Turtle and Flood, 1995).
Candidates come from the essential lists. Non-essential lists are first checked using their block maxima, and a block
is decompressed only for candidates that can still reach the top k (Chakrabarti, Chaudhuri and Ganti, 2011).

Documents are processed in ascending order, one window at a time, so that each step is vectorized.
"""

from __future__ import annotations

import heapq

import numpy as np

from panelmill.llm.postings import NO_BLOCK, PostingLists

# Windows start small to establish a threshold early, then grow as it stabilizes.
_FIRST_WINDOW, _WINDOW_GROWTH = 256, 4
# Limit on posting lists times documents per window. Queries with many terms use narrower windows to stay within it.
_MAX_CELLS_PER_BATCH = 1 << 21


def find_top_documents(
    index: PostingLists, list_ids: np.ndarray, weights: np.ndarray, top_k: int
) -> list[tuple[int, int]]:
    """Return the `top_k` (document, score) pairs with a positive score, breaking ties by ascending document number.

    A document's score is the sum, over `list_ids`, of the list's weight times the document's impact in that list.
    """
    upper_bounds = weights * index.list_maxima[list_ids]
    order = np.argsort(upper_bounds)
    list_ids = list_ids[order]
    weights = weights[order]
    cumulative_bounds = np.cumsum(upper_bounds[order])

    heap: list[tuple[int, int]] = []
    start, threshold = 0, 0
    while start < index.n_docs and (
        pivot := np.searchsorted(cumulative_bounds, threshold, "right")
    ) < len(list_ids):
        window_size = min(
            max(_FIRST_WINDOW, _WINDOW_GROWTH * start),
            max(1, _MAX_CELLS_PER_BATCH // len(list_ids)),
        )
        stop = min(start + window_size, index.n_docs)
        docs, scores = _find_candidates(
            index, list_ids[pivot:], weights[pivot:], start, stop
        )
        docs, scores = _prune_candidates(
            index, list_ids[:pivot], weights[:pivot], docs, scores, threshold
        )
        top_indices = np.argsort(-scores, kind="stable")[:top_k]
        for entry in zip(
            scores[top_indices].tolist(), (-docs[top_indices]).tolist(), strict=True
        ):
            (heapq.heappushpop if len(heap) == top_k else heapq.heappush)(heap, entry)
        start = stop
        threshold = heap[0][0] if len(heap) == top_k else 0
    return [(-doc, score) for score, doc in sorted(heap, reverse=True)]


def _find_candidates(
    index: PostingLists,
    essential: np.ndarray,
    weights: np.ndarray,
    start: int,
    stop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the documents in [start, stop) with a nonzero score from the essential lists, and those partial scores."""
    blocks, n_blocks = index.blocks_between(essential, start, stop)
    docs, impacts, block_indices = index.decompress(blocks)
    in_window = (docs >= start) & (docs < stop)
    scores = np.zeros(stop - start, np.int64)
    np.add.at(
        scores,
        docs[in_window] - start,
        (np.repeat(weights, n_blocks)[block_indices] * impacts)[in_window],
    )
    candidate_offsets = np.flatnonzero(scores)
    return start + candidate_offsets, scores[candidate_offsets]


def _prune_candidates(
    index: PostingLists,
    non_essential: np.ndarray,
    weights: np.ndarray,
    docs: np.ndarray,
    scores: np.ndarray,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates whose full score exceeds `threshold`, and their scores. Lists are read highest bound first."""
    blocks = index.blocks_at(non_essential[:, None], docs)
    remaining_bounds = np.cumsum(weights[:, None] * index.block_maxima[blocks], axis=0)
    active = np.arange(len(docs))
    for i in reversed(range(len(non_essential))):
        active = active[scores[active] + remaining_bounds[i, active] > threshold]
        to_score = active[blocks[i, active] != NO_BLOCK]
        if len(to_score):
            postings = index.decompress(np.unique(blocks[i, to_score]))
            positions = np.searchsorted(postings.docs, docs[to_score])
            scores[to_score] += (
                weights[i]
                * postings.impacts[positions]
                * (postings.docs[positions] == docs[to_score])
            )
    active = active[scores[active] > threshold]
    return docs[active], scores[active]
