"""Test compressed posting lists, Block-Max MaxScore and sharded search against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelmill.llm import lexical_search, max_score
from panelmill.llm.lexical_search import build_index, search
from panelmill.llm.postings import PostingLists, compress_lists, impacts
from panelmill.storage.scratch import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    to_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
)


class SpyPostingLists(PostingLists):
    """Posting lists built from a term frequency matrix that record which blocks are decompressed."""

    def __init__(self, frequencies: np.ndarray, norms: np.ndarray) -> None:
        terms, docs = np.nonzero(frequencies)
        super().__init__(
            pa.table(
                compress_lists(
                    np.bincount(terms), docs, frequencies[terms, docs], norms
                )
            ),
            norms,
        )
        self.read: set[int] = set()

    def decompress(self, blocks: np.ndarray):
        self.read.update(blocks.tolist())
        return super().decompress(blocks)


def brute_force_top_k(
    frequencies: np.ndarray, norms: np.ndarray, weights: np.ndarray, top_k: int
) -> list[tuple[int, int]]:
    scores = weights @ impacts(frequencies, norms)
    return [
        (doc, scores[doc])
        for doc in np.argsort(-scores, kind="stable")[:top_k]
        if scores[doc] > 0
    ]


def make_queries(spark, rows):
    conflicting_columns = {
        name: lit("extra") for name in ("query", "term", "rank", "doc_id", "score")
    }
    return create_local_df(spark, rows, "item_id bigint, text string").withColumns(
        conflicting_columns
    )


def test_posting_list_compression_round_trips_for_all_code_lengths():
    frequencies = np.zeros((3, 40_000), np.int64)
    frequencies[0, ::3], frequencies[1, -1] = 1, 7
    frequencies[2, [0, 127, 255, 16_639, 39_999]] = [127, 128, 2**14, 2**21, 2**28]
    norms = np.full(40_000, 10**12)
    posting_lists = SpyPostingLists(frequencies, norms)
    postings = posting_lists.decompress(np.arange(len(posting_lists.block_maxima) - 1))
    assert postings.docs.tolist() == np.nonzero(frequencies)[1].tolist()
    assert (
        postings.impacts.tolist()
        == impacts(frequencies, norms)[frequencies > 0].tolist()
    )
    assert (
        posting_lists.list_maxima.tolist()
        == impacts(frequencies, norms).max(axis=1).tolist()
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 12),
    st.integers(1, 3000),
    st.integers(1, 20),
    st.booleans(),
)
def test_pruning_matches_brute_force_and_breaks_ties_by_doc_number(
    seed, n_terms, n_docs, top_k, force_ties
):
    rng = np.random.default_rng(seed)
    present = rng.random((n_terms, n_docs)) < rng.random((n_terms, 1)) ** 3
    present[:, rng.integers(n_docs)] = True
    frequencies = present * (1 if force_ties else rng.geometric(0.5, present.shape))
    norms = rng.integers(200, 202 if force_ties else 3000, n_docs)
    weights = rng.integers(0, 3 if force_ties else 9000, n_terms)
    actual = max_score.find_top_documents(
        SpyPostingLists(frequencies, norms), np.arange(n_terms), weights, top_k
    )
    assert actual == brute_force_top_k(frequencies, norms, weights, top_k)


def test_block_maxima_prune_candidates_that_pass_global_bounds():
    frequencies = np.ones((2, 50_000), np.int64)
    norms = np.full(50_000, 800)
    weights = np.array([1000, 2000])
    frequencies[0, [*range(10), 30_000]] = [*[40] * 10, 50]
    posting_lists = SpyPostingLists(frequencies, norms)
    assert max_score.find_top_documents(
        posting_lists, np.arange(2), weights, 10
    ) == brute_force_top_k(frequencies, norms, weights, 10)
    non_essential_blocks, _ = posting_lists.blocks_between(np.array([0]), 0, 50_000)
    # In the non-essential list, only the first window and the block holding the top document are decompressed.
    assert sorted(posting_lists.read & set(non_essential_blocks.tolist())) == [
        0,
        1,
        2,
        3,
        30_000 // 64,
    ]


def test_edge_case_rankings_are_independent_of_sharding_and_batching(
    spark, monkeypatch
):
    edge_case_df, rows = make_edge_case_documents(spark)
    extra_rows = [
        (900 - n, prose(n % 40, 5 + n % 40, "aa" if n % 4 else "cc"))
        for n in range(400)
    ]
    docs = edge_case_df.union(
        make_documents(
            spark,
            [text for _, text in extra_rows],
            [doc_id for doc_id, _ in extra_rows],
        )
    )
    texts = [
        None,
        "",
        "?!",
        "unheard",
        "ONE one two",
        "ÀÉ 漢字 àé",
        "w" * 200_000,
        LONG_TEXT,
        prose(50),
    ]
    items = [
        *enumerate(texts),
        (8, prose(50)),
        (8, "echo"),
        (9, prose(8, 9, "cc")),
        (None, prose(53, 30)),
    ]

    rankings_df = search(build_index(docs), make_queries(spark, items))
    assert rankings_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(rankings_df) == brute_force.compute_bm25_rankings(
        rows + extra_rows, items
    )

    monkeypatch.setattr(lexical_search, "BROADCAST_QUERY_BYTES", 0)
    index = build_index(docs.repartition(3), shard_bytes=8000)
    assert index.lists.select("shard").distinct().count() > 10
    rankings_df = search(
        index, make_queries(spark, items), top_k=3, batch_bytes=100_000
    )
    assert to_multiset(rankings_df) == brute_force.compute_bm25_rankings(
        rows + extra_rows, items, 3
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "one")]), ([None, "..."], [(1, "one")]), (["one"], [])],
)
def test_search_returns_no_rows_without_terms_or_queries(spark, texts, items):
    assert (
        search(
            build_index(make_documents(spark, texts)), make_queries(spark, items)
        ).collect()
        == []
    )


def test_term_in_every_document_of_large_corpus_has_zero_weight(spark):
    index = build_index(make_documents(spark, ["same"] * 1200 + ["same other"]))
    rankings_df = search(index, make_queries(spark, [(1, "same"), (2, "same other")]))
    assert to_multiset(rankings_df, "item_id", "doc_id") == {(2, 1200): 1}
