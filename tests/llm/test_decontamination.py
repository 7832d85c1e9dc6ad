"""Tests for suffix arrays and the benchmark decontamination built on them."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelmill.llm.decontamination import PART_BYTES, drop_contaminated, find_overlap
from panelmill.llm.suffix_array import find_ranges, build_suffix_array
from panelmill.storage.scratch import create_local_df, materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    to_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
)

WORD_LISTS = st.lists(st.integers(0, 2), max_size=60)


def make_benchmark(spark, items: list[tuple]):
    return create_local_df(spark, items, "item_id bigint, text string")


def summarize_overlap(overlap) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in overlap.collect()
    )


def compute_expected_summary(
    rows: list[tuple], items: list[tuple], ngram_size: int = 10
) -> Counter:
    hits = brute_force.find_benchmark_hits(
        [text for _, text in rows], items, ngram_size
    )
    return Counter(
        (row[0], n_words, n_hit, *ids)
        for row, (n_words, n_hit, ids) in zip(rows, hits, strict=True)
    )


@given(WORD_LISTS, WORD_LISTS.filter(len))
def test_suffix_array_order_and_search_match_brute_force(words, pattern):
    text, pattern = [*words, -1], pattern[:4]
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    (low,), (high,) = find_ranges(
        np.array(text),
        suffix_array,
        np.array(pattern),
        np.array([0]),
        np.array([len(pattern)]),
    )
    assert sorted(suffix_array[low:high]) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


def test_reports_longest_match_per_item_with_offsets_in_both_texts(spark):
    item_words = [f"w{n}" for n in range(30)]
    texts = [
        f"a b {' '.join(item_words[5:21]).upper()} c {'-'.join(item_words[:10])}",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
    ]
    items = [(7, " ".join(item_words)), (8, " ".join(item_words[:12]))]
    actual = sorted(
        find_overlap(
            make_documents(spark, texts), make_benchmark(spark, items)
        ).collect()
    )
    assert list(map(tuple, actual[0].matches)) == [(2, 16, "7", 5), (19, 10, "8", 0)]
    assert [(row.longest_match, row.n_hit, row.contaminated) for row in actual] == [
        (16, 26, True),
        *[(0, 0, False)] * 2,
    ]


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 200])
def test_overlapping_matches_equal_brute_force_regardless_of_benchmark_sharding(
    spark, part_bytes
):
    rng = random.Random(5)
    rows = [
        (n % 70, " ".join(rng.choices("abcd", [5, 5, 5, 1], k=rng.randrange(60))))
        for n in range(80)
    ] * 2
    items = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(3, 14)))) for n in range(30)
    ]
    docs = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    overlap = find_overlap(
        materialize(docs), make_benchmark(spark, items), 5, part_bytes
    )
    assert summarize_overlap(overlap) == compute_expected_summary(rows, items, 5)
    assert overlap._jdf.queryExecution().executedPlan().toString().count("Scan") == 1

    def find_longest_matches(text: str) -> Iterator[tuple]:
        for item_id, item in items:
            matcher = SequenceMatcher(None, item.split(), text.split(), autojunk=False)
            item_start, start, length = matcher.find_longest_match()
            if length >= min(5, len(item.split())):
                yield start, length, str(item_id), item_start

    actual = Counter(
        (row.doc_id, *map(tuple, row.matches)) for row in overlap.collect()
    )
    assert actual == Counter(
        (doc_id, *sorted(find_longest_matches(text))) for doc_id, text in rows
    )


def test_handles_long_repetitive_text_with_many_items_sharing_an_ngram(spark):
    rows = [(0, "x " + "0 " * 100_000), (1, "0 " * 9)]
    items = [*[(n, f"item{n} {'0 ' * 12}") for n in range(200)], (200, "0 " * 30_000)]
    docs = make_documents(spark, [text for _, text in rows])
    overlap = find_overlap(docs, make_benchmark(spark, items))
    assert summarize_overlap(overlap) == compute_expected_summary(rows, items)
    assert Counter(match[:2] for match in min(overlap.collect()).matches) == {
        (1, 12): 200,
        (1, 30_000): 1,
    }
    assert to_multiset(
        drop_contaminated(docs, make_benchmark(spark, items)), "doc_id"
    ) == {(1,): 1}


def test_handles_edge_case_documents_and_items(spark):
    docs, rows = make_edge_case_documents(spark)
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (10, "two, words"),
        (9, "TWO"),
        (9, "TWO"),
        (None, "one"),
    ]
    items += [
        (4, "echo " * 40),
        (5, LONG_TEXT[-400:]),
        (6, prose(50)[:150]),
        (7, "漢字 🙂🙂"),
        (8, "àé"),
    ]
    assert summarize_overlap(
        find_overlap(docs, make_benchmark(spark, items))
    ) == compute_expected_summary(rows, items)
    clean_docs = drop_contaminated(docs, make_benchmark(spark, items))
    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs, "doc_id") == Counter(
        (doc_id,) for doc_id in [0, 1, 2, 6, 7, 9, 51, 51, None, None]
    )


def test_handles_empty_inputs(spark):
    assert summarize_overlap(
        find_overlap(make_documents(spark, ["a b"]), make_benchmark(spark, []))
    ) == Counter([(0, 2, 0)])
    assert find_overlap(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
