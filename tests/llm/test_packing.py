"""Test tokenization, best-fit decreasing packing, and mapping sequences back to documents."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelmill.llm import packing
from panelmill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from panelmill.llm.queries import default_tokenizer_path
from panelmill.llm.tokenizer import BlockTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    "　",
    "'s",
    "'",
    "the",
    "é",
    "×",
    "я",
    "漢",
    "7",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def exact() -> Tokenizer:
    return Tokenizer.from_file(str(default_tokenizer_path()))


@pytest.fixture(scope="module")
def fast() -> BlockTokenizer:
    return BlockTokenizer(default_tokenizer_path())


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
        ).map("".join),
        max_size=5,
    )
)
def test_block_tokenizer_matches_tokenizers_library(exact, fast, texts):
    actual = [ids.tolist() for ids in fast.encode(pa.array(texts, pa.string()))]
    assert actual == [
        exact.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_unsupported_vocabulary_falls_back_to_tokenizers_library():
    path = default_tokenizer_path().with_name("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[:8]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [ids.tolist() for ids in BlockTokenizer(path).encode(pa.array(texts))] == [
        encoding.ids for encoding in expected
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_segment_tree_picks_same_window_as_linear_search(case):
    capacity, lengths = case
    placements = best_fit_decreasing(lengths, capacity)
    free_space = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        window, offset = placements[item]
        if not any(space >= lengths[item] for space in free_space):
            free_space.append(capacity)
        assert (
            capacity - offset
            == free_space[window]
            == min(space for space in free_space if space >= lengths[item])
        )
        free_space[window] -= lengths[item]


def test_edge_case_tokens_are_packed_exactly_once_without_gaps(
    spark, exact, monkeypatch
):
    monkeypatch.setattr(packing, "_TOKENIZED_BYTES", 1000)
    docs, rows = make_edge_case_documents(spark)
    pieces = (
        pack_documents(docs, default_tokenizer_path(), window=500, shard_documents=8)
        .coalesce(1)
        .collect()
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 500])
            for start in range(0, len(ids), 500)
        )
    assert (
        Counter(
            (p.doc_id, p.start, p.doc_tokens, *unpack_token_ids(p.token_ids))
            for p in pieces
        )
        == expected
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, 4 * piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(piece.token_ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 500


def test_shards_are_sized_by_text_bytes_and_packed_as_a_unit(spark, monkeypatch):
    monkeypatch.setattr(packing, "_TOKENIZED_BYTES", 1000)
    texts = [prose(n, 100) for n in range(120)]
    shard_bytes = sum(map(len, texts)) // 3 + 1
    pieces = pack_documents(
        make_documents(spark, texts),
        default_tokenizer_path(),
        1 << 16,
        shard_bytes=shard_bytes,
    )
    assert sorted(to_multiset(pieces, "sequence_id")) == [
        (shard << 32,) for shard in range(3)
    ]


def test_packing_has_high_utilization_and_is_independent_of_input_order(spark):
    docs = make_documents(spark, [prose(n, n % 90) for n in range(600)])
    pieces, shuffled_pieces = (
        to_multiset(pack_documents(df, default_tokenizer_path(), 256))
        for df in (docs, docs.repartition(5))
    )
    assert pieces == shuffled_pieces
    assert sum(piece[2] for piece in pieces) > 0.99 * 256 * len(
        {piece[5] for piece in pieces}
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark, exact):
    texts = [" a" * 6, " b", " c" * 7]
    sequences = assemble_sequences(
        pack_documents(make_documents(spark, texts), default_tokenizer_path(), 9),
        10,
        pad_id=300,
    )
    a, b, c = (exact.encode(text).ids + [1] for text in texts)
    actual = sorted(
        (row.doc_ids, row.offsets, unpack_token_ids(row.token_ids))
        for row in sequences.collect()
    )
    assert actual == [([0, 1], [0, 7], [*a, *b, 300]), ([2], [0], c)]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark, []), default_tokenizer_path()).isEmpty()


def test_heavily_duplicated_rows_are_spread_across_shards(spark):
    ids = [*range(200), *[None] * 205, *[7] * 195]
    texts = [*map(prose, range(200)), *[None] * 205, *["a b"] * 195]
    docs = make_documents(spark, texts, ids)
    pieces = pack_documents(
        docs, default_tokenizer_path(), shard_documents=40
    ).collect()
    duplicates = [piece for piece in pieces if piece.doc_tokens <= 3]
    assert Counter(piece.doc_id for piece in pieces) == Counter(ids)
    assert Counter((piece.doc_id, piece.length) for piece in duplicates) == {
        (None, 1): 205,
        (7, 3): 195,
    }
    assert (
        max(
            Counter(
                (piece.doc_id, piece.sequence_id >> 32) for piece in duplicates
            ).values()
        )
        <= 120
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert to_multiset(
        pack_documents(
            docs.repartition(5), default_tokenizer_path(), shard_documents=40
        )
    ) == Counter(pieces)
