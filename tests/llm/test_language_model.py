"""Tests for the forward-backward algorithm and the HMM language model trained with it."""

from __future__ import annotations

import math
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from panelmill.llm import joins
from panelmill.llm.blocks import lengths_to_offsets
from panelmill.llm.hmm import Hmm, expected_counts, log10_likelihoods
from panelmill.llm.language_model import (
    NUM_WORD_CLASSES,
    LanguageModel,
    fit_language_model,
    score_documents,
    hash_word_classes,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    prose,
)

TRAINING_TEXTS = [
    prose(n, 150, lang) for n in range(100, 140) for lang in SYLLABLES
] + EDGE_CASE_TEXTS[:8]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Fit a model with a lexicon small enough that most words are looked up through the join."""
    return fit_language_model(
        make_documents(spark, TRAINING_TEXTS), 4, 5, lexicon_words=300
    )


def test_likelihoods_and_expected_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    hmm = Hmm(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )
    sequences = [rng.integers(4, size=length) for length in (3, 1, 6, 3, 5)]
    likelihoods = []
    counts = Hmm(*map(np.zeros_like, hmm))
    for symbols in sequences:
        paths = list(product(range(3), repeat=len(symbols)))
        path_probs = [
            hmm.start[path[0]]
            * math.prod(hmm.transitions[transition] for transition in pairwise(path))
            for path in paths
        ]
        joint_probs = np.multiply(
            path_probs, [hmm.emissions[symbols, path].prod() for path in paths]
        )
        likelihoods.append(math.log10(sum(joint_probs)))
        for path, posterior in zip(
            paths, np.divide(joint_probs, sum(joint_probs)), strict=True
        ):
            counts.start[path[0]] += posterior
            np.add.at(counts.emissions, (symbols, path), posterior)
            for transition in pairwise(path):
                counts.transitions[transition] += posterior
    symbols_and_offsets = np.concatenate(sequences), lengths_to_offsets(
        np.array(list(map(len, sequences)))
    )
    np.testing.assert_allclose(
        log10_likelihoods(hmm, *symbols_and_offsets), likelihoods
    )
    np.testing.assert_allclose(
        np.vstack(expected_counts(hmm, *symbols_and_offsets)), np.vstack(counts)
    )


def test_counts_and_base_scores_match_brute_force_on_edge_cases(
    spark, model, monkeypatch
):
    # Hot keys, including the out-of-vocabulary `echo`, use a broadcast join; the other words use a shuffle join.
    monkeypatch.setattr(joins, "HOT_KEYS", 40)
    docs, rows = make_edge_case_documents(spark)
    actual = sorted(
        score_documents(docs, model).collect(),
        key=lambda row: (str(row.doc_id), row.base_score),
    )
    scores = brute_force.compute_unigram_scores(
        TRAINING_TEXTS, [text for _, text in rows]
    )
    expected = sorted(
        ((row[0], *stats) for row, stats in zip(rows, scores, strict=True)),
        key=lambda x: (str(x[0]), x[3]),
    )
    assert [row[:4] for row in actual] == [
        (*row[:3], pytest.approx(row[3])) for row in expected
    ]
    assert all(-math.inf < row.score < 0 for row in actual)


def test_score_combines_forward_probability_with_in_class_word_probabilities(
    spark, model
):
    text = f"{prose(5, 40, 'bb')} never-seen"
    counts = {bytes(word): n for word, _, n in model.rare_words.collect()}
    counts |= dict(
        zip(model.lexicon.words.to_pylist(), model.lexicon.counts, strict=True)
    )
    class_totals = 1 + np.bincount(
        hash_word_classes(pa.array(list(counts))),
        np.array(list(counts.values())) + 1,
        NUM_WORD_CLASSES,
    )
    np.testing.assert_allclose(
        [*model.hmm.emissions.sum(axis=0), *model.hmm.transitions.sum(axis=1)], 1
    )

    tokens = [word.encode() for word in [*brute_force.tokenize_lowercase(text), ""]]
    forward_probs = model.hmm.start
    for token, symbol in zip(tokens, hash_word_classes(pa.array(tokens)), strict=True):
        emission_probs = (
            model.hmm.emissions[symbol]
            * (counts.get(token, 0) + 1)
            / class_totals[symbol]
        )
        forward_probs = (forward_probs * emission_probs) @ model.hmm.transitions
    assert score_documents(
        make_documents(spark, [text]), model
    ).first().score == pytest.approx(math.log10(forward_probs.sum()))


def test_training_counts_one_start_and_every_transition_of_a_long_text(spark):
    texts = [prose(1, 3000), prose(2, 20)]
    initial_hmm, trained_hmm = (
        fit_language_model(make_documents(spark, texts), 3, iterations).hmm
        for iterations in (0, 1)
    )
    tokens = [
        [word.encode() for word in [*brute_force.tokenize_lowercase(text), ""]]
        for text in texts
    ]
    counts = expected_counts(
        initial_hmm,
        hash_word_classes(pa.array(tokens[0] + tokens[1])),
        np.array([0, 3001, 3022]),
    )
    np.testing.assert_allclose(
        trained_hmm.start, (counts.start + 1) / (2 + 3), rtol=1e-3
    )
    smoothed_counts = counts.transitions + 1
    np.testing.assert_allclose(
        trained_hmm.transitions,
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True),
        rtol=1e-4,
    )


def test_hmm_outperforms_unigram_baseline_and_captures_word_order(spark, model):
    held_out_texts = [prose(n, 150, lang) for n, lang in enumerate(SYLLABLES)]
    interleaved_text = " ".join(
        word
        for words in zip(*map(str.split, held_out_texts), strict=True)
        for word in words
    )
    docs = make_documents(
        spark, [*held_out_texts, " ".join(held_out_texts), interleaved_text]
    )
    *monolingual, concatenated, interleaved = sorted(
        score_documents(docs, model).collect()
    )
    assert all(row.score > row.base_score + 0.1 * row.n_tokens for row in monolingual)
    assert (
        concatenated.base_score == pytest.approx(interleaved.base_score)
        and concatenated.score > interleaved.score + 100
    )


def test_handles_empty_inputs(spark):
    untrained_model = fit_language_model(make_documents(spark, []), iterations=1)
    row = score_documents(make_documents(spark, ["a b"]), untrained_model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.perplexity) == (
        3,
        0,
        0,
        pytest.approx(NUM_WORD_CLASSES),
    )
    assert score_documents(make_documents(spark, []), untrained_model).isEmpty()
