"""Ordinal regression and toxicity grades. The insults are made up for the tests."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
import regex

from panelmill.llm.ordinal import fit_ordinal
from panelmill.llm.toxicity import fit_severity_model, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    to_multiset,
    make_documents,
    make_labels,
    make_edge_case_documents,
    prose,
)

INSULTS = {0: "", 1: "Dullard,", 2: "«grönk»", 5: "VILEWRETCH!"}


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 5)) < 0.3
    weights = np.array([2, -1, 0, 3, 0.5])
    thresholds = np.array([0.5, 2, 4])
    grades = (
        (features @ weights + rng.logistic(size=len(features)))[:, None] > thresholds
    ).sum(axis=1)
    model = fit_ordinal(*np.nonzero(features), grades, np.zeros(5), np.ones(5))
    np.testing.assert_allclose(
        [*model.weights, *model.thresholds], [*weights, *thresholds], atol=0.15
    )


def test_predicts_grades_for_unlabelled_documents(spark):
    grades = [[0, 0, 0, 1, 0, 2, 0, 5][n % 8] for n in range(480)]
    docs = make_documents(
        spark,
        [
            f"{prose(n, 30)} {INSULTS[grade]} {prose(-n, 30)}"
            for n, grade in enumerate(grades)
        ],
    )
    labels_df = make_labels(
        spark, [*enumerate(grades[:320]), (3, 0), (400, None), (None, 5)], "toxic"
    )
    model = fit_severity_model(docs.union(docs.limit(9)), labels_df, max_labelled=300)
    predictions = sorted(score_toxicity(docs.where("doc_id >= 320"), model).collect())
    assert [(row.grade, row.toxic) for row in predictions] == [
        (grade, grade > 0) for grade in grades[320:]
    ]
    np.testing.assert_allclose(
        [row.expected_severity for row in predictions], grades[320:], atol=0.4
    )

    edge_case_df, rows = make_edge_case_documents(spark)
    long_toxic_df = make_documents(spark, [f"{LONG_TEXT} vilewretch"], [99])
    flags = to_multiset(
        score_toxicity(edge_case_df.union(long_toxic_df), model), "doc_id", "toxic"
    )
    assert flags == Counter([*[(doc_id, False) for doc_id, _ in rows], (99, True)])


def test_keeps_all_predictive_terms_and_scores_match_reference_formula(spark):
    insults = ["".join(letters) for letters in product("bcdfgjlpq", repeat=4)][:5000]
    texts = [
        " ".join(insults[n % 50 :: 50]) if n < 200 else prose(n, 20)
        for n in range(1000)
    ]
    labels_df = make_labels(spark, [(n, int(n < 200)) for n in range(1000)], "toxic")
    model = fit_severity_model(make_documents(spark, texts), labels_df)
    weights = dict(zip(model.terms.to_pylist(), model.regression.weights, strict=True))
    assert weights.keys() == set(insults)

    held_out_texts = [
        f"{prose(n, 9)} {', '.join(insults[-1 - n : -1] * 2).upper()}!"
        for n in range(6)
    ]
    for row in score_toxicity(make_documents(spark, held_out_texts), model).collect():
        score = sum(
            weights.get(word, 0)
            for word in set(
                regex.findall(r"\p{L}+", held_out_texts[row.doc_id].lower())
            )
        )
        assert row.expected_severity == pytest.approx(
            1 / (1 + np.exp(model.regression.thresholds[0] - score))
        )


def test_handles_single_grade_no_labels_and_empty_input(spark):
    docs = make_documents(spark, ["a", None])
    for label_rows, grade in (([(0, 3), (1, 3)], 3), ([], 0)):
        model = fit_severity_model(docs, make_labels(spark, label_rows, "toxic"))
        assert sorted(to_multiset(score_toxicity(docs, model))) == [
            (n, grade, grade, 0, False) for n in (0, 1)
        ]
    assert score_toxicity(make_documents(spark, []), model).isEmpty()
