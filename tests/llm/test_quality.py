"""Test text statistics, decision lists, and the quality filter built on them."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from panelmill.llm import decision_list
from panelmill.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from panelmill.llm.quality import fit_quality_rules, evaluate_quality, filter_by_quality
from panelmill.storage.scratch import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_documents,
    make_labels,
    make_edge_case_documents,
    prose,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_edge_case_counts_match_brute_force_and_filter_preserves_columns(spark):
    docs, rows = make_edge_case_documents(spark)
    expected = Counter(
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows
    )
    assert to_multiset(evaluate_quality(docs, []), "doc_id", *COUNT_COLUMNS) == expected
    passing_rows = Counter(
        {
            row: n
            for row, n in to_multiset(docs).items()
            if not brute_force.compute_quality_counts(row[1])[-1]
        }
    )
    assert to_multiset(filter_by_quality(docs, [])) == passing_rows


def test_repeated_ngram_counts_are_exact_including_at_base_rule_thresholds(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "b", "1", "10", "\x01", " ", " ", "\n"], k=n))
        for n in range(300)
    ]
    for n_unique, n_repeated in ((49, 0), (50, 0), (30, 30), (30, 31)):
        texts.append(" ".join([*map(str, range(n_unique)), *["x"] * n_repeated]))
    actual = sorted(
        to_multiset(
            evaluate_quality(make_documents(spark, texts), []), "doc_id", *COUNT_COLUMNS
        )
    )
    assert actual == [
        (n, *brute_force.compute_quality_counts(text)) for n, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-4:]] == [True, False, False, True]


def test_sequential_covering_recovers_two_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    train, held_out = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def compute_true_labels(features: dict) -> np.ndarray:
        return (features["a"] > 0.9) | (features["b"] <= 0.3) & (features["c"] > 0.6)

    rules = learn_rules(train, compute_true_labels(train) ^ (rng.random(4000) < 0.03))
    statistics_per_rule = [
        sorted({condition.statistic for condition in rule.conditions}) for rule in rules
    ]
    assert sorted(statistics_per_rule) == [["a"], ["b", "c"]]
    assert (
        np.mean(
            np.any([rule.covers(held_out) for rule in rules], axis=0)
            == compute_true_labels(held_out)
        )
        > 0.99
    )


def test_grow_rule_picks_highest_gain_condition_at_each_step():
    rng = np.random.default_rng(2)
    sample = {name: rng.integers(12, size=300).astype(float) for name in "abc"}
    target, remaining_mask = (sample["a"] > 4) & (sample["b"] <= 6) ^ (
        rng.random(300) < 0.1
    ), np.ones(300, bool)

    def compute_foil_gain(condition: Condition) -> float:
        covered = target[remaining_mask & condition.holds(sample[condition.statistic])]
        return (
            covered.sum() * np.log2(covered.mean() / target[remaining_mask].mean())
            if covered.any()
            else 0
        )

    candidates = [
        Condition(name, above, level + 0.5)
        for name in sample
        for above in (False, True)
        for level in range(11)
    ]
    conditions = decision_list._grow_rule(sample, target)
    for condition in conditions:
        assert np.isclose(
            compute_foil_gain(condition), max(map(compute_foil_gain, candidates))
        )
        remaining_mask &= condition.holds(sample[condition.statistic])
    assert len(conditions) >= 2


def test_learns_no_rules_from_noise_constant_features_or_single_class():
    rng = np.random.default_rng(2)
    assert (
        learn_rules({name: rng.random(2000) for name in "abc"}, rng.random(2000) < 0.1)
        == []
    )
    assert learn_rules({"a": np.ones(50)}, np.arange(50) < 20) == []
    assert learn_rules({"a": np.arange(9.0)}, np.ones(9, bool)) == []
    assert learn_rules({"a": np.empty(0)}, np.empty(0, bool)) == []


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("a", True, 5), Condition("b", False, 1))),
        Rule((Condition("a", True, 2),)),
    ]
    df = create_local_df(
        spark, [(6.0, 1.0), (6.0, 2.0), (2.0, 0.0)], "a double, b double"
    )
    assert [row[0] for row in df.select(first_matching_rule(rules)).collect()] == [
        "a > 5 AND b <= 1",
        "a > 2",
        None,
    ]


def test_learned_rules_generalize_to_unlabelled_documents(spark):
    # The last two transforms deliberately corrupt the synthetic text.
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs = make_documents(spark, [transforms[n % 4](prose(n)) for n in range(200)])
    labels_df = make_labels(
        spark,
        [*[(n, int(n % 4 < 2)) for n in range(100)], (0, 0), (4, None), (None, 0)],
        "quality",
    )
    rules = fit_quality_rules(docs, labels_df, max_labelled=80)
    assert sorted(to_multiset(filter_by_quality(docs, rules), "doc_id")) == [
        (n,) for n in range(200) if n % 4 < 2
    ]


def test_empty_inputs_return_no_rules_and_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert fit_quality_rules(empty_df, make_labels(spark, [], "quality")) == []
    assert evaluate_quality(empty_df, []).isEmpty()
