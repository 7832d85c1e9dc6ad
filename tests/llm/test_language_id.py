"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import regex

from panelmill.llm import language_id
from panelmill.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from panelmill.storage.scratch import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
)

TRAINING_ROWS = [
    (prose(n, 200, lang), lang) for lang in SYLLABLES for n in range(1000, 1020)
]


def fit_filters(spark, rows: list[tuple], **options) -> LanguageFilters:
    return fit_language_filters(
        create_local_df(spark, rows, "text string, lang string").coalesce(2), **options
    )


def extract_ngrams(text: str | None) -> list[bytes]:
    words = regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    data = f" {' '.join(words)} ".encode()
    return [
        data[start : start + order]
        for order in (3, 5)
        for start in range(len(data) - order + 1)
    ]


@pytest.mark.parametrize(
    ("relative_rate", "part_bytes"), [(0, 1 << 18), (0.25, language_id.PART_BYTES)]
)
def test_predictions_and_scores_match_exact_ngram_sets(
    spark, monkeypatch, relative_rate, part_bytes
):
    monkeypatch.setattr(language_id, "_POSITIONS_AT_ONCE", 997)
    monkeypatch.setattr(language_id, "PART_BYTES", part_bytes)
    # The last text pushes the frequency of the other n-grams in its language below one in a million.
    training_rows = [*TRAINING_ROWS, ("xq " * 200_000, "bb")]
    filters = fit_filters(
        spark, training_rows, false_positive_rate=1e-7, min_relative_rate=relative_rate
    )
    assert (filters.parts.n_parts > 1) == (part_bytes == 1 << 18)
    counts_by_lang = {
        lang: Counter(
            n
            for text, label in training_rows
            if label == lang
            for n in extract_ngrams(text)
        )
        for lang in SYLLABLES
    }
    totals = {lang: counts.total() for lang, counts in counts_by_lang.items()}

    def meets_relative_rate(ngram: bytes, lang: str) -> bool:
        rates = {
            candidate: counts[ngram] / totals[candidate]
            for candidate, counts in counts_by_lang.items()
        }
        return rates[lang] >= relative_rate * max(rates.values())

    ngram_sets = {
        lang: {ngram for ngram in counts if meets_relative_rate(ngram, lang)}
        for lang, counts in counts_by_lang.items()
    }
    texts = [
        f"«{prose(n, 1 + n % 7)}» {prose(n, n % 5, 'bb').upper()}—{prose(n, n % 3, 'cc')}"
        for n in range(90)
    ]
    for doc_id, lang, score in identify_languages(
        make_documents(spark, texts), filters
    ).collect():
        hits = {
            candidate: sum(ngram in ngrams for ngram in extract_ngrams(texts[doc_id]))
            for candidate, ngrams in ngram_sets.items()
        }
        assert (hits[lang], score) == (
            max(hits.values()),
            pytest.approx(hits[lang] / sum(hits.values()), abs=1e-4),
        )


def test_corrects_for_false_positives_in_saturated_filters_with_many_languages(spark):
    def generate_text(lang: int, seed: int, n_words: int) -> str:
        rng = random.Random(lang)
        vocabulary = [
            "".join(rng.choices("abcdefghijklmnop", k=5))
            for _ in range(900 if lang == 0 else 15)
        ]
        return " ".join(random.Random(seed).choices(vocabulary, k=n_words))

    filters = fit_filters(
        spark,
        [(generate_text(lang, 0, 3000 - lang), f"l{lang}") for lang in range(11)],
        false_positive_rate=0.9,
    )
    (part,) = filters.parts
    assert len(part.table) == 2 and 0.5 < part.false_positive_rates[0] <= 0.9
    # Most words are out of vocabulary, so the most saturated filter reports more raw hits than the correct one.
    texts = [
        f"{generate_text(lang, 1, 60)} {' '.join(generate_text(other, 1, 1) for other in range(50, 150))}"
        for lang in range(11)
    ]
    predictions = to_multiset(
        identify_languages(make_documents(spark, texts), filters), "doc_id", "lang_pred"
    )
    assert sorted(predictions) == [(lang, f"l{lang}") for lang in range(11)]


def test_handles_edge_case_rows_in_training_and_prediction(spark):
    boilerplate_rows = [
        (f"{text} {prose(7, 15, 'aa')}", lang) for text, lang in TRAINING_ROWS
    ]
    filters = fit_filters(
        spark,
        [
            *boilerplate_rows,
            (None, "dd"),
            ("", "dd"),
            ("123", "ee"),
            ("no language", None),
        ],
    )
    assert filters.languages == ("cc", "bb", "aa")
    docs, rows = make_edge_case_documents(spark)
    predictions = identify_languages(docs, filters).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = Counter(tuple(row) for row in predictions if row.lang_pred == "und")
    assert undetermined == {(n, "und", 0): 1 for n in (0, 1, 2, 6, None)}
    assert {row.lang_pred for row in predictions if row.doc_id in (10, 50, 51)} == {
        "aa"
    }
    assert [tuple(row) for row in predictions if row.doc_id == 9] == [(9, "cc", 0)]


def test_handles_empty_inputs(spark):
    empty_filters = fit_filters(spark, [])
    assert to_multiset(
        identify_languages(make_documents(spark, ["word"]), empty_filters)
    ) == Counter([(0, "und", 0)])
    assert identify_languages(make_documents(spark, []), empty_filters).isEmpty()
