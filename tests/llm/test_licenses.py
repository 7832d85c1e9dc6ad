"""Test license notice detection on synthetic documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from panelmill.llm.joins import BROADCAST_ROWS
from panelmill.llm.license_notices import STANDARD_TEXTS, build_default_templates
from panelmill.llm.licenses import ROWS_PER_BAND, min_bands_for_recall, find_licenses
from panelmill.storage.scratch import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    to_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
)


def make_templates(spark, rows: list[tuple]):
    return create_local_df(spark, rows, "license string, text string")


def test_band_count_is_minimal_for_target_recall(spark):
    similarity = col("id") / 100
    for jaccard, bands in (
        spark.range(10, 90)
        .select(similarity, min_bands_for_recall(similarity, 0.999))
        .collect()
    ):
        assert (
            (1 - jaccard**ROWS_PER_BAND) ** bands
            <= 0.001
            < (1 - jaccard**ROWS_PER_BAND) ** (bands - 1)
        )


def test_each_default_template_is_distinguished_from_similar_licenses(spark):
    templates_df = build_default_templates(spark)
    rows = templates_df.collect()
    texts = [
        f"{prose(n, 10 + n)}\n// {row.text.upper()}.\n{prose(-n, 20)}"
        for n, row in enumerate(rows)
    ]
    matches = to_multiset(
        find_licenses(make_documents(spark, texts), templates_df),
        "doc_id",
        "license",
        "containment",
        "first_word",
    )
    assert sorted(matches) == [
        (n, row.license, 1.0, 10 + n) for n, row in enumerate(rows)
    ]


def test_reports_correct_or_unknown_version_and_picks_highest_containment(spark):
    cases = {
        "Licensed under the GNU General Public License, version 1": "GPL-1.0",
        "Licensed under the GNU General Public License, version three": "GPL-unknown-version",
        "Licensed under the GNU Lesser General Public License, version 2": "LGPL-2.0",
        "available under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Licensed under the Apache License, Version 2.7": "Apache-unknown-version",
        "SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "licensed under the terms of the MIT license": "MIT",
        "Photo: CC BY-SA 3.0": "CC-BY-SA-3.0",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "CC-BY-NC-SA-4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "CC-BY-NC-ND-4.0",
    }

    def extract_shingles(text: str) -> set[tuple]:
        return set(brute_force.windows(re.findall("[a-z0-9]+", text.lower()), 3))

    def find_best_match(text: str) -> tuple[str, float]:
        candidates = [
            (
                len(template_shingles & extract_shingles(text))
                / len(template_shingles),
                len(template_shingles),
                name,
            )
            for name, template_shingles in catalog
            if not any(
                word.isdigit()
                for shingle in template_shingles - extract_shingles(text)
                for word in shingle
            )
        ]
        return max(candidates)[::-2]

    catalog = [
        (name, extract_shingles(text))
        for name, text in build_default_templates(spark).collect()
    ]
    texts = [
        f"{prose(n, 30)} {notice}. {prose(-n, 30)}" for n, notice in enumerate(cases)
    ]
    matches = sorted(
        find_licenses(
            make_documents(spark, texts), build_default_templates(spark)
        ).collect()
    )
    assert [row.license for row in matches] == list(cases.values())
    assert [(row.license, row.containment) for row in matches] == list(
        map(find_best_match, texts)
    )


def test_tied_licenses_are_reported_as_ambiguous(spark):
    templates_df = make_templates(
        spark, [(name, f"a b c d e f g {name}") for name in ("Y", "X")]
    )
    matches_df = find_licenses(
        make_documents(spark, ["a b c d e f g", "a b c d e f g y"]), templates_df
    )
    assert sorted(to_multiset(matches_df, "doc_id", "license")) == [
        (0, "X or Y"),
        (1, "Y"),
    ]


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng = random.Random(6)
    notices = {
        f"L{length}": [f"w{length}x{n}" for n in range(length)]
        for length in (3, 12, 27, 53, 150)
    }
    texts, expected = [], {}
    for doc_id, (name, original) in enumerate(list(notices.items()) * 24):
        words = list(original)
        for _ in range(rng.randrange(2 + len(words) // 8)):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["other"], [words[position], "inserted"]]
            )
        texts.append(
            f"{prose(doc_id, rng.randrange(300))} {' '.join(words)} {prose(doc_id, 30)}"
        )
        template_shingles = set(brute_force.windows(original, 3))
        if (
            containment := len(template_shingles & set(brute_force.windows(words, 3)))
            / len(template_shingles)
        ) >= 0.8:
            expected[doc_id, name] = containment
    templates_df = make_templates(
        spark, [(name, " ".join(words)) for name, words in notices.items()]
    )
    actual = {
        row[:2]: row.containment
        for row in find_licenses(make_documents(spark, texts), templates_df).collect()
    }
    assert (
        actual == pytest.approx(expected)
        and 30 < len(expected) < 90
        and min(expected.values()) < 0.85
    )


@pytest.mark.parametrize("broadcast_rows", [BROADCAST_ROWS, 0])
def test_handles_edge_case_rows_multiple_licenses_and_invalid_templates(
    spark, broadcast_rows
):
    dual_licensed = "Licensed under the MIT License. Licensed under the Apache License, Version 2.0."
    scattered_notice = f"licensed under the {prose(1, 50)} under the MIT {prose(2, 50)} the MIT license"
    texts = [
        dual_licensed,
        dual_licensed,
        f"{LONG_TEXT} {dict(STANDARD_TEXTS)['ISC']}",
        "All rights reserved. " * 200,
        scattered_notice,
    ]
    docs = make_edge_case_documents(spark)[0].union(
        make_documents(spark, texts, [70, 70, None, 71, 72])
    )
    invalid_templates = [(None, "echo echo echo"), ("A", None), ("B", "two words")]
    templates_df = build_default_templates(spark).union(
        make_templates(spark, invalid_templates * 2)
    )
    expected = [(70, "MIT", 0, 5), (70, "Apache-2.0", 5, 8), (None, "ISC", 60_000, 20)]
    expected += [(71, "All-Rights-Reserved", 0, 3)]
    matches_df = find_licenses(docs, templates_df, broadcast_rows=broadcast_rows)
    assert to_multiset(
        matches_df, "doc_id", "license", "first_word", "n_words"
    ) == Counter(expected)


def test_empty_inputs_return_no_matches(spark):
    assert find_licenses(
        make_documents(spark, []), make_templates(spark, [("A", "a b c")])
    ).isEmpty()
    assert find_licenses(
        make_documents(spark, ["All rights reserved"]), make_templates(spark, [])
    ).isEmpty()
