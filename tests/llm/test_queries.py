"""Test each query and the pipeline on the input tables against reference SQL, brute force or the labels."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelmill.llm import queries, sql
from panelmill.llm.toxicity import fit_severity_model, score_toxicity
from panelmill.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    to_multiset,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support.expected import assert_same_rows
from tests.support.tables import make_arrow_table

QUERIES = [
    corpus_pipeline.run,
    queries.warc_round_trip,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.simhash_groups,
    queries.language_predictions,
    queries.language_model_scores,
    queries.license_matches,
    queries.toxicity_scores,
    queries.benchmark_rankings,
    queries.whitened_embeddings,
    queries.quality_scores,
]
NATIVE_QUERIES = [
    queries.secret_findings,
    queries.quality_verdicts,
    queries.license_matches,
]
PLANTED_SECRET_PATTERN = re.compile(
    r'(?i)(?<=token = ")[0-9a-f]{40}|(?<=password=)[0-9a-f]{18}|AKIA[A-Z0-9]{16}'
)


@pytest.fixture(scope="module")
def result(spark, data_dir) -> Iterator[Callable[[Callable], pa.Table]]:
    """Yield a function that returns a query's result. Small queries mostly wait, so they run concurrently."""

    def run_query(query: Callable) -> pa.Table:
        df = query(spark, data_dir)
        if query in NATIVE_QUERIES:
            assert not re.search(
                "Python|Arrow|Pandas|RDD|UDF",
                df._jdf.queryExecution().executedPlan().toString(),
            )
        return df.toArrow()

    pool = ThreadPoolExecutor(3)
    futures = {query: pool.submit(run_query, query) for query in QUERIES}
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def given(data_dir) -> Callable[[str, str], dict]:
    """Return a function that reads a column of an input table into a dict keyed by ID."""
    return lambda table_name, column: index_by_id(
        pq.read_table(f"{data_dir}/{table_name}.parquet"), column
    )


def index_by_id(table: pa.Table, *columns: str) -> dict:
    values = [table[column].to_pylist() for column in columns]
    return dict(
        zip(
            table[0].to_pylist(),
            values[0] if len(columns) == 1 else zip(*values, strict=True),
            strict=True,
        )
    )


def is_in_fold(doc_id: int, n_folds: int, fold: int = 2) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def assert_packed(pieces: pa.Table, texts: dict[int, str | None]) -> None:
    tokenizer = Tokenizer.from_file(str(queries.default_tokenizer_path()))
    expected = []
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    for doc_id, encoding in zip(texts, encodings, strict=True):
        ids = np.array([*encoding.ids, 1], "<u4")
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]), len(ids))
            for start in range(0, len(ids), 2048)
        ]
    actual = pieces.select(["doc_id", "start", "ids_crc32", "doc_tokens"]).to_pylist()
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)
    sequence_lengths = (
        pieces.group_by("sequence_id")
        .aggregate([("length", "sum")])["length_sum"]
        .to_numpy()
    )
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.98 * 2048


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.warc_round_trip, sql.WARC_ROUND_TRIP),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.benchmark_rankings, sql.BENCHMARK_RANKINGS),
    ],
    ids=["warc_round_trip", "benchmark_overlap", "benchmark_rankings"],
)
def test_query_matches_reference_sql(result, data_dir, query, statement):
    db = duckdb.connect()
    for name in ("pages", "documents", "benchmark"):
        db.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    assert_same_rows(result(query), db.sql(statement).to_arrow_table())


def test_flags_exactly_the_planted_secrets(result, given):
    texts = given("documents", "text").items()
    planted = {
        (doc_id, *match.span())
        for doc_id, text in texts
        for match in PLANTED_SECRET_PATTERN.finditer(text or "")
    }
    findings = [
        row for row in result(queries.secret_findings).to_pylist() if row["is_secret"]
    ]
    assert (
        planted
        and {
            (row["doc_id"], row["start"], row["start"] + row["length"])
            for row in findings
        }
        == planted
    )


def test_all_documents_are_packed(result, given):
    assert_packed(result(queries.packed_pieces), given("documents", "text"))


def test_quality_counts_are_exact_and_verdicts_match_labels(result, given):
    verdicts = result(queries.quality_verdicts)
    counts = index_by_id(verdicts, *verdicts.column_names[1:7])
    kept_by_id = index_by_id(verdicts, "kept")
    assert counts == {
        doc_id: brute_force.compute_quality_counts(text)
        for doc_id, text in given("documents", "text").items()
    }
    labelled = [
        (doc_id, label)
        for doc_id, label in given("labels", "quality").items()
        if label is not None
    ]
    assert (
        np.mean(
            [
                kept_by_id[doc_id] == (label == 1 and not counts[doc_id][-1])
                for doc_id, label in labelled
            ]
        )
        > 0.98
    )


def test_simhash_groups_match_brute_force(result, given):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in given("documents", "text").items()
    }
    groups = brute_force.find_hamming_components(fingerprints, 4)
    expected = {
        doc_id: (f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    }
    assert (
        index_by_id(result(queries.simhash_groups), "fingerprint", "component_id")
        == expected
    )


def test_language_predictions_are_accurate_on_held_out_documents(result, given):
    predictions = index_by_id(
        result(queries.language_predictions), "held_out", "lang_pred"
    )
    texts = given("documents", "text")
    langs = given("documents", "lang")
    assert {doc_id: row[0] for doc_id, row in predictions.items()} == {
        doc_id: is_in_fold(doc_id, 4) for doc_id in texts
    }
    assert (
        np.mean(
            [
                predictions[doc_id][1] == langs[doc_id]
                for doc_id in texts
                if is_in_fold(doc_id, 4) and texts[doc_id] and langs[doc_id]
            ]
        )
        > 0.98
    )


def test_language_model_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    result, given
):
    scores = result(queries.language_model_scores)
    texts = given("documents", "text")
    train_ids = [doc_id for doc_id in texts if not is_in_fold(doc_id, 7)]
    expected = dict(
        zip(
            texts,
            brute_force.compute_unigram_scores(
                map(texts.get, train_ids), texts.values()
            ),
            strict=True,
        )
    )
    assert index_by_id(scores, "n_tokens", "n_known", "base_score") == {
        doc_id: pytest.approx(row) for doc_id, row in expected.items()
    }
    assert set(scores["train_tokens"].to_pylist()) == {
        sum(expected[doc_id][0] for doc_id in train_ids)
    }
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert len(held_out) == len(texts) - len(train_ids)
    assert (held_out.score - held_out.base_score).sum() > 0.2 * held_out.n_tokens.sum()


def test_finds_exactly_the_planted_licenses(result, given):
    notices = {
        "MIT": "released under the mit license",
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "All-Rights-Reserved": "all rights reserved",
    }
    texts = {
        doc_id: (text or "").lower()
        for doc_id, text in given("documents", "text").items()
    }
    planted = [
        (doc_id, name)
        for doc_id, text in texts.items()
        for name, notice in notices.items()
        if notice in text
    ]
    matches = [
        (row["doc_id"], row["license"])
        for row in result(queries.license_matches).to_pylist()
    ]
    assert planted and sorted(matches) == sorted(planted)


def test_toxicity_predictions_match_labels(result, given):
    predictions = index_by_id(result(queries.toxicity_scores), "toxic")
    confusion_matrix = Counter(
        (label, predictions[doc_id])
        for doc_id, label in given("labels", "toxic").items()
    )
    assert predictions.keys() == given("documents", "text").keys()
    assert (
        confusion_matrix[1, True] > 4 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 100 * confusion_matrix[0, True]
    )


def test_toxicity_model_generalizes_to_held_out_documents(spark, data_dir):
    # The smaller datasets have only a few dozen toxic labels, too few to learn insults in four languages.
    largest_data_dir = str(Path(data_dir).with_name("sf0.1"))
    docs, labels = (
        queries.read_table(spark, largest_data_dir, name)
        for name in ("documents", "labels")
    )
    held_out = queries.held_out(4)
    scores = score_toxicity(
        docs.where(held_out), fit_severity_model(docs, labels.where(~held_out))
    )
    confusion_matrix = to_multiset(
        scores.join(labels.withColumnRenamed("toxic", "label"), "doc_id"),
        "label",
        "toxic",
    )
    assert (
        confusion_matrix[1, True] > 5 * confusion_matrix[1, False]
        and confusion_matrix[1, True] > 9 * confusion_matrix[0, True]
    )


def test_whitened_embeddings_match_dense_decomposition(result, given):
    assert_same_rows(
        result(queries.whitened_embeddings),
        brute_force.whitened(given("embeddings", "embedding")),
        1e-7,
    )


def test_quality_model_trained_on_positive_labels_generalizes_to_held_out_documents(
    result, given
):
    predictions = index_by_id(
        result(queries.quality_scores), "held_out", "score", "predicted"
    )
    assert {doc_id: row[0] for doc_id, row in predictions.items()} == {
        doc_id: is_in_fold(doc_id, 3, 1) for doc_id in given("documents", "text")
    }
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in predictions.values()
    )
    confusion_matrix = Counter(
        (label, predictions[doc_id][2])
        for doc_id, label in given("labels", "quality").items()
        if predictions[doc_id][0]
    )
    assert (
        confusion_matrix[1, 1] > 20 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 10 * confusion_matrix[0, 1]
    )
    errors = [
        predictions[doc_id][1] - label
        for doc_id, label in given("labels", "quality").items()
        if predictions[doc_id][0]
    ]
    assert abs(sum(errors)) < 0.05 * len(errors)


def test_pipeline_packs_filtered_deduplicated_and_decontaminated_documents(
    result, given
):
    passes_quality = index_by_id(result(queries.quality_verdicts), "kept")
    texts = {
        doc_id: text
        for doc_id, text in given("documents", "text").items()
        if passes_quality[doc_id]
    }
    groups = brute_force.find_hamming_components(
        {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}, 4
    )
    texts = {doc_id: text for doc_id, text in texts.items() if groups[doc_id] == doc_id}
    hits = brute_force.find_benchmark_hits(
        texts.values(), given("benchmark", "text").items()
    )
    clean_ids = [
        doc_id for doc_id, (_, n_hit, _) in zip(texts, hits, strict=True) if not n_hit
    ]
    assert len(clean_ids) < len(texts) < len(groups) < len(passes_quality)
    assert_packed(
        result(corpus_pipeline.run),
        {
            doc_id: PLANTED_SECRET_PATTERN.sub("[REDACTED]", texts[doc_id])
            for doc_id in clean_ids
        },
    )


def test_every_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, tmp_path
):
    pq.write_table(
        make_arrow_table([(1, None), (None, 0)], "doc_id bigint, quality int"),
        tmp_path / "labels.parquet",
    )
    items = [(1, LONG_TEXT[-200:]), (None, None)]
    pq.write_table(
        make_arrow_table(items, "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    # The password is a fake test value.
    edge_case_df = make_edge_case_documents(spark)[0].union(
        make_documents(spark, [f"{prose(60)} password=5f4dcc3b5aa765d61d"], [60])
    )
    docs, ids_per_stage = edge_case_df, []
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, edge_case_df.limit(0), str(tmp_path)).isEmpty()
        assert docs.columns == edge_case_df.columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_per_stage.append(
            sorted(doc_id or 0 for (doc_id,) in to_multiset(docs, "doc_id").elements())
        )
    assert ids_per_stage == [
        [0, 10, 50, 50, 51, 51, 60],
        [0, 10, 50, 51, 51, 60],
        *[[0, 50, 51, 51, 60]] * 3,
    ]
    token_ids = np.frombuffer(docs.where("doc_id = 60").first().token_ids, "<u4")[:-1]
    assert (
        Tokenizer.from_file(str(queries.default_tokenizer_path()))
        .decode(token_ids)
        .endswith("password=[REDACTED]")
    )
