"""Test that results are unchanged when tasks fail and are retried, as happens after executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.llm import language_model as lm
from panelmill.llm import packing, pigeonring, warc
from panelmill.llm.queries import default_tokenizer_path
from panelmill.llm.simhash import near_duplicate_groups
from tests.llm.corpus import to_multiset, make_documents, prose


@pytest.fixture
def fail_once(monkeypatch, tmp_path_factory) -> Iterator[Callable]:
    """Yield a helper that patches a task function to finish its work and then fail on each task's first attempt."""
    failure_marker = tmp_path_factory.mktemp("failures") / "happened"

    def inject_failure(module: object, name: str) -> None:
        original_func = getattr(module, name)

        def run_then_fail(*args: object) -> Iterator[pa.RecordBatch]:
            yield from original_func(*args)
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise RuntimeError("a failure made up for the test")

        monkeypatch.setattr(module, name, run_then_fail)

    yield inject_failure
    assert failure_marker.exists()


def packed(docs: DataFrame) -> DataFrame:
    return packing.pack_documents(
        docs, default_tokenizer_path(), window=128, shard_documents=16
    )


def scored(docs: DataFrame) -> DataFrame:
    scores = lm.score_documents(
        docs, lm.fit_language_model(docs, iterations=1, lexicon_words=50)
    )
    return scores.select("doc_id", "n_known", F.round("score", 3))


@pytest.mark.parametrize(
    ("operator", "module", "task"),
    [
        (packed, packing, "_pack_shard"),
        (near_duplicate_groups, pigeonring, "_link_buckets"),
        (scored, lm, "_count_partition"),
    ],
)
def test_task_retry_is_idempotent(spark, fail_once, operator, module, task):
    docs = make_documents(spark, [f"{prose(n % 10, 400)} {n}" for n in range(30)])
    expected = to_multiset(operator(docs))
    fail_once(module, task)
    assert to_multiset(operator(docs)) == expected


def test_retried_write_task_overwrites_its_own_archive(spark, fail_once, tmp_path):
    pages = spark.range(0, 40, 1, 2).selectExpr(
        "id AS page_id", "'about:blank' AS url", "repeat(id % 30, 100) AS html"
    )
    fail_once(warc, "_write_archive")
    warc.write_warc(pages, str(tmp_path))
    index_df = warc.build_page_index(
        warc.read_warc(warc.list_archives(spark, str(tmp_path)))
    )
    expected = {(n, n - 30 if n >= 30 else None, None): 1 for n in range(40)}
    assert to_multiset(index_df, "page_id", "refers_to", "error") == expected
