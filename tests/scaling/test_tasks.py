"""Tests that tasks are sized from the input and that the session config is restored afterwards."""

from __future__ import annotations

import pytest

from panelmill.tasks import SHUFFLE_BYTES, SPLIT_BYTES, sized_tasks

PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT = "spark.sql.files.maxPartitionBytes"


def test_config_is_restored_when_outermost_context_exits_even_on_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), sized_tasks(spark, 5000 * SHUFFLE_BYTES):
        with sized_tasks(spark, 0):
            pass
        assert (spark.conf.get(PARTITIONS), spark.conf.get(SPLIT)) == (
            "5000",
            str(SPLIT_BYTES),
        )
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_preserves_config_that_yields_smaller_tasks(spark, configure):
    configure({PARTITIONS: "300", SPLIT: "1MB"})
    with sized_tasks(spark, 20 * SHUFFLE_BYTES):
        assert (spark.conf.get(PARTITIONS), spark.conf.get(SPLIT)) == ("300", "1MB")
