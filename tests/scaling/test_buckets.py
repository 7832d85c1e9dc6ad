"""Tests that bucket size stays bounded as the input grows."""

from __future__ import annotations

from panelmill.storage.buckets import bucket_count


def test_buckets_of_multi_gigabyte_input_are_small_enough_to_sort_in_memory(spark):
    assert all(
        n_bytes / bucket_count(spark, n_bytes) <= 16 << 20
        for n_bytes in (1 << 30, 6 << 30)
    )
