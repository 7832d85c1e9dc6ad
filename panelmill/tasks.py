"""Bound Spark task sizes so that larger inputs produce more tasks rather than larger ones that spill to disk."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Spark sizes tasks by compressed bytes, but panel rows take 10-20x as much space during a sort.
SPLIT_BYTES = 8 << 20
SHUFFLE_BYTES = 16 << 20
MAX_OPEN_FILES = 32

_LOCK = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_saved_confs: dict[tuple[SparkSession, str], dict[str, str | None]] = {}


def sized_tasks(spark: SparkSession, n_bytes: int) -> AbstractContextManager[None]:
    """Temporarily tune partition sizes for `n_bytes` of compressed input. Results are unaffected.

    Settings that already give smaller tasks are kept. Contexts may nest and overlap across threads: the first to
    enter sets the overrides, and the original session config is restored when the last one exits.
    """
    return _override_conf(spark, "sizes", lambda: _get_conf_overrides(spark, n_bytes))


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let tasks keep one file open per partition, falling back to a sort beyond `MAX_OPEN_FILES`."""
    return _override_conf(
        spark,
        "writers",
        lambda: {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
    )


@contextmanager
def _override_conf(
    spark: SparkSession, purpose: str, settings: Callable[[], dict[str, str | None]]
) -> Iterator[None]:
    override_key = spark, purpose
    with _LOCK:
        if not _override_ref_counts[override_key]:
            overrides = settings()
            _saved_confs[override_key] = {
                key: spark.conf.get(key, None) for key in overrides
            }
            _apply_conf(spark, overrides)
        _override_ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _LOCK:
            _override_ref_counts[override_key] -= 1
            if not _override_ref_counts[override_key]:
                del _override_ref_counts[override_key]
                _apply_conf(spark, _saved_confs.pop(override_key))


def _get_conf_overrides(spark: SparkSession, n_bytes: int) -> dict[str, str | None]:
    limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
    }
    # Input that fits in a single task is not worth splitting further.
    if n_bytes <= SHUFFLE_BYTES:
        return {}
    overrides = {
        key: str(limit)
        for key, limit in limits.items()
        if _parse_bytes(spark.conf.get(key)) > limit
    }
    if (n_partitions := n_bytes // SHUFFLE_BYTES) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides["spark.sql.shuffle.partitions"] = str(n_partitions)
    return overrides


def _parse_bytes(size: str) -> int:
    """Parse a size string such as 4096, 16m or 64MB into bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def _apply_conf(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
