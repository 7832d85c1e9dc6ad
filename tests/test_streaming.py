"""Tests that streaming jobs match the batch result regardless of arrival order, restarts and replays."""

from __future__ import annotations

import math
import random
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from panelmill.cli import STREAMING_JOBS
from panelmill.settings import DEFAULTS
from panelmill.sources.tables import SCHEMAS, RawTables
from panelmill.storage.store import Store
from panelmill.streaming import returns
from panelmill.streaming.job import CheckpointMismatchError
from tests.support.expected import ReferenceDatabase, assert_same_rows
from tests.support.market import list_weekdays
from tests.support.tables import make_arrow_table, make_timestamp, collect_sorted_rows


def append_source_file(source_dir: Path, table_name: str, rows: pa.Table) -> None:
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_with_out_of_order_input_crash_and_replay(
    spark, odd_market, tmp_path, name
):
    source_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "output")

    def append_shuffled_split(split_index: int) -> None:
        for table_name in ("daily_quotes", "quarterly_reports", "export_files"):
            rows = pq.read_table(f"{odd_market}/{table_name}.parquet")
            append_source_file(
                source_dir,
                table_name,
                rows.take(
                    random.Random(0).sample(range(len(rows)), len(rows))[split_index::3]
                ),
            )

    append_shuffled_split(0)
    job = STREAMING_JOBS[name](
        lambda table_name: RawTables(spark, source_dir).stream(
            table_name, files_per_batch=1
        ),
        DEFAULTS,
    )
    first_result = job.catch_up(output_dir).toArrow()

    def crash_before_commit(batch_df: DataFrame, store: Store) -> None:
        job.merge(batch_df, store)
        raise RuntimeError("stopped")

    append_shuffled_split(1)
    append_shuffled_split(2)
    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(job, merge=crash_before_commit).catch_up(output_dir)
    assert_same_rows(Store(spark, output_dir).read(job.table), first_result)
    job.catch_up(output_dir)

    # Simulate a crash just after the store commits: without its commit log entry, Spark replays the last batch.
    for commit_file in ("2", ".2.crc"):
        Path(output_dir, "_streams", job.table, "commits", commit_file).unlink()
    expected = ReferenceDatabase(odd_market).table(f"stream_{name}")
    assert_same_rows(job.catch_up(output_dir).select(expected.column_names), expected)


def test_corrected_close_recomputes_adjacent_returns_across_years(spark, tmp_path):
    output_dir = str(tmp_path / "output")

    def ingest_and_collect(hours: int, closes: dict[date, str]) -> list[tuple]:
        rows = [
            ("AAAA3", day, close, None, None, None, None, make_timestamp(hours))
            for day, close in closes.items()
        ]
        append_source_file(
            tmp_path, "daily_quotes", make_arrow_table(rows, SCHEMAS["daily_quotes"])
        )
        returns_df = returns.log_returns(
            RawTables(spark, tmp_path).stream("daily_quotes"), DEFAULTS
        ).catch_up(output_dir)
        return [
            (day, prev_date, round(math.exp(log_return), 9))
            for day, _, prev_date, log_return in collect_sorted_rows(returns_df)
        ]

    months = [(2010, 1), (2010, 2), (2012, 1), (2015, 1), (2015, 2), (2016, 1)]
    a, b, c, d, e, f = (date(year, month, 1) for year, month in months)
    baseline = [(b, a, 2), (d, b, 4), (e, d, 2), (f, e, 2)]
    assert ingest_and_collect(1, {a: "1", b: "2", d: "8", e: "16", f: "32"}) == baseline
    unchanged_months = [str(b), str(e), str(f)]
    unchanged_folders = Store(spark, output_dir).folders(
        returns.RETURNS_TABLE, unchanged_months
    )
    assert len(unchanged_folders) == 3
    assert ingest_and_collect(1, {c: "1"}) == [
        (b, a, 2),
        (c, b, 0.5),
        (d, c, 8),
        (e, d, 2),
        (f, e, 2),
    ]
    assert ingest_and_collect(2, {c: "0"}) == baseline
    assert ingest_and_collect(0, {c: "5"}) == baseline
    assert (
        Store(spark, output_dir).folders(returns.RETURNS_TABLE, unchanged_months)
        == unchanged_folders
    )


def test_micro_batch_writes_only_affected_partitions(spark, tmp_path):
    output_dir = tmp_path / "output"
    seen_files = set()

    def ingest_and_count_writes(
        hours: int, closes: list[tuple[str, date, float]]
    ) -> int:
        rows = [
            (ticker, day, str(close), None, None, None, None, make_timestamp(hours))
            for ticker, day, close in closes
        ]
        append_source_file(
            tmp_path, "daily_quotes", make_arrow_table(rows, SCHEMAS["daily_quotes"])
        )
        returns.log_returns(
            RawTables(spark, tmp_path).stream("daily_quotes"), DEFAULTS
        ).catch_up(str(output_dir))
        new_files = set(output_dir.rglob("*.parquet")) - seen_files
        seen_files.update(new_files)
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    tickers = ["AAAA3", "BBBB3", "CCCC3"]
    days = list_weekdays(date(2020, 1, 1), date(2022, 12, 14))
    initial_row_count = ingest_and_count_writes(
        0, [(ticker, day, 10 + day.day) for ticker in tickers for day in days]
    )
    assert (
        ingest_and_count_writes(
            1, [("AAAA3", date(year, 6, 15), 99) for year in (2020, 2021, 2022)]
        )
        < 0.1 * initial_row_count
    )

    folders_before = Store(spark, output_dir).folders(returns.RETURNS_TABLE)
    # Each ticker writes one close, one return and the twelve month-end rows for that year.
    assert ingest_and_count_writes(
        1, [(ticker, date(2022, 12, 15), 5) for ticker in tickers]
    ) == len(tickers) * (2 + 12)
    assert (
        Store(spark, output_dir).folders(returns.RETURNS_TABLE)[:-1] == folders_before
    )


def test_mismatched_checkpoint_and_store_are_rejected(spark, tmp_path):
    def append_quote(ticker: str) -> None:
        row = (
            ticker,
            date(2020, 1, 2),
            "1",
            "5000",
            None,
            None,
            None,
            make_timestamp(0),
        )
        append_source_file(
            tmp_path, "daily_quotes", make_arrow_table([row], SCHEMAS["daily_quotes"])
        )

    def copy_output(output_name: str, without: str, to: str) -> str:
        ignored = shutil.ignore_patterns(without)
        return str(
            shutil.copytree(
                tmp_path / output_name,
                tmp_path / to,
                ignore=ignored,
                dirs_exist_ok=True,
            )
        )

    append_quote("AAAA3")
    job = STREAMING_JOBS["liquidity_screen"](
        RawTables(spark, tmp_path).stream, DEFAULTS
    )
    for output_name in ("one", "other"):
        job.catch_up(str(tmp_path / output_name))
    append_quote("BBBB3")

    with pytest.raises(CheckpointMismatchError, match="no record of batch 0"):
        job.catch_up(copy_output("one", without="_streams", to="mixed"))
    with pytest.raises(CheckpointMismatchError, match="not that of the stream"):
        job.catch_up(copy_output("other", without="_catalog", to="mixed"))
    with pytest.raises(StreamingQueryException, match="the store awaits 0"):
        job.catch_up(copy_output("one", without="_catalog", to="emptied"))
    assert collect_sorted_rows(job.catch_up(str(tmp_path / "one")), "ticker") == [
        ("AAAA3",),
        ("BBBB3",),
    ]
