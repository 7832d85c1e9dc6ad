"""Tests for the raw cell, CSV and workbook readers. All malformed input here is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date

from pyspark.sql import DataFrame

from panelmill.sources import observations, sector_sheets, wide_csv, workbooks
from panelmill.sources.series_sheets import parse_history_sheets
from panelmill.sources.tables import SCHEMAS, RawTables
from panelmill.storage.scratch import create_local_df
from tests.support.market import SECTOR_HEADER
from tests.support.tables import (
    day,
    make_timestamp,
    collect_sorted_rows,
    make_workbook,
    write_raw_tables,
)


def test_observations_keep_latest_numeric_value_and_ignore_missing_cells(
    spark, tmp_path
):
    quotes = [
        ("AAAA3", day(0), "9", "5", "1", None, None, make_timestamp(0)),
        (" AAAA3", day(0), "2", "-", "3", None, None, make_timestamp(1)),
        ("AAAA3 ", day(0), "1", "n/d", "4", None, None, make_timestamp(1)),
        ("aaaa3", day(0), "7", None, None, None, None, make_timestamp(0)),
        (" ", day(0), *"11111", make_timestamp(0)),
        ("AAAA3", None, *"11111", make_timestamp(0)),
    ]
    reports = [
        ("AAAA3", metric, day(0), "6", make_timestamp(9))
        for metric in ("roa", "ROA", "close")
    ]
    raw = RawTables(
        spark,
        write_raw_tables(tmp_path, daily_quotes=quotes, quarterly_reports=reports),
    )
    assert collect_sorted_rows(
        observations.load_observations(raw), "metric", "ticker", "value"
    ) == [
        ("close", "AAAA3", 2.0),
        ("close", "aaaa3", 7.0),
        ("pvpa", "AAAA3", 4.0),
        ("roa", "AAAA3", 6.0),
        ("volume", "AAAA3", 5.0),
    ]
    rejected = collect_sorted_rows(
        observations.find_missing_key_rows(raw), "reason", "record"
    )
    ticker_by_reason = {
        reason: json.loads(record)["ticker"] for reason, record in rejected
    }
    assert (len(rejected), ticker_by_reason) == (
        2,
        {"no date": "AAAA3", "no ticker": " "},
    )


def csv_files(spark, *contents: str | None) -> DataFrame:
    rows = [
        (file_id, "x.csv", "close", make_timestamp(0), content)
        for file_id, content in enumerate(contents)
    ]
    return create_local_df(spark, rows, SCHEMAS["export_files"]).repartition(
        2, "file_id"
    )


def test_wide_csv_is_parsed_by_column_position(spark):
    content = "\r\n".join(
        [
            '\N{ZERO WIDTH NO-BREAK SPACE}"A,tivo",Data,x|A3,"x|a, ""b""|B4",x|raw| B4 ,x| ,"x|two\nlines|C11"',
            "x,2019-01-07,10,-,99,99,5.5,99",
            "",
            'x," 2019-01-08 ","1,5","21"',
            "x,2019-01-09,-,-,99",
            "x,08/01/2019,1,1,1,1,1",
            "x,2019-01-07,10",
            "Fim",
        ]
    )
    files_df = csv_files(spark, content, None, "", "Ativo,Data,x|A3\n \n")
    assert collect_sorted_rows(
        wide_csv.parse_export_cells(files_df), "date", "ticker", "value"
    ) == [
        (day(0), "A3", 10.0),
        (day(0), "A3", 10.0),
        (day(0), "C11", 5.5),
        (day(1), "B4", 21.0),
    ]
    assert collect_sorted_rows(wide_csv.audit_exports(files_df).drop("metric")) == [
        (0, 3, 2, 6, 2, 1, 4, day(0), day(1)),
        (1, 0, 0, 0, 0, 0, 0, None, None),
        (2, 0, 0, 0, 0, 0, 0, None, None),
        (3, 1, 0, 0, 0, 0, 0, None, None),
    ]
    expected_rejects = [
        (0, 5, "bad date"),
        (0, 7, "bad date"),
        *[(file_id, 0, "empty file") for file_id in (1, 2, 3)],
    ]
    assert (
        collect_sorted_rows(
            wide_csv.parse_export_rejects(files_df), "file_id", "line_no", "reason"
        )
        == expected_rejects
    )


def test_wide_csv_round_trips_csv_writer_output(spark):
    rng, contents, expected = random.Random(2), [], []
    for file_id, width in enumerate([1, 3, 10, 40, 3000]):
        tickers = [
            f"T{column}" + "".join(rng.choices('a,"\n', k=rng.randrange(3))) + "Z"
            for column in range(width)
        ]
        rows = [
            [
                rng.choice([rng.uniform(-5, 5), "-", "", 'say "1,5"\nagain'])
                for _ in tickers
            ]
            for _ in range(6)
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=[csv.QUOTE_MINIMAL, csv.QUOTE_ALL][file_id % 2]
        )
        writer.writerow(["Ativo", "Data", *[f"x|{ticker}" for ticker in tickers]])
        for offset, cells in enumerate(rows):
            writer.writerow(["x", day(offset), *cells])
            pairs = zip(tickers, cells, strict=True)
            expected += [
                (file_id, day(offset), ticker, cell)
                for ticker, cell in pairs
                if isinstance(cell, float)
            ]
        contents.append(buffer.getvalue())
    cells = wide_csv.parse_export_cells(csv_files(spark, *contents))
    assert collect_sorted_rows(cells, "file_id", "date", "ticker", "value") == sorted(
        expected
    )


def test_workbook_decoding_preserves_cell_position_and_type(spark):
    sheets = {
        "Z & co": [
            [" padded <text> ", None, 1.5],
            [],
            [date(2024, 2, 29), "", True, "#N/A"],
            [date(1999, 1, 1), 3.0],
        ],
        "empty": [],
        "A": [[*[None] * 27, "far"]],
    }
    shared_strings_xlsx = make_workbook(sheets)
    contents = [
        shared_strings_xlsx,
        make_workbook(sheets, inline=True),
        shared_strings_xlsx[:-40],
        b"",
        None,
    ]
    files = [
        (upload_id, "x.xlsx", "any", make_timestamp(0), content)
        for upload_id, content in enumerate(contents)
    ]
    decoded_df = workbooks.decode_rows(
        create_local_df(spark, files, SCHEMAS["workbook_files"])
    )
    expected_cells = [
        (0, "Z & co", 0, 0, " padded <text> ", None, None),
        (0, "Z & co", 0, 2, None, None, 1.5),
        (0, "Z & co", 2, 0, None, date(2024, 2, 29), None),
        (0, "Z & co", 2, 3, "#N/A", None, None),
        (0, "Z & co", 3, 0, None, date(1999, 1, 1), None),
        (0, "Z & co", 3, 1, None, None, 3.0),
        (2, "A", 0, 27, "far", None, None),
    ]
    assert collect_sorted_rows(workbooks.explode_workbook_cells(decoded_df)) == [
        (upload_id, *cell) for upload_id in (0, 1) for cell in expected_cells
    ]
    assert collect_sorted_rows(
        workbooks.find_unreadable_workbooks(decoded_df), "upload_id"
    ) == [(2,), (3,), (4,)]


def test_1900_and_1904_date_systems_decode_to_same_dates(spark):
    sheets = {"tab": [[date(2020, 1, 1)]]}
    files = [
        (
            upload_id,
            "x.xlsx",
            "any",
            make_timestamp(0),
            make_workbook(sheets, from_1904=bool(upload_id)),
        )
        for upload_id in (0, 1)
    ]
    decoded_df = workbooks.decode_rows(
        create_local_df(spark, files, SCHEMAS["workbook_files"]).coalesce(1)
    )
    assert (
        collect_sorted_rows(workbooks.explode_workbook_cells(decoded_df), "date_value")
        == [(date(2020, 1, 1),)] * 2
    )
    assert decoded_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_series_names_are_mapped_by_position_and_deduplicated(spark):
    sheets = [
        [
            ["x", " B ", None, "A_1", "B", "C_10"],
            ["2019-01-01", "0"],
            ["2019-01-07", None, "2", "3", "4", "5"],
            ["2019-01-07", "9"],
        ],
        [[None, "B", "A"], [], ["2019-01-08", "6", "7"], ["someday", "8", "8"]],
    ]
    rows = [
        (sheet_no, "tab", row_no, cells)
        for sheet_no, sheet in enumerate(sheets)
        for row_no, cells in enumerate(sheet)
    ]
    grid_df = parse_history_sheets(
        create_local_df(spark, rows, SCHEMAS["series_rows"])
    ).grid()
    assert collect_sorted_rows(grid_df, "series_no", "series", "date", "level") == [
        (0, "B", day(0), None),
        (0, "B", day(1), None),
        (1, "C_10", day(0), 5.0),
        (1, "C_10", day(1), None),
        (2, "A", day(0), None),
        (2, "A", day(1), 7.0),
    ]


def test_sector_columns_are_found_by_header_and_incomplete_workbooks_reported(spark):
    rows = [
        (1, 3, SECTOR_HEADER),
        (1, 4, ["77", " AAAA3", " - ", "Bancos ", "Old"]),
        (1, 5, ["77", "BBBB3"]),
        (1, 6, ["77", " ", "a", "b"]),
        (2, 3, ["Código ", "Setor Econômico", None]),
        (2, 4, ["CCCC3", "a", "b"]),
        (3, 4, ["DDDD3", "a", "b"]),
    ]
    sector_df = create_local_df(spark, rows, SCHEMAS["sector_rows"])
    expected_listings = [
        (1, 4, "AAAA3", "Outros", "Bancos"),
        (1, 5, "BBBB3", "Outros", "Outros"),
    ]
    assert (
        collect_sorted_rows(
            sector_sheets.parse_sector_listings(sector_df, ["workbook_id"])
        )
        == expected_listings
    )
    assert collect_sorted_rows(
        sector_sheets.find_incomplete_workbooks(sector_df, "workbook_id")
    ) == [
        (2, "no column for ticker, subsetor"),
        (3, "no column for ticker, setor_economico, subsetor"),
    ]
