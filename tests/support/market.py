"""A small market dataset covering edge cases. All data, including the corrupted cells, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from pathlib import Path

from panelmill.sources.observations import REPORT_METRICS
from tests.support.tables import make_timestamp, make_workbook, write_raw_tables

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
SECTOR_HEADER = [
    "Código do emissor",
    "Código",
    "Setor Econômico\nda praça",
    "Subsetor",
    "Subsetor anterior",
]
_INVALID_NUMBERS = [
    None,
    "-",
    "",
    "n/d",
    "NaN",
    "Infinity",
    "1d",
    "12,5",
    "0x1p3",
    "1e999",
    "\x015",
]


def list_weekdays(start: date, end: date) -> list[date]:
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [
        day for day in days if day.weekday() < 5 and (day.month, day.day) != (12, 31)
    ]


TRADING_DAYS = [
    *list_weekdays(date(2004, 12, 27), date(2005, 1, 7)),
    *list_weekdays(date(2017, 9, 25), date(2020, 2, 14)),
    *list_weekdays(date(2022, 12, 19), date(2023, 2, 10)),
]
NEW_TRADING_DAYS = list_weekdays(date(2023, 2, 13), date(2023, 2, 21))
# Maps each ticker to its quote dates and typical volume.
_LISTINGS = {
    "ALFA3": (TRADING_DAYS, 9000),
    "ALFA4": (TRADING_DAYS[30:], 6000),
    "ALFA2B3": (TRADING_DAYS[::2], 300),
    "BETA3": (TRADING_DAYS[:200] + TRADING_DAYS[320:], 4000),
    "beta3": (TRADING_DAYS, 7000),
    "GAMA11": (TRADING_DAYS[10:420], 5000),
    "DELT4": (TRADING_DAYS[250:], 3000),
    "3RAIO": (TRADING_DAYS + [date(2019, 3, 9)], 8000),
    "FUND11": (TRADING_DAYS[5:], 2500),
    "FLAT3": (TRADING_DAYS[:400], 9000),
    "FLAT4": (TRADING_DAYS[:400], 4000),
    'CO,"X"': (TRADING_DAYS[100:140], 5000),
    "ONCE3": (TRADING_DAYS[50:51], 5000),
    "DEAD3": (TRADING_DAYS[:90], 0),
}


def write_edge_case_market(folder: Path) -> str:
    rng = random.Random(7)
    return write_raw_tables(
        folder,
        daily_quotes=_generate_quotes(rng),
        quarterly_reports=_generate_reports(rng),
        export_files=_generate_export_files(rng),
        series_rows=_generate_series_rows(rng),
        sector_rows=_generate_sector_rows(),
        workbook_files=_generate_workbook_files(rng),
    )


def _format_cell(rng: random.Random, value: float) -> str | None:
    if rng.random() < 0.02:
        return rng.choice(_INVALID_NUMBERS)
    return rng.choices(
        [f"{value:.2f}", f"\t{value:.2f}{NO_BREAK_SPACE}", f"{value:.4E}"], [20, 1, 1]
    )[0]


def _generate_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    for ticker, (days, base_volume) in _LISTINGS.items():
        close = 20.0
        for day in days:
            close *= 1 if ticker == "FLAT3" else math.exp(rng.gauss(0, 0.02))
            for _ in range(rng.choices([1, 2, 3], [30, 2, 1])[0]):
                quoted_close = rng.choices([close, 0, -1], [100, 1, 1])[0]
                volume = (
                    0
                    if rng.random() < 0.05 and len(days) > 1
                    else round(base_volume * rng.uniform(0.5, 1.5))
                )
                values = [
                    quoted_close,
                    volume,
                    rng.uniform(0.5, 4),
                    7,
                    rng.choices([close * 1000, 0], [30, 1])[0],
                ]
                raw_ticker = rng.choices(
                    [ticker, f" {ticker}{NO_BREAK_SPACE}"], [30, 1]
                )[0]
                rows.append(
                    (
                        raw_ticker,
                        day,
                        *[_format_cell(rng, value) for value in values],
                        make_timestamp(rng.randrange(3)),
                    )
                )
    rows += [
        ("ALFA3", day + timedelta(1), *"-----", make_timestamp(0))
        for day in TRADING_DAYS
        if day.weekday() == 4
    ]
    rows += [
        ("  ", TRADING_DAYS[9], *"11111", make_timestamp(0)),
        ("ALFA3", None, *"11111", make_timestamp(0)),
    ]
    rows += [rows[40]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_reports(rng: random.Random) -> list[tuple]:
    """Generate quarterly reports in which `roe` starts after the training period and `margem_bruta` never appears."""
    quarter_ends = [
        date(year, month, 1) - timedelta(1)
        for year in range(2017, 2024)
        for month in (1, 4, 7, 10)
    ]
    rows = [
        (
            ticker,
            metric,
            end,
            _format_cell(rng, rng.choices([rng.gauss(30, 40), 0.5], [9, 1])[0]),
            make_timestamp(rng.randrange(2)),
        )
        for ticker in [*sorted(_LISTINGS.keys() - {"FUND11"}), "NONE3"]
        for metric in [*REPORT_METRICS, "close", "ROA"]
        for end in (
            quarter_ends[:3]
            if ticker == "DELT4"
            else quarter_ends + [TRADING_DAYS[60], TRADING_DAYS[200]]
        )
        for _ in range(rng.choices([0, 1, 2], [1, 8, 1])[0])
        if metric != "margem_bruta" and (metric != "roe" or end.year > 2019)
    ]
    return [
        *rows,
        ("", "roa", quarter_ends[0], "1", make_timestamp(0)),
        ("ALFA3", "roa", None, "1", make_timestamp(0)),
    ]


def _generate_export_files(rng: random.Random) -> list[tuple]:
    def make_csv(tickers: list[str], days: list[date], base_value: float) -> str:
        header = ["Ativo", "Data", *[f'"x|a, ""b""| {ticker}"' for ticker in tickers]]
        lines = [
            [
                "x",
                str(day),
                *[f"{base_value * rng.uniform(0.9, 1.1):.2f}" for _ in tickers],
            ]
            for day in days
        ]
        return "\r\n".join(map(",".join, [header, *lines, ["Fim"]]))

    tickers = ["ALFA3", "ALFA4", "BETA3", "GAMA11", "NOVO3", "ONCE3", "BETA3", ""]
    files = [
        ("close", 9, make_csv(tickers, NEW_TRADING_DAYS, 20)),
        ("volume", 9, make_csv(tickers, NEW_TRADING_DAYS[:4], 5000)),
        ("volume", 9, make_csv(["ALFA4"], TRADING_DAYS[40:60], 900_000)),
        ("close", 9, make_csv(["BETA3"], TRADING_DAYS[198:204], 15)),
        ("close", 9, make_csv(["beta3"], TRADING_DAYS[300:302], 0)),
        ("close", -9, make_csv(["3RAIO"], TRADING_DAYS[100:110], 99)),
        ("roa", 9, make_csv(["BETA3"], [date(2023, 2, 18), date(2023, 3, 31)], 4)),
        ("ev / ebitda", 9, make_csv(["BETA3"], NEW_TRADING_DAYS, 6)),
        ("close", 9, None),
        ("close", 9, ""),
    ]
    return [
        (i, "x.csv", metric, make_timestamp(hours), csv)
        for i, (metric, hours, csv) in enumerate([*files, files[0]])
    ]


def _generate_series_rows(rng: random.Random) -> list[tuple]:
    def make_cells(count: int) -> list[str | None]:
        return [
            _format_cell(rng, rng.uniform(90, 110)) if rng.random() < 0.85 else None
            for _ in range(count)
        ]

    series_names = [" A.B `c` ", "a.b `C`", " ", "date", "LONGE1 Index", "date_1"]
    sheets = [
        [
            [None, *series_names],
            ["Dia"],
            *[[str(day), *make_cells(6)] for day in TRADING_DAYS],
            [str(TRADING_DAYS[20]), *"111111"],
            [],
            ["fim"],
        ],
        [
            ["x", "date", "Fixo", "Tarde_7"],
            [],
            *[
                [f" {day} ", "5", "2", *make_cells(1 if day.year > 2019 else 0)]
                for day in reversed(TRADING_DAYS)
            ],
        ],
        [["no names"], [], ["2019-03-10", "1"], ["2019-02-30", "1"]],
    ]
    return [
        (sheet_no, "tab", row_no, cells)
        for sheet_no, rows in enumerate(sheets)
        for row_no, cells in enumerate(rows)
    ]


def _generate_sector_rows() -> list[tuple]:
    workbooks = {
        2: [
            SECTOR_HEADER,
            ["1", "ALFA3", "Late", "Late"],
            ["1", "DELT4", "Energia", "ÁGUA"],
            ["1", "ZETA3", "-"],
        ],
        1: [
            SECTOR_HEADER,
            ["1", " ALFA3 ", "Energia", " Água"],
            ["1", "BETA3", " ", "Bancos"],
            ["1", " ", "a", "b"],
        ],
        0: [["Código", "Subsetor"], ["BETA3", "Skipped"]],
    }
    return [
        (workbook_no, row_no, cells)
        for workbook_no, rows in workbooks.items()
        for row_no, cells in enumerate(rows, start=3)
    ]


def _generate_workbook_files(rng: random.Random) -> list[tuple]:
    def make_series_sheet(series_names: list, days: list[date]) -> list[list]:
        rows = [
            [
                day,
                *[
                    rng.choice([rng.uniform(90, 110), "#N/A", "97.5"])
                    for _ in series_names
                ],
            ]
            for day in days
        ]
        return [[None, *series_names], ["Dia"], *rows]

    def make_sector_sheet(*rows: list) -> list[list]:
        return [["Preamble"], [], [], SECTOR_HEADER, *rows]

    overlapping_sheet = make_series_sheet(
        ["date", "Zeta", 5, "Alfa"], TRADING_DAYS[-3:] + NEW_TRADING_DAYS
    )
    series_workbook = make_workbook(
        {
            "one": overlapping_sheet,
            "two": make_series_sheet(["Fixo"], TRADING_DAYS[-2:]),
        }
    )
    newer_sheet = make_sector_sheet(
        [1, "BETA3", "Finanças", "Bancos"],
        [1, "NOVO3", 7, "Novo"],
        [1, "NOVO3", "x", "y"],
    )
    older_sheet = make_sector_sheet(
        [1, "BETA3", "Old", "Old"], [1, "ALFA3", "Energia", "Água"], [1, 33, "x", "y"]
    )
    files = [
        ("series", 5, series_workbook),
        (
            "series",
            5,
            make_workbook(
                {"one": make_series_sheet(["date", "Zeta_1"], NEW_TRADING_DAYS[2:])},
                inline=True,
            ),
        ),
        (
            "series",
            1,
            make_workbook({"one": make_series_sheet(["date"], NEW_TRADING_DAYS)}),
        ),
        ("series", 5, series_workbook[:300]),
        (
            "sectors",
            5,
            make_workbook(
                {"a": newer_sheet, "b": make_sector_sheet([1, "TABB3", "x", "y"])}
            ),
        ),
        ("sectors", 1, make_workbook({"a": older_sheet})),
        ("sectors", 5, make_workbook({"a": []})),
        ("sectors", 5, None),
        (
            "Series",
            9,
            make_workbook({"one": make_series_sheet(["Other"], NEW_TRADING_DAYS)}),
        ),
    ]
    return [
        (i, "x.xlsx", kind, make_timestamp(hours), content)
        for i, (kind, hours, content) in enumerate(files)
    ]
