"""Pure Python references for the workbook jobs, which SQL cannot express. Only simple, well-formed XML is supported."""

from __future__ import annotations

import html
import io
import re
import zipfile
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import groupby

import pyarrow as pa
from tests.support.expected import ReferenceDatabase
from tests.support.tables import make_arrow_table

Cells = dict[tuple[int, str, int, int], object]
_SECTOR_HEADER_PATTERNS = (r"\ACódigo\Z", "Setor Econ", "Subsetor")
_VERSION_SCHEMA = "version_no int, setor_economico string, subsetor string"


def read_cells(content: bytes | None) -> Cells:
    """Return cell values keyed by (sheet_no, sheet_name, row_no, col_no). Styles 1 and 2 are assumed to be dates."""
    if content is None or not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.rpartition("/")[2]: archive.read(name).decode()
        for name in archive.namelist()
    }

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall("<t[^>]*>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for part in parts.values()
        for item in re.findall("(?s)<si>(.*?)</si>", part)
    ]
    sheet_files = dict(
        re.findall(r'Id="(\w+)"[^>]*/(sheet\d+\.xml)"', parts["workbook.xml.rels"])
    )
    cells = {}
    for sheet_no, (name, rel_id) in enumerate(
        re.findall(r'<sheet name="(.*?)".*?r:id="(\w+)"', parts["workbook.xml"])
    ):
        matches = re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[sheet_files[rel_id]]
        )
        for letters, row, attributes, body in matches:
            raw_value = re.sub("<[^>]*>", "", body)
            if 't="s"' in attributes:
                value = shared_strings[int(raw_value)]
            elif "t=" in attributes:
                value = raw_value if 't="e"' in attributes else extract_text(body)
            elif re.search('s="[12]"', attributes):
                value = date(1899, 12, 30) + timedelta(int(float(raw_value)))
            else:
                value = float(raw_value)
            if value != "":
                col_no = (
                    sum(
                        (ord(letter) - 64) * 26**power
                        for power, letter in enumerate(reversed(letters))
                    )
                    - 1
                )
                cells[sheet_no, name, int(row) - 1, col_no] = value
    return cells


def decode_workbooks(reference_db: ReferenceDatabase) -> pa.Table:
    rows = [
        (
            upload_id,
            *position,
            *[
                value if isinstance(value, value_type) else None
                for value_type in (str, date, float)
            ],
        )
        for upload_id, cells in _load_uploads(reference_db, "%")
        for position, value in cells.items()
    ]
    key_schema = (
        "upload_id bigint, sheet_no int, sheet_name string, row_no int, col_no int"
    )
    return make_arrow_table(
        rows, f"{key_schema}, text_value string, date_value date, number_value double"
    )


def merge_sector_workbooks(reference_db: ReferenceDatabase) -> pa.Table:
    existing_rows = reference_db.table("clean_sectors").to_pylist()
    existing = {
        row["ticker"]: (row["setor_economico"], row["subsetor"])
        for row in existing_rows
    }
    merged = dict(existing)
    for _, cells in _load_uploads(reference_db, "sectors"):
        merged.update(_extract_classifications(cells))
    sectors, subsectors = (
        sorted({pair[level] for pair in merged.values()}) for level in (0, 1)
    )
    actions = {
        ticker: "kept" if existing[ticker] == merged[ticker] else "updated"
        for ticker in existing
    }
    rows = [
        (
            ticker,
            sector,
            subsector,
            sectors.index(sector),
            subsectors.index(subsector),
            actions.get(ticker, "inserted"),
        )
        for ticker, (sector, subsector) in merged.items()
    ]
    category_schema = (
        "setor_economico string, subsetor string, sector_id bigint, subsetor_id bigint"
    )
    return make_arrow_table(rows, f"ticker string, {category_schema}, action string")


def build_sector_history(reference_db: ReferenceDatabase) -> pa.Table:
    files = reference_db.query(
        "SELECT upload_id, epoch_us(exported_at) AS us FROM workbook_files"
    ).to_pylist()
    export_times = {
        row["upload_id"]: datetime(1970, 1, 1, tzinfo=UTC)
        + timedelta(microseconds=row["us"])
        for row in files
    }
    snapshots_by_ticker = defaultdict(dict)
    for row in reference_db.table("clean_sectors").to_pylist():
        snapshots_by_ticker[row["ticker"]][None] = (
            (row["setor_economico"], row["subsetor"]),
            None,
            None,
        )
    for upload_id, cells in _load_uploads(reference_db, "sectors"):
        for ticker, categories in _extract_classifications(cells).items():
            snapshots_by_ticker[ticker][export_times[upload_id]] = (
                categories,
                export_times[upload_id],
                upload_id,
            )
    rows = []
    for ticker, snapshots in snapshots_by_ticker.items():
        versions = [
            next(group)
            for _, group in groupby(snapshots.values(), lambda snapshot: snapshot[0])
        ]
        for version_no, (categories, valid_from, upload_id) in enumerate(versions):
            valid_to = (
                versions[version_no + 1][1] if version_no + 1 < len(versions) else None
            )
            rows.append(
                (ticker, version_no, *categories, valid_from, valid_to, upload_id)
            )
    return make_arrow_table(
        rows,
        f"ticker string, {_VERSION_SCHEMA}, valid_from timestamp, valid_to timestamp, upload_id bigint",
    )


def _extract_classifications(cells: Cells) -> dict[str, tuple]:
    """Return each ticker's (sector, subsector) from its first row on the workbook's first sheet."""
    rows, classifications = defaultdict(dict), {}
    for (sheet_no, _, row_no, col_no), value in sorted(cells.items()):
        if sheet_no == 0 and isinstance(value, str):
            rows[row_no][col_no] = value
    headers = rows[3].items()
    col_indices = [
        next((i for i, header in headers if re.search(pattern, header)), None)
        for pattern in _SECTOR_HEADER_PATTERNS
    ]
    for row_no in sorted(
        (row_no for row_no in rows if row_no > 3 and None not in col_indices),
        reverse=True,
    ):
        ticker, *categories = (
            rows[row_no].get(col_no, "").strip() for col_no in col_indices
        )
        if ticker:
            classifications[ticker] = tuple(
                "Outros" if category in ("", "-") else category
                for category in categories
            )
    return classifications


def _load_uploads(
    reference_db: ReferenceDatabase, kind: str
) -> list[tuple[int, Cells]]:
    """Return (upload_id, cells) for each workbook matching `kind`, from lowest to highest precedence."""
    query = f"SELECT upload_id, file_bytes FROM workbook_files WHERE kind LIKE '{kind}' ORDER BY exported_at, upload_id"
    return [
        (row["upload_id"], read_cells(row["file_bytes"]))
        for row in reference_db.query(query).to_pylist()
    ]


def _parse_date(value: object) -> date | None:
    text = str(value).strip()
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None
