"""Decode xlsx files inside Spark tasks, since Spark has no xlsx reader. Cells are interpreted downstream in Spark."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree

import pyarrow as pa

CELL_TYPE = pa.struct(
    [
        ("text_value", pa.string()),
        ("date_value", pa.date32()),
        ("number_value", pa.float64()),
    ]
)
SHEET_ROW_SCHEMA = pa.schema(
    [
        ("sheet_no", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(CELL_TYPE)),
        ("error", pa.string()),
    ]
)

# IDs of the built-in ECMA-376 number formats that display a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
# Quoted text, bracketed colours and locales, and escaped or padding characters in a custom format.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CELL_ADDRESS_PATTERN = re.compile("([A-Z]{1,3})[0-9]+")
_MAX_ROWS = 1_048_576
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    TypeError,
    ValueError,
)


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `file_bytes` with each file's sheet rows, preceded by a status row that holds its error, if any."""
    for batch in batches:
        file_metadata = batch.drop_columns("file_bytes")
        for index, content in enumerate(batch.column("file_bytes")):
            try:
                rows, error = (
                    (list(iter_sheet_rows(content.as_py())), None)
                    if content.is_valid
                    else ([], "no content")
                )
            except _READ_ERRORS as exc:
                rows, error = [], f"{type(exc).__name__}: {exc}"
            decoded = pa.array(
                [(None, None, None, None, error), *rows], pa.struct(SHEET_ROW_SCHEMA)
            )
            columns = [
                *file_metadata.take([index] * len(decoded)).columns,
                *decoded.flatten(),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, [*file_metadata.schema.names, *SHEET_ROW_SCHEMA.names]
            )


def iter_sheet_rows(content: bytes) -> Iterator[tuple]:
    """Yield a workbook's rows as `SHEET_ROW_SCHEMA` tuples in tab order. Gaps between cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        relationships = _read_relationships(archive, workbook_path)
        part_paths = dict(relationships.values())
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, part_paths.get("sharedStrings"), "si")
        ]
        date_styles = (
            _find_date_styles(
                ElementTree.fromstring(archive.read(part_paths["styles"]))
            )
            if "styles" in part_paths
            else ()
        )
        uses_1904_epoch = any(
            option.get("date1904") in ("1", "true")
            for option in workbook.iterfind("{*}workbookPr")
        )
        epoch = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)

        for sheet_no, sheet in enumerate(workbook.iterfind("{*}sheets/{*}sheet")):
            attributes = {_local_name(name): value for name, value in sheet.items()}
            row_no = -1
            for row in _iter_elements(
                archive, relationships[attributes["id"]][1], "row"
            ):
                row_no = int(row.get("r", row_no + 2)) - 1
                if not 0 <= row_no < _MAX_ROWS:
                    raise ValueError(f"no sheet has a row {row_no + 1}")
                cells, col_no = {}, -1
                for cell in row.iterfind("{*}c"):
                    col_no = (
                        _column_index(cell.get("r")) if cell.get("r") else col_no + 1
                    )
                    cells[col_no] = _value(
                        cell,
                        shared_strings,
                        epoch if int(cell.get("s", 0)) in date_styles else None,
                    )
                if cells:
                    yield sheet_no, attributes["name"], row_no, [
                        cells.get(i) for i in range(max(cells) + 1)
                    ], None


def _value(
    cell: ElementTree.Element, shared_strings: list[str], epoch: date | None
) -> tuple | None:
    """Parse a cell into a `CELL_TYPE` tuple, or None if empty or boolean. `epoch` is set for date-formatted cells."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "n" and raw_value:
        number = float(raw_value)
        if epoch and (date.min - epoch).days <= number <= (date.max - epoch).days:
            return None, epoch + timedelta(math.floor(number)), None
        return (None, None, number) if math.isfinite(number) else None
    if cell_type == "inlineStr":
        text = "".join(map(_extract_text, cell.iterfind("{*}is")))
    elif cell_type == "s" and raw_value:
        text = shared_strings[int(raw_value)]
    else:
        text = raw_value if cell_type in ("str", "e") else None
    return (text, None, None) if text else None


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    """Return the indices of the cell styles that use a date format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        letters = set(
            _FORMAT_LITERAL_PATTERN.sub("", custom_format.get("formatCode", "")).lower()
        )
        has_month = "m" in letters and not letters & {"h", "s"}
        is_date_format[int(custom_format.get("numFmtId"))] = has_month or bool(
            letters & {"d", "y"}
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _read_relationships(
    archive: zipfile.ZipFile, part_path: str
) -> dict[str, tuple[str, str]]:
    """Return the (type, target path) of each of a part's relationships, keyed by relationship ID."""
    folder, name = posixpath.split(part_path)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _iter_elements(
    archive: zipfile.ZipFile, path: str | None, name: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with local name `name` from a part that may be large or absent."""
    if path:
        with archive.open(path) as part:
            for _, element in ElementTree.iterparse(part):
                if _local_name(element.tag) == name:
                    yield element
                    element.clear()


def _extract_text(string: ElementTree.Element) -> str:
    return "".join(
        run.text or ""
        for run in (*string.iterfind("{*}t"), *string.iterfind("{*}r/{*}t"))
    )


def _column_index(address: str) -> int:
    number = 0
    for letter in _CELL_ADDRESS_PATTERN.fullmatch(address)[1]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
