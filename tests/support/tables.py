"""Builders for small test tables and files."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelmill.sources.tables import SCHEMAS
from panelmill.storage.scratch import create_local_df

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Cell styles 0 to 3: general, built-in date, custom date, and a number format whose literal text resembles date codes.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
    <numFmts><numFmt numFmtId="164" formatCode="dd\\/mm\\/yyyy"/>
             <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 7 January 2019."""
    return date(2019, 1, 7) + timedelta(offset)


def make_timestamp(hours: int) -> datetime:
    """Return a delivery timestamp `hours` hours after the start of 2024 (UTC)."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def series(
    spark: SparkSession, values: Sequence[float | None], column: str = "value"
) -> DataFrame:
    """Create a single-ticker DataFrame with `values` on consecutive days."""
    rows = [(day(offset), "AAAA3", value) for offset, value in enumerate(values)]
    return create_local_df(spark, rows, f"date date, ticker string, `{column}` double")


def collect_by_date(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.date)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    types = _ARROW_TYPES | {"double": pa.float64()}
    arrow_schema = pa.schema(
        [
            (name, types[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_raw_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all six raw tables as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    inline: bool = False,
    from_1904: bool = False,
) -> bytes:
    """Build an xlsx file. Strings starting with '#' become error cells; sheet files are numbered in reverse tab order."""
    shared_strings: list[str] = []
    epoch, properties_xml = (
        (date(1904, 1, 1), '<workbookPr date1904="1"/>')
        if from_1904
        else (date(1899, 12, 30), "")
    )

    def render_cell(value: object, row_no: int, col_no: int) -> str:
        letters = (chr(64 + col_no // 26) if col_no >= 26 else "") + chr(
            65 + col_no % 26
        )
        tag_prefix = f'<c r="{letters}{row_no + 1}"'
        if isinstance(value, bool):
            return f'{tag_prefix} t="b"><v>{int(value)}</v></c>'
        if isinstance(value, date):
            return f'{tag_prefix} s="{1 + row_no % 2}"><v>{(value - epoch).days}.75</v></c>'
        if not isinstance(value, str):
            return f'{tag_prefix} s="{3 * (row_no % 2)}"><v>{value!r}</v></c>'
        if value.startswith("#"):
            return f'{tag_prefix} t="e"><v>{value}</v></c>'
        runs = "".join(
            f'<r><t xml:space="preserve">{escape(run)}</t></r>'
            for run in (value[:2], value[2:])
        )
        if inline:
            return f'{tag_prefix} t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'{tag_prefix} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(rows: Sequence[Sequence]) -> str:
        body = "".join(
            f'<row r="{r + 1}">{"".join(render_cell(value, r, c) for c, value in enumerate(row) if value is not None)}</row>'
            for r, row in enumerate(rows)
            if row
        )
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    def render_relationships(targets: Sequence[tuple[str, str]]) -> str:
        elements = [
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        f"xl/worksheets/sheet{len(sheets) - i}.xml": render_sheet(rows)
        for i, rows in enumerate(sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    workbook_body = f"{properties_xml}<sheets>{sheets_xml}</sheets>"
    targets = [("worksheet", f"/{path}") for path in parts]
    targets += [("sharedStrings", "strings.xml"), ("styles", "styles.xml")]
    parts |= {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": render_relationships(targets),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{workbook_body}</workbook>',
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        "xl/styles.xml": _STYLES_XML,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()
