"""Pure-Python reference readers and writers for CSV and xlsx, used to verify the Spark ones."""

import csv
import io
import os
import re
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple
from xml.dom.minidom import parseString
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from reqsync.layouts import EXPORTS, FEED_A_HEADERS
from tests.tables import DEFAULT_CELLS, table

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
COLUMN_LETTERS = [
    prefix + chr(code) for prefix in ("", "A") for code in range(ord("A"), ord("Z") + 1)
]


class NumberCell(str):
    """The raw stored value of a numeric cell."""


class StyledCell(NamedTuple):
    """A numeric cell with its style index."""

    value: float
    style: int


class File(NamedTuple):
    folder: str
    file_name: str
    file_bytes: bytes
    modified_at: datetime = datetime(2024, 11, 4, 6)


def file_table(spark: SparkSession, *files: File) -> DataFrame:
    schema = (
        "file_id long, folder string, file_name string, file_bytes binary,"
        " modified_at timestamp_ntz"
    )
    return table(
        spark, schema, [(file_id, *file) for file_id, file in enumerate(files)]
    )


def write_input_files(root: Path, *files: File) -> str:
    for file in files:
        path = root / file.folder / file.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.file_bytes)
        os.utime(path, (file.modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
    return str(root)


def csv_bytes(rows, encoding: str = "utf-8", line_end: str = "\r\n") -> bytes:
    lines = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines).encode(encoding)


def read_csv_bytes(content: bytes, encoding: str = "utf-8-sig") -> list[list[str]]:
    csv.field_size_limit(2**30)
    return list(
        csv.reader(io.StringIO(content.decode(encoding), newline=""), strict=True)
    )


def build_xlsx_package(
    sheets: dict[str, str],
    shared_strings: str = "",
    formats: Sequence = (),
    is_1904: bool = False,
) -> bytes:
    """Build a workbook from each sheet's row XML. Sheet parts are numbered in reverse order.

    Style n uses `formats[n]`, which is either a built-in format ID or a custom format code.
    """
    buffer = io.BytesIO()
    part_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheet_tags = "".join(
        f'<sheet name="{name}" r:id="id{n}"/>' for name, n in part_numbers.items()
    )
    rels = f'<Relationship Id="s" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="/xl/strings.xml"/>'
    with ZipFile(buffer, "w") as archive:
        for name, n in part_numbers.items():
            rels += f'<Relationship Id="id{n}" Type="{RELATIONSHIPS_NS}/worksheet" Target="tabs/{n}.xml"/>'
            sheet = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheets[name]}</sheetData></worksheet>'
            archive.writestr(f"xl/tabs/{n}.xml", sheet)
        if formats:
            rels += f'<Relationship Id="f" Type="{RELATIONSHIPS_NS}/styles" Target="styles.xml"/>'
            archive.writestr("xl/styles.xml", styles_xml(formats))
        body = f'<workbookPr date1904="{is_1904:d}"/><sheets>{sheet_tags}</sheets>'
        book = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{body}</workbook>'
        archive.writestr("xl/workbook.xml", book)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>"
        )
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
    return buffer.getvalue()


def styles_xml(formats: Sequence) -> str:
    custom_ids = {
        code: 164 + n for n, code in enumerate(formats) if isinstance(code, str)
    }
    codes = "".join(
        f'<numFmt numFmtId="{custom_ids[c]}" formatCode={quoteattr(c)}/>'
        for c in custom_ids
    )
    styles = "".join(
        f'<xf numFmtId="{custom_ids.get(code, code)}"/>' for code in formats
    )
    return (
        f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{codes}</numFmts>'
        f'<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>{styles}</cellXfs></styleSheet>'
    )


def sheet_xml(rows) -> str:
    def cell_xml(address: str, value) -> str:
        if isinstance(value, StyledCell):
            return f'<c r="{address}" s="{value.style}"><v>{value.value}</v></c>'
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)).total_seconds() / 86400
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{n}">{"".join(cell_xml(f"{c}{n}", v) for c, v in zip(COLUMN_LETTERS, row))}</row>'
        for n, row in enumerate(rows, 1)
        if row
    )


def workbook_bytes(rows) -> bytes:
    return build_xlsx_package({"Sheet1": sheet_xml(rows)})


def read_workbook_bytes(
    content: bytes, sheet_name: str | None = None
) -> dict[int, list]:
    """Return a sheet's non-empty rows by row number, or an empty dict if the sheet is missing."""
    archive = ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str):
        return parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            t.data for elem in node.getElementsByTagName(tag) for t in elem.childNodes
        )

    sheets = [
        s
        for s in find_elements("xl/workbook.xml", "sheet")
        if sheet_name in (None, s.getAttribute("name"))
    ]
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target") for rel in rels
    }
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    items = find_elements("xl/sharedStrings.xml", "si") if has_shared_strings else []
    shared_strings = [get_text(item, "t") for item in items]
    rows: dict[int, list] = {}
    for cell in (
        find_elements(targets[sheets[0].getAttribute("r:id")], "c") if sheets else ()
    ):
        letters, row_no = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        cell_type = cell.getAttribute("t")
        raw = get_text(cell, "v")
        value = (
            shared_strings[int(raw)]
            if cell_type == "s"
            else get_text(cell, "t") if cell_type else NumberCell(raw)
        )
        if value:
            row = rows.setdefault(int(row_no), [])
            row += [None] * (COLUMN_LETTERS.index(letters) - len(row)) + [value]
    return rows


def export_bytes(feed: str, *rows: dict) -> bytes:
    """Build an export file for `feed`, using default values for unspecified cells."""
    layout = EXPORTS[feed]
    records = [
        [(DEFAULT_CELLS[feed] | row).get(name) for name in layout.columns]
        for row in rows
    ]
    banner = (
        [["Report"]] + [[]] * (layout.banner_rows - 1) if layout.banner_rows else []
    )
    if feed == "a":
        return csv_bytes(
            [*banner, [header for (header,) in FEED_A_HEADERS.values()], *records]
        )
    return workbook_bytes([*banner, layout.columns, *records])


def ledger_bytes(*keys: str) -> bytes:
    return csv_bytes(
        [["Job Name", "Client Req Number"], *(["Café", key] for key in keys)], "latin-1"
    )
