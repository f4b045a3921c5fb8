"""Stream the records of one sheet of an xlsx workbook, or the date cells of all its sheets."""

import io
import math
import posixpath
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import chain, islice
from typing import NamedTuple
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

from reqsync.layouts import Layout, FileRejectedError
from reqsync.task_files import register_module_by_value

BATCH_ROWS = 4096

# Maximum bytes buffered while a sheet is validated. Anything beyond this is read in a second pass.
HELD_BYTES = 64 * 2**20

# Metadata added to each record: its row number and the typed columns that hold numeric cells.
SHEET_FIELDS = {"row_no": pa.int32(), "number_cells": pa.list_(pa.string())}

DATE_CELL_TYPE = pa.struct(
    dict.fromkeys(("tab_no", "row_no", "column_no"), pa.int32())
    | {"header": pa.string(), "cell_value": pa.timestamp("us")}
)

# Epochs of Excel's two date systems, and the IDs of its built-in date and time formats.
_ORIGIN_1900 = datetime(1899, 12, 30)
_ORIGIN_1904 = datetime(1904, 1, 1)
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}

# In a format code, quoted, bracketed and backslash-escaped letters are not value placeholders.
_FORMAT_LITERALS = re.compile(r'"[^"]*"?|\[[^\]]*\]?|\\.', re.DOTALL)

_TEXT_CELL_TYPES = ("s", "str", "inlineStr")
_NUMBER, _DATE = "n", "date"
_CHUNK_BYTES = 2**16
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    ParseError,
    LookupError,
    ValueError,
    RuntimeError,
    OSError,
)
_ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def record_type(layout: Layout) -> pa.StructType:
    return pa.struct(dict.fromkeys(layout.columns, pa.string()) | SHEET_FIELDS)


def workbook_rows(
    open_file: Callable[[], pa.NativeFile], layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Read the layout's columns from every non-empty row below the header."""
    return _read_validated_batches(
        open_file, partial(_iter_records, layout), record_type(layout)
    )


def date_cells(open_file: Callable[[], pa.NativeFile]) -> Iterator[pa.RecordBatch]:
    """Read every numeric cell with a date or time format, across all sheets."""
    return _read_validated_batches(open_file, _iter_date_cells, DATE_CELL_TYPE)


def is_date_format(format_code: str) -> bool:
    return bool(re.search("[dmyhsDMYHS]", _FORMAT_LITERALS.sub("", format_code)))


class _Row(NamedTuple):
    """A row's non-empty `cells` by column index, with the types of non-text cells in `kinds`."""

    number: int
    cells: dict[int, str]
    kinds: dict[int, str]


class _Workbook:
    """An xlsx reader. `tabs` lists the sheets in display order and `origin` is the date epoch."""

    def __init__(self, archive: ZipFile):
        self._archive = archive
        self._parts = {}
        self._parts_by_kind = {}
        for rel in fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            self._parts[rel.attrib["Id"]] = part
            self._parts_by_kind[rel.attrib["Type"].rpartition("/")[2]] = part
        book = fromstring(archive.read("xl/workbook.xml"))
        self.tabs = [
            {name.rpartition("}")[2]: value for name, value in sheet.items()}
            for sheet in book.iterfind("{*}sheets/{*}sheet")
        ]
        date1904_flags = {
            props.get("date1904") for props in book.iterfind("{*}workbookPr")
        }
        self.origin = _ORIGIN_1904 if date1904_flags & {"1", "true"} else _ORIGIN_1900

    def read(self, sheets: list[dict], with_dates: bool) -> Iterator[Iterator[_Row]]:
        """Yield a row iterator per sheet. Dates count as plain numbers unless `with_dates`."""
        sst_part = self._parts_by_kind.get("sharedStrings")
        shared_strings = (
            list(
                map(
                    _extract_text,
                    _iter_child_elements(self._archive, sst_part, "{*}sst"),
                )
            )
            if sst_part
            else []
        )
        date_styles = self._date_styles() if with_dates else set()
        for sheet in sheets:
            yield _iter_sheet_rows(
                self._archive, self._parts[sheet["id"]], shared_strings, date_styles
            )

    def moment(self, serial: str) -> datetime | None:
        """Parse a serial date to the nearest second; None if invalid or outside years 1-9999."""
        try:
            return self.origin + timedelta(
                seconds=math.floor(float(serial) * 86400 + 0.5)
            )
        except (ValueError, OverflowError):
            return None

    def _date_styles(self) -> set[str]:
        if "styles" not in self._parts_by_kind:
            return set()
        styles = fromstring(self._archive.read(self._parts_by_kind["styles"]))
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True) | {
            int(num_fmt.attrib["numFmtId"]): is_date_format(
                num_fmt.attrib["formatCode"]
            )
            for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt")
        }
        formats = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(formats)
            if is_date.get(format_id)
        }


def _read_validated_batches(
    open_file: Callable[[], pa.NativeFile],
    read_rows: Callable[[_Workbook], Iterator[tuple]],
    row_type: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    """Batch the output of `read_rows`, rejecting corrupt input before yielding any batch.

    Only the compressed archive and its shared strings are loaded fully into memory.
    """
    with open_file() as file:
        content = file.read()

    def iter_batches() -> Iterator[pa.RecordBatch]:
        with ZipFile(io.BytesIO(content)) as archive:
            rows = read_rows(_Workbook(archive))
            while batch_rows := list(islice(rows, BATCH_ROWS)):
                yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    buffered_batches, total_bytes = [], 0
    try:
        for batch in iter_batches():
            total_bytes += batch.nbytes
            if total_bytes <= HELD_BYTES:
                buffered_batches.append(batch)
    except _CORRUPT_FILE_ERRORS as error:
        raise FileRejectedError("unreadable") from error
    yield from buffered_batches
    if total_bytes > HELD_BYTES:
        yield from islice(iter_batches(), len(buffered_batches), None)


def _iter_records(layout: Layout, book: _Workbook) -> Iterator[tuple]:
    sheet = next(
        (sheet for sheet in book.tabs if layout.sheet in (None, sheet["name"])), None
    )
    if sheet is None:
        raise FileRejectedError("no_sheet")
    (rows,), header_row = book.read([sheet], layout.date_cells), layout.banner_rows + 1
    rows = (row for row in rows if row.number >= header_row and row.cells)
    row_no, cells, _ = first_row = next(rows, _Row(header_row, {}, {}))
    if row_no > header_row:
        rows, cells = chain([first_row], rows), {}
    positions = layout.places(
        [cells.get(index) for index in range(max(cells, default=-1) + 1)]
    )
    typed_positions = {
        name: positions[layout.columns.index(name)] for name in layout.typed_columns
    }
    for row in rows:
        numeric_columns = [
            name
            for name in typed_positions
            if row.kinds.get(typed_positions[name]) in (_NUMBER, _DATE)
        ]
        values = map(row.cells.get, positions)
        if layout.date_cells and (numeric_columns or _DATE in row.kinds.values()):
            values = map(
                partial(_convert_date_cell, layout, book, row),
                layout.columns,
                positions,
            )
        yield *values, row.number, numeric_columns


def _convert_date_cell(
    layout: Layout, book: _Workbook, row: _Row, column: str, at: int | None
) -> str | None:
    """Convert a date cell to ISO text, or to a 1900-system serial date for typed columns."""
    value = row.cells.get(at)
    cell_type = row.kinds.get(at)
    if cell_type not in (_NUMBER, _DATE) or column in layout.numbers:
        return value
    if column in layout.typed_columns:
        timestamp = book.moment(value)
        return timestamp and repr((timestamp - _ORIGIN_1900) / timedelta(days=1))
    timestamp = cell_type == _DATE and book.moment(value)
    return timestamp.isoformat(" ").removesuffix(" 00:00:00") if timestamp else value


def _iter_date_cells(book: _Workbook) -> Iterator[tuple]:
    for tab_no, rows in enumerate(book.read(book.tabs, with_dates=True), 1):
        headers = {}
        for row in rows:
            if row.number == 1:
                headers = {
                    i: text for i, text in row.cells.items() if i not in row.kinds
                }
            for i, cell_type in row.kinds.items():
                if cell_type == _DATE:
                    yield tab_no, row.number, i + 1, headers.get(i), book.moment(
                        row.cells[i]
                    )


def _iter_child_elements(
    archive: ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream an XML element's children from an archive member, freeing them once consumed."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        text = item[0].text or ""
    else:
        text = "".join(
            run.findtext("{*}t", "") for run in (item, *item.iterfind("{*}r"))
        )
    if "_x" in text:
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{0,3}", letters):
        raise ValueError(f"no sheet has a column {letters}")
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _iter_sheet_rows(
    archive: ZipFile, part: str, shared_strings: list[str], date_styles: set[str]
) -> Iterator[_Row]:
    row_no, index_cache = 0, {}
    for row in _iter_child_elements(archive, part, "{*}worksheet/{*}sheetData"):
        row_no = int(row.get("r", row_no + 1))
        value_tag, inline_tag = (
            row.tag.removesuffix("row") + name for name in ("v", "is")
        )
        cells, cell_types, index = {}, {}, -1
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            cell_type = cell.get("t", _NUMBER)
            if letters not in index_cache:
                index_cache[letters] = _column_index(letters)
            index = index_cache[letters] if letters else index + 1
            inline = cell.find(inline_tag)
            value = (
                cell.findtext(value_tag) if inline is None else _extract_text(inline)
            )
            if value and cell_type == "s":
                value = shared_strings[int(value)]
            elif value and cell_type == "b":
                value = "TRUE" if value == "1" else "FALSE"
            if value:
                cells[index] = value
                if cell_type not in _TEXT_CELL_TYPES:
                    is_date = cell_type == _NUMBER and cell.get("s", "0") in date_styles
                    cell_types[index] = _DATE if is_date else cell_type
        yield _Row(row_no, cells, cell_types)


register_module_by_value(__name__)
