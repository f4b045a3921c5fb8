"""Stream records from a single CSV file in blocks.

Spark's CSV reader cannot read file content from a column or skip banner lines. It also expects all
files to have the same columns in the same order, and does not detect truncation inside quotes.
"""

import csv
import io
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow import csv as arrow_csv

from reqsync.layouts import UTF_8, Layout, FileRejectedError
from reqsync.task_files import register_module_by_value

BLOCK_CHARACTERS = 2**20

# Matches text that ends outside quotes. An opening quote only counts at the start of a field.
_QUOTES_CLOSED = re.compile(r'(?:[^"]++|(?<=[^,\r\n])"|"(?:[^"]++|"")*+")*+')


def csv_rows(
    open_file: Callable[[], pa.NativeFile], layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the layout's columns. Missing fields are null; extra fields are ignored.

    The whole file is validated first, so a corrupt file is rejected before any record is yielded.
    """
    valid_encodings = (
        name for name in layout.encodings if _is_whole(open_text(open_file(), name))
    )
    if (encoding := next(valid_encodings, None)) is None:
        raise FileRejectedError("unreadable")
    with open_text(open_file(), encoding) as text:
        header, _ = read_header(text, layout)
        yield from read_records(text, header, layout)


def open_text(
    file: pa.NativeFile, encoding: str, at_start: bool = True
) -> io.TextIOBase:
    """Open `file` as text, preserving line endings. Strip a UTF-8 BOM only if `at_start`."""
    codec = "utf-8-sig" if encoding == UTF_8 and at_start else encoding
    return io.TextIOWrapper(file, codec, newline="")


def read_header(text: io.TextIOBase, layout: Layout) -> tuple[list[str], int]:
    """Skip the banner and return the header with its 1-based position among non-blank rows."""
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(iter(text.readline, ""))
    banner = list(filter(None, islice(reader, layout.banner_rows)))
    return next(filter(None, reader), []), len(banner) + 1


def read_records(
    text: io.TextIOBase, header: Sequence[str], layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Yield record batches from validated CSV text that starts at a record boundary."""
    column_indices, buffer = layout.places(header), []
    for block, in_quotes in _iter_line_blocks(text):
        buffer.append(block)
        if not in_quotes:
            yield pa.record_batch(
                _parse_block("".join(buffer), len(header), column_indices),
                layout.columns,
            )
            buffer = []


def _iter_line_blocks(text: io.TextIOBase) -> Iterator[tuple[str, bool]]:
    """Yield each block of complete lines and whether it ends inside a quoted field."""
    in_quotes = False
    while block := text.read(0 if in_quotes else BLOCK_CHARACTERS) + text.readline():
        in_quotes = not _QUOTES_CLOSED.fullmatch(f'"{block}' if in_quotes else block)
        yield block, in_quotes


def _is_whole(text: io.TextIOBase) -> bool:
    with text, suppress(UnicodeDecodeError):
        quotes_closed = True
        for _, in_quotes in _iter_line_blocks(text):
            quotes_closed = not in_quotes
        return quotes_closed
    return False


def _parse_block(
    block: str, num_columns: int, column_indices: Sequence[int | None]
) -> list[pa.Array]:
    """Parse with Arrow, falling back to the much slower `csv` module for ragged rows or NULs."""
    if "\0" not in block:
        names = [str(i) for i in range(num_columns)]
        with suppress(pa.ArrowInvalid):
            # Prepend a blank line so a leading U+FEFF is not stripped as a byte order mark.
            content = f"\n{block}".encode()
            table = arrow_csv.read_csv(
                pa.BufferReader(content),
                arrow_csv.ReadOptions(
                    use_threads=False, block_size=len(content), column_names=names
                ),
                arrow_csv.ParseOptions(newlines_in_values=True),
                arrow_csv.ConvertOptions(
                    column_types=dict.fromkeys(names, pa.string())
                ),
            )
            null_column = pa.nulls(len(table), pa.string())
            return [
                null_column if i is None else table[i].combine_chunks()
                for i in column_indices
            ]
    records = [
        dict(enumerate(row))
        for row in csv.reader(io.StringIO(block, newline=""))
        if row
    ]
    return [
        pa.array([record.get(i) for record in records], pa.string())
        for i in column_indices
    ]


register_module_by_value(__name__)
