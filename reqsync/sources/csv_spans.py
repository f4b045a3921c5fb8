"""Split large CSV files at record boundaries so tasks can read them in parallel.

A line break inside quotes is not a record boundary, and the quote state at any offset depends on
all preceding bytes. Each task therefore scans a range of complete lines for both initial states,
and a prefix scan over the results resolves the actual one (the two-pass approach in Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019). The same pass counts
records and detects corruption before any record is emitted.
"""

import codecs
import io
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from reqsync.functions.classify import first_matching_label
from reqsync.layouts import CSV, LATIN_1, UTF_8, Layout, FileRejectedError
from reqsync.sources.csv_rows import open_text, read_header, read_records
from reqsync.sources.folder_tree import make_file_opener
from reqsync.task_files import register_module_by_value
from reqsync.workspace import materialize

SPAN_BYTES = 32 * 2**20
BLOCK_BYTES = 2**20

# Patterns for a quoted field (possibly unterminated) and text up to the first unquoted line break.
_QUOTED_CELL = re.compile(rb'"(?<![^,\r\n]")(?:[^"]++|"")*+"?')
_FIRST_RECORD = re.compile(rb'(?:[^"\r\n]++|(?<=[^,\r\n])"|"(?:[^"]++|"")*+")*+[\r\n]')

# Scan result for one byte range. All lists except `valid_in` are indexed by the initial quote
# state: 0 for outside quotes, 1 for inside.
_RANGE_SCAN_TYPE = pa.struct(
    {
        "first_border": pa.list_(pa.int64()),
        "ends_quoted": pa.list_(pa.int32()),
        "records_ended": pa.list_(pa.int64()),
        "valid_in": pa.list_(pa.string()),
    }
)


def plan_splits(files: DataFrame, layout: Layout, span_bytes: int) -> DataFrame | None:
    """Plan one row and one task per split (`span`) of `files`. Return None if there are no files.

    A corrupt file gets a single split with a null encoding. Workbooks and files modified since
    they were listed get a null `span`.
    """
    num_tasks = files.agg(F.sum(F.ceil(F.col("file_size") / span_bytes))).first()[0]
    if not num_tasks:
        return None
    offsets = F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(span_bytes))
    ranges = files.withColumn("offset", F.explode(offsets)).repartition(num_tasks)
    schema = StructType(list(ranges.schema)).add(
        "survey", from_arrow_type(_RANGE_SCAN_TYPE)
    )
    scanned_ranges = ranges.mapInArrow(
        partial(_scan_byte_ranges, layout, span_bytes), schema
    )
    splits = _ranges_to_splits(scanned_ranges, layout).select(*files.columns, "span")
    return materialize(splits).repartition(num_tasks)


def read_split(
    open_file: Callable[[], pa.NativeFile], layout: Layout, split: dict
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each batch in the split with its record offset in the file. Runs on executors."""
    if split["encoding"] is None:
        raise FileRejectedError("unreadable")
    try:
        header_file, data_file = open_file(), open_file()
    except FileRejectedError as exc:
        raise OSError("a file changed while its other parts were being read") from exc
    with open_text(header_file, split["encoding"]) as text:
        header, num_header_rows = read_header(text, layout)
    record_offset = split["records_before"] - num_header_rows
    split_stream = data_file.get_stream(split["start"], split["stop"] - split["start"])
    with data_file, open_text(split_stream, split["encoding"], at_start=False) as text:
        for batch in read_records(text, header, layout):
            yield max(record_offset, 0), batch[max(-record_offset, 0) :]
            record_offset += len(batch)


def scan_byte_range(
    open_file: Callable[[], pa.NativeFile], layout: Layout, offset: int, size: int
) -> dict | None:
    """Scan the lines starting in `[offset, offset + size)`. Return None for non-CSV files."""
    with open_file() as file:
        signature = file.read(4)
        if layout.format_of(signature) != CSV:
            return None
        has_bom = UTF_8 in layout.encodings and signature.startswith(codecs.BOM_UTF8)
        file.seek(position := offset - 1 if offset else len(codecs.BOM_UTF8) * has_bom)
        text = open_text(file, LATIN_1)
        position += len(text.readline()) if offset else 0
        boundaries, quote_states, counts, encodings = (
            [position, None],
            [0, 1],
            [0, 0],
            layout.encodings,
        )
        while (remaining := offset + size - position) > 0 and (
            block := _read_lines(text, remaining)
        ):
            encodings = [
                encoding for encoding in encodings if _is_decodable(block, encoding)
            ]
            lines = block if block.endswith((b"\r", b"\n")) else block + b"\n"
            if boundaries[1] is None and (
                first_record := _FIRST_RECORD.match(b'"' + lines)
            ):
                boundaries[1] = position + first_record.end() - 1
            scans = {state: _scan_lines(lines, state) for state in set(quote_states)}
            counts = [
                count + scans[state][1] for count, state in zip(counts, quote_states)
            ]
            quote_states = [scans[state][0] for state in quote_states]
            position += len(block)
    return dict(
        zip(_RANGE_SCAN_TYPE.names, (boundaries, quote_states, counts, list(encodings)))
    )


def _read_lines(text: io.TextIOBase, size: int) -> bytes:
    """Read the complete lines that start within the next `min(size, BLOCK_BYTES)` bytes."""
    return (text.read(min(size, BLOCK_BYTES) - 1) + text.readline()).encode(LATIN_1)


def _is_decodable(block: bytes, encoding: str) -> bool:
    try:
        block.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True


def _scan_lines(lines: bytes, quote_state: int) -> tuple[int, int]:
    """Return the final quote state and the number of records ending in the complete `lines`."""
    masked_bytes = np.frombuffer(
        _QUOTED_CELL.sub(b"x", b'"' * quote_state + lines), np.uint8
    )
    is_newline = (masked_bytes == ord("\n")) | (masked_bytes == ord("\r"))
    return int(not is_newline[-1]), int(
        np.count_nonzero(is_newline[1:] & ~is_newline[:-1])
    )


def _scan_byte_ranges(
    layout: Layout, span_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ranges in batches:
        for i, offset in enumerate(ranges["offset"].to_pylist()):
            try:
                scan = scan_byte_range(
                    make_file_opener(ranges, i), layout, offset, span_bytes
                )
            except FileRejectedError:
                scan = None
            yield ranges.slice(i, 1).append_column(
                "survey", pa.array([scan], _RANGE_SCAN_TYPE)
            )


def _ranges_to_splits(ranges: DataFrame, layout: Layout) -> DataFrame:
    """Convert range scans to splits. Each window partition has one row per byte range of a file."""
    file_window = Window.partitionBy("path")
    offset_window = file_window.orderBy("offset")
    following_window = file_window.orderBy(F.desc("offset")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    scan = F.col("survey")
    quote_state = F.col("quoted")
    # A range preserves the quote state, flips it, or resets it (same end state for either start).
    flips = F.get(scan.ends_quoted, 0)
    flips_before_reset = F.when(
        flips == F.get(scan.ends_quoted, 1), F.col("all_flips") - flips
    )
    num_records = F.get(scan.records_ended, quote_state)
    quotes_closed = F.max_by("quoted_after", "offset").over(file_window) == 0
    encoding_checks = {
        name: quotes_closed
        & F.bool_and(F.array_contains(scan.valid_in, name)).over(file_window)
        for name in layout.encodings
    }
    split = F.struct(
        (F.col("offset") == 0).alias("is_first"),
        "start",
        F.coalesce(F.min("start").over(following_window), "file_size").alias("stop"),
        (F.sum(num_records).over(offset_window) - num_records + quote_state).alias(
            "records_before"
        ),
        first_matching_label(encoding_checks).alias("encoding"),
    )
    return (
        ranges.withColumn("all_flips", F.sum(flips).over(offset_window))
        .withColumn(
            "void_flips", F.zeroifnull(F.max(flips_before_reset).over(offset_window))
        )
        .withColumn(
            "quoted_after", ((F.col("all_flips") - F.col("void_flips")) % 2).cast("int")
        )
        .withColumn("quoted", F.lag("quoted_after", 1, 0).over(offset_window))
        .withColumn("start", F.get(scan.first_border, quote_state))
        .withColumn(
            "span", F.when(F.bool_and(scan.isNotNull()).over(file_window), split)
        )
        .where("offset = 0 OR (span.encoding IS NOT NULL AND span.start < span.stop)")
    )


register_module_by_value(__name__)
