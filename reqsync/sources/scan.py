"""Read CSV and workbook landing files into one DataFrame. Invalid files do not fail the job.

Each task streams its files through the reader for their format, and large CSV files are split
across tasks. Records are returned to Spark as arrays to avoid serializing the file metadata
for every record.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reqsync.functions.dates import from_serial
from reqsync.functions.text import empty_to_null
from reqsync.layouts import CSV, XLSX, ZIP_SIGNATURE, Layout, FileRejectedError
from reqsync.operators.shape import union_by_name, map_columns
from reqsync.sources.csv_rows import csv_rows
from reqsync.sources.csv_spans import SPAN_BYTES, plan_splits, read_split
from reqsync.sources.folder_tree import repartition_files_by_size, make_file_opener
from reqsync.sources.workbook_rows import (
    DATE_CELL_TYPE,
    date_cells,
    record_type,
    workbook_rows,
)
from reqsync.task_files import register_module_by_value

OK = "ok"
FILE_METADATA_COLUMNS = ("folder", "file_name", "file_id", "file_format", "verdict")

# Approximate size of each Arrow batch returned to Spark.
BATCH_BYTES = 2**20

_READERS = {CSV: csv_rows, XLSX: workbook_rows}
_CONTENT_COLUMNS = ("file_bytes", "span")

FileOpener = Callable[[], pa.NativeFile]


def _is_valid_record() -> Column:
    return (F.col("verdict") == OK) & F.col("record_no").isNotNull()


@dataclass(frozen=True)
class ScanResult:
    """File scan output: one row per record, plus a placeholder row for each file with none."""

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.rows.where(_is_valid_record())

    @property
    def records_or_fail(self) -> DataFrame:
        """Like `records`, but raises an error on evaluation if any file was rejected."""
        message = F.concat_ws(
            " ", F.lit("cannot read"), "file_name", F.lit("-"), "verdict"
        )
        is_ok = F.col("verdict") == OK
        return self.rows.where(
            F.when(is_ok, _is_valid_record()).otherwise(F.raise_error(message))
        )

    @property
    def files(self) -> DataFrame:
        """One row per file with its status (`verdict`) and, for `ok` files, its `record_count`.

        The other statuses are `empty`, `unreadable`, `no_sheet`, `wrong_columns` and `changed`
        (the file was deleted or modified after it was listed).
        """
        record_count = F.when(F.col("verdict") == OK, F.count("record_no"))
        return self.rows.groupBy(*FILE_METADATA_COLUMNS).agg(
            record_count.alias("record_count")
        )

    @property
    def refused(self) -> DataFrame:
        return self.rows.where(F.col("verdict") != OK).select(*FILE_METADATA_COLUMNS)


def scan_files(
    files: DataFrame, layout: Layout, split_bytes: int = SPAN_BYTES
) -> ScanResult:
    """Parse `files` into the columns defined by `layout`, preserving the file metadata columns.

    CSV files listed by path and larger than `split_bytes` are read in parallel splits of about that
    size, with identical results. The scan fails if a file changes after some splits have been read.
    """
    is_large = F.col("file_size") > split_bytes
    splits = None
    if CSV in layout.formats and "file_bytes" not in files.columns:
        splits = plan_splits(files.where(is_large), layout, split_bytes)
    inputs = (
        [repartition_files_by_size(files)]
        if splits is None
        else [repartition_files_by_size(files.where(~is_large)), splits]
    )
    rows = _apply_decoder(
        union_by_name(inputs), partial(_decode_file, layout), record_type(layout)
    )
    return ScanResult(
        map_columns(
            rows,
            *rows.drop("record").columns,
            row_no="record.row_no",
            **{column: _parse_typed_cell(layout, column) for column in layout.columns},
        )
    )


def scan_date_cells(files: DataFrame) -> ScanResult:
    """Return one record per date- or time-formatted cell in the workbooks in `files`.

    Each record has 1-based `tab_no`, `row_no` and `column_no`, the `header` text from row 1 of its
    column, and its `cell_value`. Non-workbook files are skipped, regardless of extension.
    """
    if "file_bytes" in files.columns:
        files = files.where(F.startswith("file_bytes", F.lit(ZIP_SIGNATURE)))
    rows = _apply_decoder(
        repartition_files_by_size(files), _decode_date_cells, DATE_CELL_TYPE
    )
    return ScanResult(rows.select(*rows.drop("record").columns, "record.*"))


def _parse_typed_cell(layout: Layout, column: str) -> Column:
    text = empty_to_null(f"record.{column}")
    if column not in layout.typed_columns:
        return text
    number = F.when(
        F.array_contains("record.number_cells", column), text.try_cast("double")
    )
    if column in layout.dates:
        return F.coalesce(
            from_serial(F.floor(number)).cast("date").cast("string"), text
        )
    return number if column in layout.numbers else from_serial(number)


class _RecordChunk(NamedTuple):
    """Consecutive records from one file. A file with no records produces one empty chunk."""

    file_format: str
    verdict: str
    records_before: int
    records: pa.StructArray


# A decoder takes a file opener and an optional split.
_Decoder = Callable[[FileOpener, dict | None], Iterator[_RecordChunk]]


def _apply_decoder(
    files: DataFrame, decoder: _Decoder, struct_type: pa.StructType
) -> DataFrame:
    """Decode `files` into file metadata plus `file_format`, `verdict`, `record_no` and `record`."""
    field_types = (pa.string(), pa.string(), pa.int64(), pa.list_(struct_type))
    chunk_schema = pa.schema(zip(_RecordChunk._fields, field_types))
    file_schema = files.drop(*_CONTENT_COLUMNS).schema
    schema = StructType(
        [*file_schema, *from_arrow_schema(chunk_schema, prefer_timestamp_ntz=True)]
    )
    decoded = files.mapInArrow(partial(_decode_files, decoder, chunk_schema), schema)
    return map_columns(
        decoded.select("*", F.posexplode_outer("records").alias("at", "record")),
        *file_schema.names,
        "file_format",
        "verdict",
        record_no=F.col("records_before") + F.col("at") + 1,
        record="record",
    )


def _decode_files(
    decoder: _Decoder, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for files in batches:
        file_indices, chunks, buffered_bytes = [], [], 0
        splits = (
            files["span"].to_pylist()
            if "span" in files.column_names
            else [None] * len(files)
        )
        for i, split in enumerate(splits):
            for chunk in decoder(make_file_opener(files, i), split):
                if buffered_bytes >= BATCH_BYTES:
                    yield _build_record_batch(files, file_indices, chunks, schema)
                    file_indices, chunks, buffered_bytes = [], [], 0
                file_indices.append(i)
                chunks.append(chunk)
                buffered_bytes += chunk.records.nbytes
        if chunks:
            yield _build_record_batch(files, file_indices, chunks, schema)


def _decode_file(
    layout: Layout, open_file: FileOpener, span: dict | None
) -> Iterator[_RecordChunk]:
    struct_type = record_type(layout)
    if span is not None:
        chunks = _pieces(CSV, read_split(open_file, layout, span), struct_type)
        return (chunk for chunk in chunks if len(chunk.records) or span["is_first"])
    try:
        if not (signature := _read_signature(open_file)):
            raise FileRejectedError("empty")
    except FileRejectedError as exc:
        return iter(
            [_RecordChunk(layout.formats[0], str(exc), 0, pa.array([], struct_type))]
        )
    file_format = layout.format_of(signature)
    return _pieces(
        file_format,
        _with_row_offsets(_READERS[file_format](open_file, layout)),
        struct_type,
    )


def _decode_date_cells(open_file: FileOpener, _: None) -> Iterator[_RecordChunk]:
    try:
        if _read_signature(open_file) == ZIP_SIGNATURE:
            yield from _pieces(
                XLSX, _with_row_offsets(date_cells(open_file)), DATE_CELL_TYPE
            )
    except FileRejectedError as exc:
        yield _RecordChunk(XLSX, str(exc), 0, pa.array([], DATE_CELL_TYPE))


def _read_signature(open_file: FileOpener) -> bytes:
    with open_file() as file:
        return file.read(len(ZIP_SIGNATURE))


def _with_row_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    record_offset = 0
    for batch in batches:
        yield record_offset, batch
        record_offset += len(batch)


def _pieces(
    file_format: str,
    batches: Iterator[tuple[int, pa.RecordBatch]],
    struct_type: pa.StructType,
) -> Iterator[_RecordChunk]:
    status, has_records = OK, False
    try:
        for record_offset, batch in batches:
            if len(batch):
                missing_fields = struct_type.fields[batch.num_columns :]
                columns = [
                    *batch.columns,
                    *(pa.nulls(len(batch), field.type) for field in missing_fields),
                ]
                records = pa.StructArray.from_arrays(columns, fields=struct_type)
                yield _RecordChunk(file_format, OK, record_offset, records)
                has_records = True
    except FileRejectedError as exc:
        status = str(exc)
    if not has_records:
        yield _RecordChunk(file_format, status, 0, pa.array([], struct_type))


def _build_record_batch(
    files: pa.RecordBatch,
    file_indices: list[int],
    chunks: list[_RecordChunk],
    schema: pa.Schema,
) -> pa.RecordBatch:
    *chunk_metadata, records = zip(*chunks)
    offsets = pa.array(accumulate(map(len, records), initial=0), pa.int32())
    record_lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(records))
    file_columns = [name for name in files.column_names if name not in _CONTENT_COLUMNS]
    batch = files.select(file_columns).take(file_indices)
    for field, values in zip(schema, [*chunk_metadata, record_lists]):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch


register_module_by_value(__name__)
