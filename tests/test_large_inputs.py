"""Test reading large CSV files and listing large folder trees. The corrupt files are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import datetime
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reqsync.layouts import CSV, LATIN_1, UTF_8, XLSX, Layout
from reqsync.sources import csv_spans, folder_tree
from reqsync.sources.folder_tree import list_files, list_folders, list_single_file
from reqsync.sources.scan import ScanResult, scan_files
from reqsync.workspace import materialize
from tests import documents as docs
from tests.documents import File
from tests.support import assert_same_rows, values

HEADERS = {"x": ("X",), "y": ("Y",)}
CSV_FRAGMENTS = ["a", " ", ",", '"', "\n", "\r", "\r\n", "é", '""', ',"']


def make_fuzz_rows(rng: random.Random, count: int) -> list[list[str]]:
    return [
        ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 8))) for _ in "xy"]
        for _ in range(count)
    ]


@pytest.mark.parametrize("block_bytes", [1, 5, 1000])
def test_byte_range_scans_find_record_boundaries_for_any_split_size(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(csv_spans, "BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    layout = Layout((CSV,), HEADERS)

    def parse_csv(content: bytes) -> list:
        return list(filter(None, csv.reader(io.StringIO(content.decode(), newline=""))))

    for _ in range(300):
        content, split_size = "".join(
            rng.choices(CSV_FRAGMENTS, k=60)
        ).encode(), rng.randint(1, 40)
        open_file = partial(pa.BufferReader, content)
        in_quotes = 0
        record_count = 0
        for offset in range(0, len(content), split_size):
            scan = csv_spans.scan_byte_range(open_file, layout, offset, split_size)
            if (boundary := scan["first_border"][in_quotes]) is not None:
                assert (
                    parse_csv(content[:boundary])
                    == parse_csv(content)[: record_count + in_quotes]
                )
                assert (
                    parse_csv(content[boundary:])
                    == parse_csv(content)[record_count + in_quotes :]
                )
            record_count = record_count + scan["records_ended"][in_quotes]
            in_quotes = scan["ends_quoted"][in_quotes]
        assert record_count + in_quotes == len(parse_csv(content))
        assert in_quotes == (parse_csv(content + b"\nend")[-1] != ["end"])


def test_split_reads_match_single_task_reads(spark, tmp_path):
    rng = random.Random(1)
    lines = [["Report, 1"], [], ["Y", "X"], *make_fuzz_rows(rng, 60)]
    valid_csv = docs.csv_bytes(
        [*lines, ['"long",\n' * 90, "\ufeff"], *make_fuzz_rows(rng, 20)]
    )
    contents = {
        "sound": valid_csv,
        "marked": docs.csv_bytes(
            [["long\nbanner" * 60], *lines[1:]], "utf-8-sig", "\r"
        ),
        "latin": b"\n\nX,Y\n" + b"1,2\n" * 200 + b'3,"\xe9"',
        "no records": b"\n\nX,Y" + b"\n" * 700,
        "small": b"\n\nX\n1",
        "workbook": docs.workbook_bytes([[], [], ["X"], [1]]),
        "cut short": valid_csv + b'1,"cut sho',
        "open quote": b'\n\nX,Y\n1,"2\n' + b"1,2\n" * 200,
        "other header": valid_csv.replace(b"Y,X", b"Y,Z"),
    }
    files = list_files(
        spark,
        docs.write_input_files(tmp_path, *(File("f", *c) for c in contents.items())),
    )
    layout = Layout(
        (CSV, XLSX), HEADERS, ("x",), banner_rows=2, encodings=(UTF_8, LATIN_1)
    )
    unsplit, split = (
        ScanResult(materialize(scan_files(files, layout, n).rows)) for n in (10**6, 300)
    )
    assert_same_rows(split.records, unsplit.records)
    assert_same_rows(split.files, unsplit.files)
    assert values(split.refused, "file_name") == [
        "cut short",
        "open quote",
        "other header",
    ]


def test_large_file_is_split_across_tasks_and_yields_no_records_if_corrupt(
    spark, tmp_path
):
    rows = [[f'Clerk, "Nights"\n{n}', str(n)] for n in range(20_000)]
    content = docs.csv_bytes([["X", "Y"], *rows])
    path = tmp_path / "ledger.csv"

    def write_and_scan(content: bytes) -> ScanResult:
        path.write_bytes(content)
        return scan_files(
            list_single_file(spark, str(path)), Layout((CSV,), HEADERS), 2**17
        )

    records = (
        write_and_scan(content)
        .records.select("record_no", "x", "y", F.spark_partition_id())
        .collect()
    )
    assert [list(row[:3]) for row in sorted(records)] == [
        [n, *row] for n, row in enumerate(rows, 1)
    ]
    assert max(Counter(row[3] for row in records).values()) < len(rows) / 4
    corrupt_scan = write_and_scan(content.replace(b"\n10000", b"\n\xff"))
    assert_same_rows(
        corrupt_scan.rows.select("verdict", "record_no"), [("unreadable", None)]
    )


def test_large_file_modified_after_listing_is_rejected_or_fails_scan(spark, tmp_path):
    ledger = File("f", "ledger.csv", b"X\n" + b"1\n" * 500)
    files = list_files(spark, docs.write_input_files(tmp_path, ledger))
    layout = Layout((CSV,), HEADERS)
    planned_scan = scan_files(files, layout, 400)
    docs.write_input_files(tmp_path, ledger._replace(modified_at=datetime(2024, 11, 5)))
    assert values(scan_files(files, layout, 400).rows, "verdict") == ["changed"]
    with pytest.raises(Exception, match="changed while its other parts"):
        planned_scan.rows.collect()


def test_lists_all_visible_files_in_deep_skewed_tree(spark, tmp_path):
    folders = ["/".join("d" * depth) for depth in range(1, 40)]
    folders += [
        f"inbox/a/one site/{year}/{day}" for year in range(3) for day in range(100)
    ]
    hidden = [File("d/.drafts", "x", b""), File("d", ".x", b"")]
    root = docs.write_input_files(
        tmp_path, *(File(folder, "x", b"") for folder in folders), *hidden
    )
    assert values(list_files(spark, root), "folder") == sorted(folders)


def test_listing_task_limits_folders_and_batch_size_and_returns_unvisited(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_tree, "BATCH_ENTRIES", 25)
    docs.write_input_files(tmp_path, *(File(f"site/{n}", "x", b"") for n in range(100)))
    batches = list(
        list_folders(f"file:{tmp_path}", iter([pa.record_batch({"relative": [""]})]))
    )
    is_file_counts = Counter(
        is_file for batch in batches for is_file in batch["is_file"].to_pylist()
    )
    assert (
        is_file_counts[True] < folder_tree.FURTHER_FOLDERS
        and is_file_counts.total() == 100
    )
    assert max(map(len, batches)) == 25
