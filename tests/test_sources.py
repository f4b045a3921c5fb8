"""Tests for reading input files. All corrupt files are synthetic."""

import json
import random
import tracemalloc
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from reqsync.layouts import CSV, LATIN_1, XLSX, Layout, FileRejectedError
from reqsync.plans.fetch import check_exports, fetch_feed
from reqsync.settings import FileNamePatterns
from reqsync.sources import csv_rows, workbook_rows
from reqsync.sources.document_store import (
    scan_bands,
    scan_directory,
    scan_ledgers,
    scan_reviewed,
)
from reqsync.sources.folder_tree import list_files
from reqsync.sources.scan import scan_files
from reqsync.sources.tables import scan_csv, query_temp_view
from tests import documents as docs
from tests.documents import File, file_table
from tests.support import assert_same_rows, values
from tests.tables import single_column_table

HEADERS = {"x": ("X",), "y": ("Y",)}
EARLIER = datetime(2024, 11, 3)
LATER = datetime(2024, 11, 5)


def test_csv_preserves_special_characters_and_long_values(spark):
    rng = random.Random(1)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "é",
        "🌙",
        "$1",
        "\x00",
        "\x03",
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in "xy"]
        for _ in range(400)
    ]
    rows.append(['a "long", long\n' * 20_000, ""])
    files = [
        File(
            "f",
            repr(line_ending),
            docs.csv_bytes([["X", "Y"], *rows], "utf-8-sig", line_ending),
        )
        for line_ending in ("\n", "\r\n", "\r")
    ]
    records_df = scan_files(file_table(spark, *files), Layout((CSV,), HEADERS)).records
    expected = [(n, x or None, y or None) for n, (x, y) in enumerate(rows, 1)]
    assert_same_rows(records_df.select("record_no", "x", "y"), expected * len(files))


@pytest.mark.parametrize("block_characters", [1, 7, 100, 10_000])
def test_csv_parsing_is_independent_of_block_size(monkeypatch, block_characters):
    monkeypatch.setattr(csv_rows, "BLOCK_CHARACTERS", block_characters)
    rng = random.Random(block_characters)
    tokens = ["a", " ", ",", '"', "\n", "\r", "\r\n", "é", "\ufeff", "NULL", "007"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in "xy"]
        for _ in range(300)
    ]
    content = docs.csv_bytes([["X", "Y"], *rows])
    layout = Layout((CSV,), HEADERS)
    batches = csv_rows.csv_rows(partial(pa.BufferReader, content), layout)
    assert [
        list(row.values()) for batch in batches for row in batch.to_pylist()
    ] == rows
    for corrupt_suffix in (b'"cut,\nshort', b"\xff"):
        with pytest.raises(FileRejectedError, match="unreadable"):
            next(
                csv_rows.csv_rows(
                    partial(pa.BufferReader, content + corrupt_suffix), layout
                )
            )


def test_large_csv_is_not_fully_loaded_into_memory(tmp_path):
    path = tmp_path / "ledger.csv"
    path.write_bytes(b"X,Y\n" + b'"Clerk, Nights - 100000001",100000001\n' * 1_500_000)
    tracemalloc.start()
    sizes = list(
        map(len, csv_rows.csv_rows(partial(open, path, "rb"), Layout((CSV,), HEADERS)))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(sizes) == 1_500_000 and max(sizes) < 50_000
    assert peak_bytes < path.stat().st_size / 5


def test_csv_skips_banner_rows_and_maps_columns_by_header(spark):
    contents = [
        b'"A, b"\n\nY,Z,X\n2,z,1\n\n,,\n5" pipe',
        b"\nX,Y\nX,Y\n3,4,surplus\n",
        b"a\nb\nX,Y\n",
    ]
    files_df = file_table(spark, *(File("f", "n", content) for content in contents))
    scan = scan_files(
        files_df, Layout((CSV,), HEADERS, required=("x", "y"), banner_rows=2)
    )
    expected = [("1", "2"), (None, None), (None, '5" pipe'), ("3", "4")]
    assert_same_rows(scan.records.select("x", "y"), expected)
    assert_same_rows(
        scan.files.select("file_id", "record_count"), [(0, 3), (1, 1), (2, 0)]
    )


def test_parses_workbook_cell_types(spark):
    shared_strings = (
        "<si><t>X</t></si>"
        '<si><r><rPr><b/></rPr><t>bold</t></r><r><t xml:space="preserve"> and not </t></r>'
        "<rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    rows_xml = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c><c r="AB1" t="str"><f>"Y"</f><v>Y</v></c></row>'
        '<row r="4"><c r="B4" t="s"><v>1</v></c><c r="AB4"><v>0012.50</v></c></row>'
        '<row r="5"><c r="B5" t="s"><v>2</v></c><c r="C5" s="1"/></row>'
        '<row><c/><c t="inlineStr"><is><t>a_x000D_b &lt;</t></is></c>'
        '<c r="AB6" t="b"><v>1</v></c></row>'
    )
    content = docs.build_xlsx_package(
        {"First": rows_xml, "Other": docs.sheet_xml([["X"], ["no"]])}, shared_strings
    )
    files_df = file_table(spark, File("f", "n", content))
    records_df = scan_files(files_df, Layout((XLSX,), HEADERS)).records
    expected = [(1, 4, "bold and not ", "0012.50"), (2, 6, "a\rb <", "TRUE")]
    assert_same_rows(records_df.select("record_no", "row_no", "x", "y"), expected)


def test_reads_sheet_spanning_multiple_batches(spark):
    content = docs.workbook_bytes([["X"], *([n] for n in range(25_000))])
    scan = scan_files(
        file_table(spark, File("f", "n", content)),
        Layout((XLSX,), HEADERS, numbers=("x",)),
    )
    assert values(scan.records, "x") == list(range(25_000))


def test_sheet_exceeding_buffer_limit_is_fully_read_or_rejected(monkeypatch):
    monkeypatch.setattr(workbook_rows, "BATCH_ROWS", 10)
    monkeypatch.setattr(workbook_rows, "HELD_BYTES", 1000)
    rows_xml = docs.sheet_xml([["X"], *([n] for n in range(500))])

    def read_sheet(sheet_xml: str):
        open_file = partial(
            pa.BufferReader, docs.build_xlsx_package({"Sheet1": sheet_xml})
        )
        return workbook_rows.workbook_rows(open_file, Layout((XLSX,), HEADERS))

    assert [
        int(x) for batch in read_sheet(rows_xml) for x in batch["x"].to_pylist()
    ] == list(range(500))
    with pytest.raises(FileRejectedError, match="unreadable"):
        next(read_sheet(rows_xml + '<row r="502"><c r="AAAA502"><v>1</v></c></row>'))


def test_check_exports_reports_validation_status_per_file(spark):
    valid_a = docs.export_bytes("a", {}, {})
    valid_b = docs.export_bytes("b", {})
    cases = [
        ("a", valid_a, "ok", 2),
        ("a", docs.export_bytes("a"), "ok", 0),
        ("a", b"", "empty", None),
        ("a", valid_a + b"\xff", "unreadable", None),
        ("a", valid_a + b'1,"cut sho', "unreadable", None),
        ("a", valid_a.replace(b"Recruiter", b"recruiter"), "wrong_columns", None),
        ("a", b"one line", "wrong_columns", None),
        ("b", valid_b, "ok", 1),
        ("b", b"", "empty", None),
        ("b", valid_b[:-40], "unreadable", None),
        ("b", valid_a, "unreadable", None),
        ("b", docs.build_xlsx_package({"Sheet1": "<row>"}), "unreadable", None),
        ("b", docs.workbook_bytes([["h"] * 45, ["v"], ["v"]]), "wrong_columns", None),
        ("c", docs.export_bytes("c", {}), "ok", 1),
        ("c", docs.workbook_bytes([]), "wrong_columns", None),
    ]
    files = (
        File(f"inbox/{feed}/1", "Requisit Output REC - ", content)
        for feed, content, *_ in cases
    )
    results_df = check_exports(file_table(spark, *files)).select(
        "file_id", "verdict", "record_count"
    )
    assert_same_rows(
        results_df, [(file_id, *case[2:]) for file_id, case in enumerate(cases)]
    )


def test_ledger_format_is_detected_from_content(spark):
    files_df = file_table(
        spark,
        File("f", "report1.xlsx", docs.ledger_bytes("007")),
        File("f", "report1.csv", docs.workbook_bytes([["Client Req Number"], [8]])),
        File("f", "report1 cut.csv", b"PK\x03\x04"),
    )
    scan = scan_ledgers(files_df)
    assert_same_rows(
        scan.records.select("file_format", "client_req_number", "job_name"),
        [("csv", "007", "Café"), ("xlsx", "8", None)],
    )
    assert values(scan.refused, "file_name") == ["report1 cut.csv"]
    with pytest.raises(Exception, match="cannot read report1 cut.csv"):
        scan.records_or_fail.collect()


def test_pay_bands_are_read_from_named_sheet(spark):
    main_sheet = docs.sheet_xml(
        [["MID", "SG"], [10.25, 12.0], ["n/a", "03"], [], [1, 7.5]]
    )
    files_df = file_table(
        spark,
        File(
            "bands/1",
            "with",
            docs.build_xlsx_package(
                {"Old": docs.sheet_xml([["SG"], [1]]), "Main": main_sheet}
            ),
        ),
        File("bands/1", "without", docs.build_xlsx_package({"main": main_sheet})),
    )
    scan = scan_bands(files_df)
    assert_same_rows(
        scan.records.select("row_no", "sg", "min_pay", "mid_pay"),
        [(2, "12", None, 10.25), (3, "03", None, None), (5, "7.5", None, 1)],
    )
    assert_same_rows(
        scan.refused.select("file_name", "verdict"), [("without", "no_sheet")]
    )


def test_scan_directory_rejects_malformed_json_pages(spark):
    users = [
        {"Id": "1", "Name": " Éva", "IsActive": True},
        {"Id": "x", "IsActive": "true"},
        {},
    ]
    page = json.dumps({"records": users, "done": True}, indent=1).encode()
    pages = {
        "sound": page,
        "no users": b'{"records": []}',
        "cut": page[:-1],
        "trailing": page + b"}",
        "quotes": page.replace(b'"', b"'"),
        "encoding": page.replace(b"x", b"\xff"),
        "empty": b"",
    }
    scan = scan_directory(
        file_table(spark, *(File("directory/1", *page) for page in pages.items()))
    )
    assert_same_rows(
        scan.records.select("user_id", "full_name", "is_active"),
        [(1, " Éva", True), (None, None, False), (None, None, False)],
    )
    assert values(scan.refused, "file_name") == [
        "cut",
        "empty",
        "encoding",
        "quotes",
        "trailing",
    ]


def test_scan_reviewed_reads_latest_file_for_date(spark):
    def make_review_file(name: str, key: str, modified_at: datetime = EARLIER) -> File:
        content = docs.workbook_bytes(
            [["Client Req Number", "Job Owner"], [key, "Ada"]]
        )
        return File("review/b/1", name, content, modified_at)

    files_df = file_table(
        spark,
        make_review_file("11.5.24.xlsx", "1"),
        make_review_file("1.5.24.xlsx", "2"),
        make_review_file("1.5.24 (1).xlsx", "3", LATER),
    )
    records_df = scan_reviewed(files_df, date(2024, 1, 5)).records
    assert_same_rows(
        records_df.select("client_req_number", "record_owner"), [("3", "Ada")]
    )


def test_fetch_feed_reports_empty_and_missing_files_and_overwrites_staging(
    spark, tmp_path, output
):
    def make_export_file(site: str, name: str, key: str, modified_at: datetime) -> File:
        return File(
            f"inbox/a/{site}",
            name,
            docs.export_bytes("a", {"job_req_id": key}),
            modified_at,
        )

    input_root = docs.write_input_files(
        tmp_path / "the 100% störe",
        make_export_file("s 1/deep", "Requisitions (2).csv", "1", EARLIER),
        make_export_file("s 1/deep", "Requisitions #+%20é.csv", "2", LATER),
        File("inbox/a/s 1/deep", "report1.csv", docs.ledger_bytes("9")),
        make_export_file("s2", "Requisitions.csv", "3", EARLIER),
        File("inbox/a/s2", "Requisitions (1).csv", b"", LATER),
    )
    first_fetch = fetch_feed(list_files(spark, input_root), "a", output)
    assert_same_rows(
        first_fetch.export.select("job_req_id", "modified_at"), [("2", LATER)]
    )
    assert values(first_fetch.ledger, "client_req_number") == ["9"]
    assert_same_rows(
        first_fetch.report.filter("folder = 'inbox/a/s2'").select(
            "file_role", "match_count", "verdict"
        ),
        [("feed", 2, "empty"), ("ledger", 0, "missing")],
    )
    second_fetch = fetch_feed(
        file_table(spark, make_export_file("s3", "Requisitions.csv", "4", LATER)),
        "a",
        output,
    )
    assert values(second_fetch.export, "job_req_id") == ["4"]
    assert second_fetch.reconcilable.isEmpty()


def test_file_role_supports_multiple_name_patterns(spark, output):
    files_df = file_table(
        spark,
        File(
            "inbox/a/1",
            "Requisitions.csv",
            docs.export_bytes("a", {"job_req_id": "1"}),
            EARLIER,
        ),
        File(
            "inbox/a/1",
            "Openings.csv",
            docs.export_bytes("a", {"job_req_id": "2"}),
            LATER,
        ),
        File("inbox/a/1", "Loaded Jobs.csv", docs.ledger_bytes("9")),
    )
    patterns = FileNamePatterns(("Requisit", "Openings"), ("report1", "Loaded Jobs"))
    assert values(
        fetch_feed(files_df, "a", output, patterns).reconcilable, "job_req_id"
    ) == ["2"]


def test_rejects_file_modified_after_listing(spark, tmp_path):
    ledger = File("f", "report1.csv", docs.ledger_bytes("1"), EARLIER)
    files_df = list_files(spark, docs.write_input_files(tmp_path, ledger))
    docs.write_input_files(
        tmp_path, ledger._replace(file_bytes=docs.ledger_bytes("2"), modified_at=LATER)
    )
    assert values(scan_ledgers(files_df).files, "verdict") == ["changed"]


def test_scan_csv_reads_latin_1_encoding(spark, tmp_path):
    (tmp_path / "ledger.csv").write_bytes(docs.ledger_bytes("007"))
    schema = StructType.fromDDL("`Job Name` string, `Client Req Number` string")
    assert_same_rows(scan_csv(spark, str(tmp_path), schema, LATIN_1), [("Café", "007")])


def test_query_temp_view_binds_parameters_and_replaces_view(spark):
    query = "SELECT name FROM staff WHERE name = :name"
    sql_injection = "x' OR 'a' = 'a"
    result_df = query_temp_view(
        single_column_table(spark, "name string", ["Ada"]),
        "staff",
        query,
        {"name": sql_injection},
    )
    assert result_df.isEmpty()
    result_df = query_temp_view(
        single_column_table(spark, "name string", [sql_injection]),
        "staff",
        query,
        {"name": sql_injection},
    )
    assert values(result_df, "name") == [sql_injection]
