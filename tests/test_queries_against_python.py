"""Check queries that have no SQL equivalent against plain Python on the sample tables."""

import csv
import json
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime, timedelta
from zipfile import BadZipFile

import pyarrow as pa
import pytest

from reqsync.layouts import EXPORTS, FEED_A_HEADERS, REVIEW_CELLS
from reqsync.queries import expected_sql
from reqsync.queries.catalog import QUERIES
from reqsync.sources.tables import read_table
from tests.documents import NumberCell, read_csv_bytes, read_workbook_bytes
from tests.support import assert_same_rows, connect_duckdb

EXPORT_NAMES = {"a": "Requisit", "b": "Output", "c": "REC - "}
CORRUPT_FILE_ERRORS = (BadZipFile, UnicodeDecodeError, csv.Error)
HEADERS_A = [header for (header,) in FEED_A_HEADERS.values()]


def collect_files_oldest_first(spark, data_dir: str, table_name: str) -> list:
    rows = read_table(spark, data_dir, table_name).collect()
    return sorted(
        rows, key=lambda file: (file.modified_at, file.file_name, file.file_id)
    )


@pytest.fixture(scope="module")
def files(spark, data_root):
    return collect_files_oldest_first(spark, f"{data_root}/sf0.01", "drop_files")


@pytest.fixture(scope="module")
def annex(spark, data_dir):
    return collect_files_oldest_first(spark, data_dir, "annex_files")


@pytest.fixture
def query(spark, data_root):
    """Runs a query over `files`. The copy of the tables with odd rows has the same files."""
    return lambda name: QUERIES[name](spark, f"{data_root}/sf0.01")


def filter_files_by_name(files, folder: str, substring: str = "") -> list:
    return [
        file
        for file in files
        if file.folder.startswith(folder) and substring in file.file_name
    ]


def exports(files, feed: str) -> list:
    return filter_files_by_name(files, f"inbox/{feed}/", EXPORT_NAMES[feed])


def newest(files) -> dict:
    return {file.folder: file for file in files}


def records(file, skip_rows: int = 0, encoding: str = "utf-8-sig") -> list[dict]:
    if file.file_bytes.startswith(b"PK\x03\x04"):
        rows = list(read_workbook_bytes(file.file_bytes).values())
    else:
        rows = [
            row for row in read_csv_bytes(file.file_bytes, encoding)[skip_rows:] if row
        ]
    return [
        defaultdict(lambda: None, ((h, c) for h, c in zip(rows[0], row) if c))
        for row in rows[1:]
    ]


def read_records_or_empty(file, *options) -> list[dict]:
    with suppress(*CORRUPT_FILE_ERRORS):
        return records(file, *options)
    return []


def read_export(file, feed: str) -> tuple[str, list[dict]]:
    """Return the file's validation status and its records (empty unless the status is `ok`)."""
    layout = EXPORTS[feed]
    if not file.file_bytes:
        return "empty", []
    if feed == "a":
        has_required_headers = set(HEADERS_A) <= set(read_csv_bytes(file.file_bytes)[2])
        return (
            ("ok", records(file, 2)) if has_required_headers else ("wrong_columns", [])
        )
    try:
        sheet = read_workbook_bytes(file.file_bytes)
    except BadZipFile:
        return "unreadable", []
    header_row = layout.banner_rows + 1
    if len(sheet[header_row]) != len(layout.positions):
        return "wrong_columns", []
    rows = [(row_no, row) for row_no, row in sheet.items() if row_no > header_row]
    return "ok", [
        dict(zip(layout.positions, row), row_no=row_no) for row_no, row in rows
    ]


def number(key: str | None) -> int | None:
    return int(key) if re.fullmatch("[0-9]{1,18}", key or "") else None


@pytest.mark.parametrize("feed", ["b", "c"])
def test_fetch_feed_reads_latest_workbook_per_inbox(query, files, feed):
    result_df = query(f"fetch_feed_{feed}")
    expected = []
    for file in newest(exports(files, feed)).values():
        for record in read_export(file, feed)[1]:
            if isinstance(serial_date := record.pop("creation_date", None), NumberCell):
                seconds = round(float(serial_date) * 86400)
                record["creation_date"] = datetime(1899, 12, 30) + timedelta(
                    seconds=seconds
                )
            expected.append(
                [(file.asDict() | record).get(name) for name in result_df.columns]
            )
    assert_same_rows(result_df, expected)


def test_stream_inbox_files(query, files):
    contents_by_folder = defaultdict(list)
    for file in exports(files, "a"):
        contents_by_folder[file.folder].append(
            records(file, 2) if file.file_bytes else None
        )
    expected = []
    for folder, contents in contents_by_folder.items():
        rows = [record for content in contents for record in content or ()]
        keys = {
            row["Job Req ID"] for row in rows if row["Requisition Status"] == "Open"
        } - {None}
        expected.append(
            (folder, len(contents), contents.count(None), len(rows), len(keys))
        )
    assert_same_rows(query("stream_inbox_files"), expected)


def get_latest_reviews(files) -> dict:
    latest_reviews = {}
    for file in filter_files_by_name(files, "review/"):
        if match := re.search(r"\d{8}|\d+\.\d+\.\d+", file.file_name):
            day = datetime.strptime(
                match[0], "%m.%d.%y" if "." in match[0] else "%Y%m%d"
            ).date()
            latest_reviews[file.folder, day] = file
    return latest_reviews


def query_expected_jobs(connection) -> list[dict]:
    """Return the jobs produced by the reference SQL for the three feed loads."""
    return [
        job | {"feed": feed, "req_key": str(job["req_number"])}
        for feed in "abc"
        for job in pa.table(
            connection.sql(expected_sql()[f"load_feed_{feed}"])
        ).to_pylist()
    ]


def test_load_feeds_concurrently(spark, data_dir):
    jobs_cte = expected_sql()["load_past_failing_inserts"].rpartition(
        "SELECT feed, req_key"
    )[0]
    manager_expr = "lower(if(feed = 'c', contact, hiring_manager))"
    with connect_duckdb(data_dir) as connection:
        job_counts = Counter(
            connection.sql(
                f"{jobs_cte} SELECT {manager_expr}, feed FROM jobs"
            ).fetchall()
        )
        contacts = connection.sql(
            "SELECT lower(full_name), contact_id FROM crm_contacts"
        ).fetchall()
    existing_ids = dict(sorted(contacts, reverse=True))
    result = QUERIES["load_feeds_concurrently"](spark, data_dir).collect()
    assert sorted(row.name_key for row in result) == sorted(
        {name for name, _ in job_counts} - {None}
    )
    for name, outcome, existing_id, *feed_counts, added, linked, contact_id in result:
        can_create = re.match("[^ ]+ [^ ]", name)
        assert outcome == (
            "found" if name in existing_ids else "created" if can_create else "failed"
        )
        assert existing_id == existing_ids.get(name) and feed_counts == [
            job_counts[name, f] for f in "abc"
        ]
        assert (added, linked) == (outcome == "created", outcome != "failed")
        assert contact_id == existing_id or outcome == "created"
    new_ids = [row.contact_id for row in result if row.outcome == "created"]
    assert 0 < len(new_ids) == len(set(new_ids) - {None, *(id for _, id in contacts)})


def test_stream_drops_to_new_jobs(spark, data_dir, files, annex):
    ledger = read_table(spark, data_dir, "job_ledger").collect()
    seen_keys = {None, *(number(job.client_req_number) for job in ledger)}
    expected = []

    def get_arrival_sort_key(file) -> tuple:
        return file.modified_at, "Requisit" in file.file_name, file.file_id

    for file in sorted(
        filter_files_by_name(files + annex, "inbox/a/"), key=get_arrival_sort_key
    ):
        if re.search("report1|Loaded Jobs", file.file_name):
            jobs = read_records_or_empty(file, 0, "latin-1")
            seen_keys |= {number(job["Client Req Number"]) for job in jobs}
        elif "Requisit" in file.file_name and read_records_or_empty(file, 2):
            for record in read_export(file, "a")[1]:
                key = number(record["Job Req ID"])
                title = record["External Title"]
                if record["Requisition Status"] == "Open" and key not in seen_keys:
                    seen_keys.add(key)
                    job_name = title and f"{title} - {key}"
                    expected.append(
                        (key, file.folder, file.file_id, job_name, record["Recruiter"])
                    )
    assert_same_rows(QUERIES["stream_drops_to_new_jobs"](spark, data_dir), expected)


def test_feed_b_job_comparison_matches_reference_sql(spark, data_dir):
    fields = ("job_owner", "coach", "pay_grade", "salary_low", "salary_high")
    job_outputs = []
    with connect_duckdb(data_dir) as connection:
        for name in ("prepare_feed_b", "prepare_retired_feed_b"):
            job_outputs.append(defaultdict(list))
            for row in pa.table(connection.sql(expected_sql()[name])).to_pylist():
                field_values = {
                    f: None if row[f] is None else str(row[f]) for f in fields
                }
                job_outputs[-1][row["export_date"], row["req_number"]].append(
                    field_values
                )
    current, retired = map(dict, job_outputs)
    result = QUERIES["compare_current_with_retired"](spark, data_dir).collect()
    unmatched_keys = {
        "only_current": current.keys() - retired,
        "only_retired": retired.keys() - current,
    }
    for diff_type, keys in unmatched_keys.items():
        assert sorted(
            row[:2] for row in result if row.difference == diff_type
        ) == sorted(keys)
    one_to_one_keys = {
        key for key in current.keys() & retired if len(current[key] + retired[key]) == 2
    }
    pairs = [
        (key, f, current[key][0][f], retired[key][0][f])
        for key in one_to_one_keys
        for f in fields
    ]
    assert_same_rows(
        (
            row
            for row in result
            if row[:2] in one_to_one_keys and row.field_name in fields
        ),
        [
            (*key, "differs", field, new, old)
            for key, field, new, old in pairs
            if new != old
        ],
    )


def test_contact_creation_in_batch_and_streaming_modes(spark, data_dir):
    reviewed_rows = read_table(spark, data_dir, "reviewed_rows").collect()
    managers = [
        row.contact if row.feed == "c" else row.hiring_manager for row in reviewed_rows
    ]
    contacts = sorted(
        read_table(spark, data_dir, "crm_contacts")
        .select("contact_id", "full_name")
        .collect()
    )
    existing_ids = {name.lower(): contact_id for contact_id, name in reversed(contacts)}
    expected = []
    for name, count in Counter(
        name.lower() for name in managers if name is not None
    ).items():
        first, last, *_ = (name + " ").split(" ")
        outcome = (
            "found"
            if name in existing_ids
            else "created" if first and last else "failed"
        )
        name_parts = (first, last) if outcome == "created" else (None, None)
        expected.append((name, count, outcome, existing_ids.get(name), *name_parts))
    batch_df = QUERIES["get_or_create_contacts"](spark, data_dir)
    stream_df = QUERIES["stream_create_contacts"](spark, data_dir)
    assert_same_rows(batch_df.drop("contact_id"), expected)
    expected_created = [(row[0], *row[4:]) for row in expected if row[2] == "created"]
    assert_same_rows(stream_df.drop("contact_id"), expected_created)
    for result_df in (batch_df.filter("outcome = 'created'"), stream_df):
        new_ids = (
            {row.contact_id for row in result_df.collect()}
            - dict(contacts).keys()
            - {None}
        )
        assert len(new_ids) == len(expected_created)


def test_deliver_job_payloads(spark, data_dir):
    rows = read_table(spark, data_dir, "reviewed_rows").collect()
    latest_revisions = dict(sorted((row.batch_id, row.revision) for row in rows))
    constants = {
        "account_id": "ACCOUNT_B",
        "agreement_id": "AGREEMENT_B",
        "account_manager_id": "MANAGER_B",
        "primary_secondary": "Primary",
    }
    expected = []
    for row in (
        row
        for row in rows
        if row.feed == "b" and row.revision == latest_revisions[row.batch_id]
    ):
        is_pool = row.record_type == "Pipeline"
        omitted = (
            ("contact", "job_family", "flsa") if is_pool else ("contact", "job_family")
        )
        payload = {
            field: row[field] for field in REVIEW_CELLS if field not in omitted
        } | constants
        expected.append(
            (
                row.batch_id,
                row.client_req_number,
                "pool" if is_pool else "standard",
                frozenset(payload.items()),
                22 - is_pool,
                list(payload.values()).count(None),
                None not in (row.client_req_number, row.job_name),
            )
        )
    result = QUERIES["deliver_job_payloads"](spark, data_dir).collect()
    parsed = [
        (*row[:3], frozenset(json.loads(row.payload).items()), *row[4:])
        for row in result
    ]
    assert_same_rows(parsed, expected)


def test_daily_run_report_matches_inbox_contents(query, files):
    report = {row.job: row for row in query("daily_run_all_feeds").collect()}
    for feed in "abc":
        inboxes = {
            file.folder for file in filter_files_by_name(files, f"inbox/{feed}/")
        }
        ledgers = newest(filter_files_by_name(files, f"inbox/{feed}/", "report1"))
        parsed = {
            f: read_export(file, feed)
            for f, file in newest(exports(files, feed)).items()
        }
        unusable_count = (
            2 * len(inboxes)
            - len(ledgers)
            - [status for status, _ in parsed.values()].count("ok")
        )
        rows = [row for folder in parsed.keys() & ledgers for row in parsed[folder][1]]
        summary = report[feed]
        assert (summary.inboxes, summary.rows_read) == (len(inboxes), len(rows))
        assert (summary.status, summary.unusable_files) == ("partial", unusable_count)
        assert (
            summary.batch_rows
            == summary.loaded_rows + summary.skipped_rows + summary.failed_rows
        )
        if feed == "a":
            jobs = [
                job for file in ledgers.values() for job in records(file, 0, "latin-1")
            ]
            ledger_keys = {number(job["Client Req Number"]) for job in jobs} - {None}
            open_keys = [
                row["Job Req ID"] for row in rows if row["Requisition Status"] == "Open"
            ]
            new_keys = [key for key in map(number, open_keys) if key not in ledger_keys]
            assert summary.batch_rows + summary.rejected_rows == len(new_keys)
    assert (report["b0"].rows_read, report["b0"].loaded_rows) == (
        report["b"].rows_read,
        0,
    )
    # Feed C loads no rows because the sample ledger files contain all of its open requisitions.
    assert [report[job].loaded_rows > 0 for job in "abc"] == [True, True, False]
