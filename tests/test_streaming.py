"""Streaming tests for late data, duplicates, input split across batches, and crash recovery."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reqsync.settings import FileNamePatterns
from reqsync.streaming.drops import FileDropIngestionJob, ExportFileIngestionJob
from reqsync.streaming.intake import ContactIngestionJob, RequisitionIngestionJob
from reqsync.streaming.monitors import (
    CurrentRequisitionsMonitor,
    ExportCountsMonitor,
    LatestBatchesMonitor,
)
from reqsync.streaming.replay import replay, split_by_arrival
from tests import documents as docs
from tests import tables
from tests.documents import File
from tests.support import assert_same_rows, values
from tests.tables import MONDAY, TUESDAY, WEDNESDAY, feed, reviewed


def run_with_crashes(job, *input_dfs):
    """Run the job, failing each micro-batch between its write and checkpoint, then retrying it."""
    original_write = job.write

    def write_and_crash(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise InterruptedError

    for input_df in input_dfs:
        input_df.write.mode("append").parquet(f"{job.output}/inbox")
        stream_df = job.read_inbox(f"{job.output}/inbox")
        job.write = write_and_crash
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job.catch_up(stream_df)
        job.write = original_write
        job.catch_up(stream_df)
    return job.read()


def test_requisition_ingestion_deduplicates_and_reloads_ledger(spark, output):
    loaded_keys = []
    job = RequisitionIngestionJob(
        spark, output, lambda: tables.ledger(spark, *loaded_keys)
    )
    run_with_crashes(job, feed(spark, "a", {"job_req_id": "1"}, {"job_req_id": "TBD"}))
    loaded_keys.append("2")
    next_batch_df = feed(
        spark, "a", *({"job_req_id": key, "external_title": "Cook"} for key in "123")
    )
    assert values(run_with_crashes(job, next_batch_df), "job_name") == [
        "Clerk - 1",
        "Cook - 3",
    ]
    assert values(spark.read.parquet(f"{output}/rejects"), "job_req_id") == ["TBD"]


def test_contacts_are_created_exactly_once(spark, output):
    contacts_df = run_with_crashes(
        ContactIngestionJob(spark, output, tables.contacts(spark, "Hal Moor")),
        reviewed(spark, {"hiring_manager": "Eve Lund"}, {"hiring_manager": "hal moor"}),
        reviewed(
            spark, {"hiring_manager": "EVE LUND"}, {"feed": "c", "contact": "Jo Pike"}
        ),
    )
    assert values(contacts_df, "full_name") == ["Eve Lund", "Jo Pike"]
    assert len({1, *values(contacts_df, "contact_id")}) == 3


def test_export_files_are_staged_exactly_once(spark, output):
    files_df = docs.file_table(
        spark,
        File(
            "inbox/a/1",
            "Requisitions.csv",
            docs.export_bytes("a", {"job_req_id": "1"}, {}),
        ),
        File("inbox/a/2", "Requisitions.csv", b""),
        File(
            "inbox/a/1",
            "Requisitions (1).csv",
            docs.export_bytes("a", {"job_req_id": "1"}),
        ),
        File("inbox/a/3", "notes.txt", b"notes"),
    )
    job = ExportFileIngestionJob(spark, output)
    totals_df = run_with_crashes(
        job, files_df.filter("file_id < 2"), files_df.filter("file_id >= 2")
    )
    assert_same_rows(totals_df, [("inbox/a/1", 2, 0, 3, 1), ("inbox/a/2", 1, 1, 0, 0)])
    assert values(job.staged().records, "file_id") == [0, 0, 2]
    assert values(job.staged().refused, "verdict") == ["empty"]


def export(day: int, *keys: str, site: str = "1") -> File:
    rows = ({"job_req_id": key, "external_title": f"Day {day}"} for key in keys)
    content = docs.export_bytes("a", *rows) if keys else b""
    return File(f"inbox/a/{site}", "Requisitions.csv", content, datetime(2024, 11, day))


def ledger_file(day: int, *keys: str, name: str = "report1.csv") -> File:
    return File("inbox/a/9", name, docs.ledger_bytes(*keys), datetime(2024, 11, day))


def test_watch_counts_empty_and_modified_exports_once_each(spark, tmp_path, output):
    job = ExportFileIngestionJob(spark, output)
    first_export = export(4, "1", site="site 1")
    file_batches = (
        [first_export],
        [first_export],
        [export(3, "1", "2", site="site 1"), export(5, site="2")],
    )
    for files in file_batches:
        job.watch(docs.write_input_files(tmp_path / "the store", *files))
    assert_same_rows(
        job.read(), [("inbox/a/site 1", 2, 0, 3, 2), ("inbox/a/2", 1, 1, 0, 0)]
    )


def test_export_keys_are_excluded_only_by_ledgers_at_or_before_export_time(
    spark, output
):
    files_df = docs.file_table(
        spark,
        export(4, "1", "2", "3", "9", "TBD"),
        ledger_file(4, "2"),
        ledger_file(5, "3", "4"),
        export(6, "1", "4", "5"),
        export(7, "5"),
        export(8),
    )
    job = FileDropIngestionJob(spark, output, lambda: tables.ledger(spark, "9"))
    jobs_df = run_with_crashes(
        job, files_df.filter("file_id < 3"), files_df.filter("file_id >= 3")
    )
    assert values(jobs_df, "job_name") == ["Day 4 - 1", "Day 4 - 3", "Day 6 - 5"]
    assert values(spark.read.parquet(f"{output}/rejects"), "job_req_id") == ["TBD"]
    assert values(job.staged().refused, "verdict") == ["empty"]


def test_ingests_new_requisitions_from_watched_folder(spark, tmp_path, output):
    patterns = FileNamePatterns(ledger=("report1", "Loaded Jobs"))
    job = FileDropIngestionJob(spark, output, lambda: tables.ledger(spark), patterns)
    file_batches = [export(4, "1", "2"), ledger_file(3, "2", name="Loaded Jobs.csv")], [
        export(5, *"123")
    ]
    for files in file_batches:
        job.watch(docs.write_input_files(tmp_path / "store", *files))
    assert values(job.read(), "job_name") == ["Day 4 - 1", "Day 5 - 3"]


def test_state_partition_count_is_scoped_to_job(spark, output):
    job = ExportCountsMonitor(spark, output, state_partitions=3)
    assert replay(feed(spark, "b", {}), "received_at", job, 1).count() == 1
    assert len(list(Path(output, "progress/state/0").glob("[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_rows_update_daily_totals(spark, output):
    late_df = feed(
        spark, "b", {"received_at": datetime(2024, 11, 30), "current_state": None}
    )
    totals_df = run_with_crashes(
        ExportCountsMonitor(spark, output), feed(spark, "b", {}, {}), late_df
    )
    assert_same_rows(totals_df.drop("last_received_at"), [(MONDAY, None, 3, 2, 1)])


def test_older_revision_does_not_overwrite_newer_revision(spark, output):
    latest_df = run_with_crashes(
        LatestBatchesMonitor(spark, output, row_cap=1),
        reviewed(
            spark,
            {"revision": 2},
            {"batch_id": 2, "revision": 2},
            *[{"batch_id": 3}] * 2,
        ),
        reviewed(
            spark,
            {"revision": 2, "record_owner": " "},
            *[{"batch_id": 2}] * 2,
            {"batch_id": 3, "revision": 2},
        ),
    )
    assert_same_rows(
        latest_df.select(
            "batch_id", "revision", "row_count", "ownerless_rows", "over_cap"
        ),
        [(1, 2, 2, 1, True), (2, 2, 1, 0, False), (3, 2, 1, 0, False)],
    )


def test_candidates_are_deduplicated_and_late_rows_do_not_reopen_requisition(
    spark, output
):
    def make_application(candidate_id, export_date, title="R1 Clerk (Open)"):
        return {
            "job_requisition_id": "R1",
            "candidate_id": candidate_id,
            "export_date": export_date,
            "job_requisition": title,
        }

    current_df = run_with_crashes(
        CurrentRequisitionsMonitor(spark, output),
        feed(
            spark,
            "c",
            make_application("x", TUESDAY, None),
            make_application(None, TUESDAY, None),
            {},
        ),
        feed(spark, "c", make_application("x", MONDAY), make_application("y", MONDAY)),
    )
    assert_same_rows(current_df, [("R1", MONDAY, TUESDAY, False, 4, 2)])


def test_split_by_arrival_returns_all_rows_in_arrival_order(spark):
    days = [MONDAY, MONDAY, TUESDAY, WEDNESDAY]
    archive_df = feed(spark, "a", *({"export_date": day} for day in days))
    batch_dates = [
        values(batch_df, "export_date")
        for batch_df in split_by_arrival(archive_df, "received_at")
    ]
    assert batch_dates == [[MONDAY, MONDAY], [TUESDAY], [WEDNESDAY]]
