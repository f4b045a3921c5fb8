"""Tests for CRM loads and the daily cycle. All malformed files are synthetic."""

import json
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reqsync.plans.cycle import DailyCycle
from reqsync.plans.load import (
    BulkLoad,
    Crm,
    prepare_load_lines,
    load_feed,
    load_feeds,
    load_saved_files,
    plan_load,
)
from reqsync.plans.publish import read_review_files
from reqsync.plans.state import RequisitionState
from reqsync.queries import load as load_queries
from reqsync.settings import CrmAccount
from reqsync.sinks import loader
from reqsync.sinks.delivery import OutageError, SendPolicy
from reqsync.sinks.folder_writer import FolderWriter, read_delivered
from reqsync.sinks.journal import Journal
from reqsync.sinks.tables import overwrite_date_partitions
from reqsync.sources.tables import read_tables
from tests import documents as docs
from tests import tables
from tests.documents import File
from tests.support import assert_same_rows, with_read_counter, values
from tests.tables import MONDAY, TUESDAY, WEDNESDAY, feed, ledger, reviewed

ACCOUNT = CrmAccount(
    "ACC", "AGR", "MGR", "RT_1", 2, {"RPO": "RT_1", "Pipeline": "RT_2"}
)


def line(key: str | None, **fields) -> dict:
    return {"client_req_number": key, **fields}


def stop(*_):
    raise InterruptedError


@pytest.fixture
def crm(spark, output):
    return Crm(
        ledger(spark, "009"),
        tables.users(spark),
        tables.contacts(spark, "Hal Moor"),
        output,
    )


def test_load_accounts_for_every_row_and_is_idempotent(spark, crm):
    df = reviewed(
        spark,
        *[line("1", hiring_manager="Eve Lund", salary_high="79,250.9")] * 3,
        line("2", hiring_manager="HAL MOOR"),
        line("3"),
        line("03"),
        line("4", job_name=None),
        line("5", record_owner="Zed Fox", hiring_manager="Not Created"),
        line("9"),
        line(None),
    )
    result = load_feed("a", df, crm, ACCOUNT)
    (new_id,) = values(crm.contact_book.created(), "contact_id")
    assert len(result.jobs.columns) == 15
    assert_same_rows(
        result.jobs.select(
            "req_number",
            "owner_id",
            "contact_id",
            "salary_high",
            "account_id",
            "coach_id",
        ),
        [(1, 1, new_id, 79250, "ACC", 2), (2, 1, 1, None, "ACC", 2)],
    )
    assert dict(result.counts.collect()) == {
        "loaded": 2,
        "copy": 2,
        "conflict": 2,
        "no_name": 1,
        "no_owner": 1,
        "known": 1,
        "no_key": 1,
    }
    rerun = load_feed("a", df, crm, ACCOUNT)
    assert (rerun.jobs.count(), crm.contact_book.created().count()) == (2, 1)
    assert values(rerun.rejects, "reason") == [
        "conflict",
        "conflict",
        "no_key",
        "no_name",
        "no_owner",
    ]
    assert dict(rerun.counts.collect())["known"] == 5


def test_feed_b_loads_both_record_types_for_one_run_date(spark, crm):
    df = reviewed(
        spark,
        line(
            "1.0",
            feed="b",
            record_type="RPO",
            coach="Reed, Zed",
            budgeted_start_date="3/5/24",
        ),
        line("2", feed="b", record_type="Pipeline", flsa="Exempt", project="North"),
        line("3", feed="b", run_date=TUESDAY),
    )
    jobs = load_feed("b", df, crm, ACCOUNT, MONDAY).jobs
    assert len(jobs.columns) == 22
    assert_same_rows(
        jobs.select(
            "req_number",
            "coach_id",
            "budgeted_start_date",
            "project",
            "flsa",
            "record_type_id",
        ),
        [
            (1, 2, date(2024, 3, 5), " ", "Non-Exempt", "RT_1"),
            (2, None, date(1901, 1, 1), "North", None, "RT_2"),
        ],
    )


def test_rerun_links_contacts_created_by_interrupted_load(spark, crm, monkeypatch):
    df = reviewed(
        spark, line("R1", feed="c", contact="Eve Lund", salary_high="41,600.5")
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(loader, "load_records", stop)
        load_feed("c", df, crm, ACCOUNT)
    jobs = load_feed("c", df, crm, ACCOUNT).jobs
    (new_id,) = values(crm.contact_book.created(), "contact_id")
    assert len(jobs.columns) == 17
    assert_same_rows(
        jobs.select("req_number", "contact_id", "salary_high"),
        [("R1", new_id, 41600.5)],
    )


def test_multi_feed_load_adds_no_batch_or_contact_scans(spark, crm):
    managers = {"hiring_manager": "Eve Lund", "contact": "EVE LUND"}
    df = reviewed(spark, *(line("1", feed=name, **managers) for name in "abc"))
    read_counts = {}
    for feeds in ("a", "abc"):
        batches, batch_reads = with_read_counter(df)
        contacts, contact_reads = with_read_counter(crm.contacts)
        instrumented_crm = replace(crm, contacts=contacts, root=f"{crm.root}/{feeds}")
        results = load_feeds(dict.fromkeys(feeds, ACCOUNT), batches, instrumented_crm)
        read_counts[feeds] = (batch_reads.value, contact_reads.value)
        (new_id,) = values(instrumented_crm.contact_book.created(), "contact_id")
        assert all(
            values(result.jobs, "contact_id") == [new_id] for result in results.values()
        )
    assert read_counts["abc"] == read_counts["a"]


def test_multi_feed_load_matches_single_feed_loads_on_edge_cases(spark, crm):
    cases = [
        line(None),
        line(""),
        line("9"),
        line("2"),
        line("2", flsa=""),
        line("3", job_name=None),
        line("4", record_owner=None),
        line("5", hiring_manager="", contact="Eve"),
        *[line("1", hiring_manager="Hal Moor")] * 2,
    ]
    df = reviewed(
        spark,
        *(row | {"feed": name} for row in cases for name in ("a", "c", "z", None)),
    )
    crm = replace(crm, ledger=ledger(spark, "009", "009", "9.0", None))
    results = load_feeds(dict.fromkeys("abc", ACCOUNT), df, crm)
    for name, result in results.items():
        expected = load_feed(name, df, replace(crm, root=f"{crm.root}/{name}"), ACCOUNT)
        for attr in ("jobs", "rejects", "counts"):
            assert getattr(result, attr).dtypes == getattr(expected, attr).dtypes
            assert_same_rows(getattr(result, attr), getattr(expected, attr))
    assert [result.jobs.count() for result in results.values()] == [2, 0, 4]
    assert dict(results["a"].counts.collect()) == {
        "loaded": 2,
        "copy": 1,
        "conflict": 2,
        "no_name": 1,
        "no_owner": 1,
        "known": 1,
        "no_key": 2,
    }


@pytest.mark.parametrize("feeds", ["", "bc"])
def test_empty_feeds_load_nothing(spark, crm, feeds):
    results = load_feeds(dict.fromkeys(feeds, ACCOUNT), reviewed(spark, line("1")), crm)
    counts = {
        name: (result.jobs.count(), result.failed_rows)
        for name, result in results.items()
    }
    assert counts == dict.fromkeys(feeds, (0, 0))


def test_rerun_on_prepared_lines_skips_already_loaded_keys(spark, crm):
    df = reviewed(spark, line("1"), line("1"), line("2", job_name=None), line(None))
    lines = prepare_load_lines(df, ["a", "b"], crm)
    for expected_counts in ({"loaded": 1, "copy": 1}, {"known": 2}):
        result = load_feeds({"a": ACCOUNT}, lines, crm)["a"]
        assert dict(result.counts.collect()) == expected_counts | {
            "no_name": 1,
            "no_key": 1,
        }
        assert values(result.jobs, "req_number") == [1]
    with pytest.raises(ValueError, match="no run date"):
        load_feeds({"a": ACCOUNT}, lines, crm, [MONDAY])


def test_resumed_send_does_not_rescan_batches(spark, crm, monkeypatch):
    df = reviewed(spark, line("1"), line("1"), line("2", feed="b"), line(None))
    batches, batch_reads = with_read_counter(df)
    monkeypatch.setattr(load_queries, "_batches_and_crm", lambda *_: (batches, crm))
    sent_df = load_queries.send_resolved_jobs(spark, "tables")
    assert_same_rows(
        sent_df.select("feed", "req_key", "outcome", "stored_records"),
        [("a", "1", "sent", 1), ("b", "2", "sent", 1)],
    )
    assert batch_reads.value == df.count()


SAVED_HEADER = ["Client Req Number", "Job Name", "Job Owner", "Budgeted Start Date"]
MIXED_TYPE_ROWS = [
    [1, "Clerk", "Ada Vale", datetime(2024, 12, 2, 23)],
    [2, "Cook", "Ada Vale", "3/5/24"],
]


def test_loads_review_files_saved_as_xlsx_or_latin1_csv(spark, tmp_path, crm):
    latin1_csv = docs.csv_bytes([SAVED_HEADER, [3, "Café", "Ada Vale"]], "latin-1")
    published_dir = docs.write_input_files(
        tmp_path / "published",
        File(
            "review",
            "Batch B - 11.4.24.xlsx",
            docs.workbook_bytes([SAVED_HEADER, *MIXED_TYPE_ROWS]),
        ),
        File("review/feed=a/stamp=20241104", "part-0.csv", latin1_csv),
    )
    batches = {name: read_review_files(spark, name, published_dir) for name in "ab"}
    jobs = {name: load_feed(name, batches[name], crm, ACCOUNT).jobs for name in batches}
    assert values(jobs["a"], "job_name") == ["Café"]
    assert values(jobs["b"], "budgeted_start_date") == [
        date(2024, 3, 5),
        date(2024, 12, 2),
    ]


def test_unreadable_files_do_not_block_load_and_rejects_include_source_file(spark, crm):
    rows = [SAVED_HEADER, [1, "Café", "Ada Vale"], [2, "Cook", "Zed Fox"]]
    files = docs.file_table(
        spark,
        File("review/a/1", "20241104.csv", docs.csv_bytes(rows, "utf-8-sig")),
        File("review/a/2", "20241104 (1).csv", docs.csv_bytes(rows, "latin-1")),
        File("review/a/3", "20241104 (2).csv", docs.csv_bytes(rows) + b'3,"cut sho'),
    )
    for expected_counts in (
        {"loaded": 1, "copy": 1, "no_owner": 2},
        {"known": 2, "no_owner": 2},
    ):
        results, rejected_files = load_saved_files({"a": ACCOUNT}, files, crm)
        assert dict(results["a"].counts.collect()) == expected_counts
        assert values(results["a"].jobs, "job_name") == ["Café"]
        assert values(results["a"].rejects, "file_name") == [
            "20241104 (1).csv",
            "20241104.csv",
        ]
        assert values(rejected_files, "file_name") == ["20241104 (2).csv"]


def test_resumed_load_delivers_jobs_once_and_records_writer_rejects(
    spark, tmp_path, crm
):
    df = reviewed(
        spark,
        *[line("1", feed="b", job_name="Far too long")] * 2,
        line("2", feed="b", record_type="Pipeline"),
        *(line(str(key), feed="b", hiring_manager="Eve Lund") for key in range(9, 40)),
    )
    writer = FolderWriter(f"file:{tmp_path}/sent", max_lengths={"job_name": 5})
    subset_df = df.filter("client_req_number < '3'")
    plan_load("b", subset_df, crm, ACCOUNT).begin().send(
        writer, SendPolicy(connections=3)
    )
    result = load_feed("b", df, crm, ACCOUNT, writer=writer)
    assert dict(result.counts.collect()) == {"loaded": 31, "known": 1, "refused": 2}
    assert_same_rows(
        result.rejects.select("req_number", "reason", "message"),
        [(1, "refused", "job_name has over 5 characters")],
    )
    sent_df = read_delivered(
        spark, writer.folder, "req_number long, owner_id long, contact_id long"
    )
    assert_same_rows(
        sent_df.drop("delivery_key"), result.jobs.select(*sent_df.columns[1:])
    )
    lines = [
        text for path in (tmp_path / "sent").glob("*/part-*") for text in path.open()
    ]
    assert sorted(len(json.loads(text)["record"]) for text in lines) == [21] + [22] * 30


def test_outage_writes_no_rejects_and_rerun_sends_remaining_jobs(spark, tmp_path, crm):
    df = reviewed(
        spark, *(line(str(key), job_name=f"Job {key}") for key in range(10, 30))
    )
    insert_log = tmp_path / "inserted"
    insert_log.touch()

    def insert_batch(fail_after: int, payloads):
        """Simulate a CRM client that inserts each batch atomically."""
        names = [json.loads(payload)["job_name"] for _, payload in payloads]
        if insert_log.read_text().count("\n") >= fail_after:
            raise ConnectionError("no route")
        if "Job 17" in names:
            raise ValueError("a field is malformed")
        insert_log.write_text(
            insert_log.read_text() + "".join(f"{name}\n" for name in names)
        )
        return [None] * len(names)

    policy = SendPolicy(first_pause=0, call_size=4, connections=1)
    with pytest.raises(OutageError, match="no route"):
        load_feed("a", df, crm, ACCOUNT, writer=partial(insert_batch, 6), policy=policy)
    assert 6 <= spark.read.parquet(f"{crm.root}/jobs_a").count() < 10
    assert not Path(crm.root, "loads/a/all/rejects").exists()
    result = load_feed(
        "a", df, crm, ACCOUNT, writer=partial(insert_batch, 99), policy=policy
    )
    expected = [f"Job {key}" for key in range(10, 30) if key != 17]
    assert (
        sorted(insert_log.read_text().splitlines())
        == values(result.jobs, "job_name")
        == expected
    )
    assert_same_rows(
        result.rejects.select("job_name", "reason", "message"),
        [("Job 17", "failed", "ValueError: a field is malformed")],
    )
    assert result.failed_rows == 1 and sum(values(result.counts, "row_count")) == 20


def test_load_ignores_uncommitted_files_from_aborted_write(spark, output):
    records = spark.range(3)
    loader.load_records(records, output, ["id"])
    # Move the files back to where Spark stages them between task commit and job commit.
    for path in list(Path(output).rglob("part-*")):
        staging_dir = path.parent / "_temporary" / "0" / "task_1_0001_m_000000"
        staging_dir.mkdir(parents=True, exist_ok=True)
        path.rename(staging_dir / path.name)
    loader.load_records(records, output, ["id"])
    assert values(spark.read.parquet(output), "id") == [0, 1, 2]


def test_resumed_bulk_load_counts_jobs_since_added_to_ledger(spark, output):
    df = reviewed(
        spark, line("1"), line("1"), line("2", feed="b"), line("x", feed="z"), line("x")
    )
    next(BulkLoad(df, ledger(spark), output).steps())
    assert values(spark.read.parquet(f"{output}/jobs"), "req_key") == ["1"]
    assert_same_rows(
        BulkLoad(df, ledger(spark, "1"), output).run(),
        [
            ("a", "loaded", 1),
            ("a", "copy", 1),
            ("a", "no_key", 1),
            ("b", "loaded", 1),
            ("z", "loaded", 1),
        ],
    )
    assert values(spark.read.parquet(f"{output}/rejects"), "reason") == ["no_key"]


@pytest.fixture
def three_days(spark):
    """Return three daily exports: key 1 loads on Monday, key 2 on Tuesday and key 3 never."""
    rows = [
        {
            "job_req_id": key,
            "export_date": day,
            "recruiter": "Zed Fox" if key == "3" else "Ada Vale",
        }
        for day in (MONDAY, TUESDAY, WEDNESDAY)
        for key in ("1", "2", "3", "9")
    ]
    return feed(spark, "a", *rows, {"job_req_id": "2", "external_title": "Cook"})


HISTORY = [
    (1, 1, MONDAY, "Clerk - 1", 1),
    (2, 2, TUESDAY, "Clerk - 2", 1),
    (3, 3, None, None, None),
]


@pytest.mark.parametrize(
    "runs", [[None], [MONDAY, TUESDAY, TUESDAY, WEDNESDAY]], ids=["at once", "daily"]
)
def test_backfill_matches_daily_runs(spark, output, three_days, runs):
    cycle = DailyCycle(ledger(spark, "9"), tables.users(spark), output)
    for end_date in runs:
        cycle.run(three_days, end_date)
    assert_same_rows(cycle.history(), HISTORY)
    assert values(cycle.offers(three_days), "req_number") == [3, 3, 3]
    rejects = spark.read.parquet(f"{output}/rejects")
    assert values(rejects, "reason") == ["conflict"] + ["no_owner"] * 3


@pytest.mark.parametrize("untimed", ["job_req_id = '2'", "true"])
def test_null_received_at_is_treated_as_on_time(spark, output, three_days, untimed):
    export = three_days.withColumn(
        "received_at", F.expr(f"if({untimed}, NULL, received_at)")
    )
    cycle = DailyCycle(ledger(spark, "9"), tables.users(spark), output)
    for end_date in (MONDAY, None):
        cycle.run(export, end_date)
    assert_same_rows(cycle.history(), HISTORY)


def test_late_arriving_rows_are_processed_for_published_dates(
    spark, output, three_days
):
    arrival = {"received_at": datetime(2024, 11, 9)}
    late_df = feed(
        spark, "a", *({"job_req_id": key} | arrival for key in ("1", "3", "4", "TBD"))
    )
    incremental, backfill = (
        DailyCycle(ledger(spark, "9"), tables.users(spark), f"{output}/{name}")
        for name in "xy"
    )
    incremental.run(three_days)
    for cycle in (incremental, incremental, backfill):
        cycle.run(three_days.union(late_df))
    assert_same_rows(incremental.history(), [*HISTORY, (4, 1, MONDAY, "Clerk - 4", 1)])
    assert_same_rows(backfill.history(), incremental.history())
    assert values(spark.read.parquet(f"{output}/x/late/rejects"), "reason") == [
        "conflict"
    ]
    assert values(spark.read.parquet(f"{output}/x/late/keyless"), "job_req_id") == [
        "TBD"
    ]


def test_replaying_sample_feed_in_arrival_order_publishes_every_new_key(
    spark, data_root, output
):
    export, *crm = read_tables(
        spark, f"{data_root}/sf0.01", "feed_a", "job_ledger", "crm_users"
    )
    cycle = DailyCycle(*crm, output)
    pending_keys = set(values(cycle.offers(export), "req_number"))
    for cutoff in ("2024-11-12", "2024-11-21", "2024-11-30", "2025-01-01"):
        cycle.run(export.filter(F.col("received_at") < cutoff))
    assert values(cycle.history(), "req_number") == sorted(pending_keys)
    assert cycle.offers(export).subtract(cycle.batches()).isEmpty()


def test_cycle_interrupted_before_journal_update_loads_no_duplicates(
    spark, output, three_days, monkeypatch
):
    cycle = DailyCycle(ledger(spark, "9"), tables.users(spark), output)
    cycle.publish(three_days, MONDAY)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Journal, "mark", stop)
        cycle.load()
    cycle.run(three_days)
    assert_same_rows(cycle.history(), HISTORY)


def test_cycle_loads_edited_batch(spark, output, three_days):
    cycle = DailyCycle(ledger(spark, "9"), tables.users(spark), output)
    cycle.publish(three_days, MONDAY)
    edited_df = spark.createDataFrame(
        cycle.batches().filter("req_number = 3").toArrow()
    )
    overwrite_date_partitions(
        edited_df.withColumn("record_owner", F.lit("Bo Reed")),
        f"{output}/batches",
        [MONDAY],
    )
    cycle.load()
    assert_same_rows(cycle.jobs(), [(3, MONDAY, "Clerk - 3", 2)])


def test_late_or_duplicate_delivery_does_not_overwrite_newer_state(spark, output):
    newer_df = feed(
        spark,
        "b",
        {"requisition_number": "1", "export_date": TUESDAY, "recruiter": None},
    )
    late_df = feed(
        spark, "b", {"requisition_number": "1.0"}, {"requisition_number": "2"}, {}
    )
    state = RequisitionState(spark, output)
    for name, delivery in (
        ("first", newer_df),
        ("second", late_df),
        ("second", late_df),
    ):
        state.merge(delivery, name)
    assert_same_rows(
        state.read().select("req_number", "recruiter", "first_export", "last_export"),
        [(1, None, MONDAY, TUESDAY), (2, "Vale, Ada Q", MONDAY, MONDAY)],
    )
    assert spark.read.parquet(f"{output}/set_aside").count() == 1
