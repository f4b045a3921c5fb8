from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from reqsync.plans.feed_a import (
    prepare_feed_a,
    prepare_inboxes,
    quarantine_invalid_rows,
)
from reqsync.plans.feed_b import (
    compare_jobs,
    draft_feed_b,
    draft_retired_feed_b,
    prepare_feed_b,
    prepare_retired_feed_b,
)
from reqsync.plans.feed_c import prepare_feed_c
from reqsync.plans.publish import read_review_files
from reqsync.settings import (
    FeedASettings,
    FeedBSettings,
    FeedCSettings,
    Site,
    BatchDefaults,
)
from tests import documents as docs
from tests import tables
from tests.documents import File
from tests.support import assert_same_rows, values
from tests.tables import MONDAY, TUESDAY, WEDNESDAY, feed, ledger, table

STAMPS = BatchDefaults("Firm", "Deal", "Al Boss", "RPO", "Cy Lead", "Main Metro", "QA")
NORTH = Site("North Campus", "North", "North Metro", {"11": "11E"})


def parse_csv_output(output: str) -> list[dict[str, str]]:
    (path,) = Path(output).glob("review/*/stamp=20241104/*.csv")
    header, *records = docs.read_csv_bytes(path.read_bytes())
    return [dict(zip(header, record)) for record in records]


@pytest.fixture
def sheets(spark):
    """Return the payroll, coach mapping and salary band tables used by the retired job."""
    return (
        table(
            spark,
            "employee_id long, first_name string, last_name string",
            [(70, "Ada", "Vale Jr")],
        ),
        table(
            spark,
            "feed_name string, coach string",
            [("Ada Vale", "Bo"), ("Ada Vale", "Bo")],
        ),
        tables.annual_bands(spark, ("12", "100.50", "201.50")),
    )


def test_feed_a_publishes_batch_with_defaults_rejects_and_run_report(spark, output):
    export_df = feed(
        spark,
        "a",
        {"job_req_id": "01", "recruiter": "A. Vale", "job_region": "0420"},
        {"job_req_id": "2", "salary_range": "$90,000"},
        {"job_req_id": "7"},
        {"job_req_id": "TBD", "job_location": "Remote"},
        {"job_req_id": None, "requisition_status": "Filled"},
        {"job_req_id": "7", "export_date": TUESDAY},
    )
    settings = FeedASettings(
        STAMPS, owner_aliases={"Vale": "Ada Vale"}, excluded_keys=[2]
    )
    published = prepare_feed_a(export_df, ledger(spark, "007", "1-A"), settings, output)
    assert parse_csv_output(output) == [
        {
            "Company": "Firm",
            "Department Number": "0420",
            "Client Req Number": "1",
            "Job Name": "Clerk - 1",
            "Record Owner": "Ada Vale",
            "Contact": "",
            "Account Manager": "Al Boss",
            "Customer Agreement": "Deal",
            "Regional Area": "Varwick",
            "State/Area": "QA",
            "FLSA": "Exempt",
            "Pay Grade": "",
            "Salary High": "90000.0",
            "Hiring Manager": "Hal Moor",
            "Record Type": "RPO",
            "Coach": "Cy Lead",
        }
    ]
    assert not list(Path(output).glob("review/*/stamp=20241105"))
    assert values(published.rejects, "reason") == ["bad_key,bad_location"]
    assert_same_rows(
        published.runs,
        [(MONDAY, 5, 1, 1, 1, "ready_with_warning"), (TUESDAY, 1, 0, 0, 0, "none_new")],
    )
    assert_same_rows(spark.read.parquet(f"{output}/ledger/counts"), [(2, 1, 1)])


def test_rerun_overwrites_only_requested_dates(spark, output):
    export_df = feed(
        spark, "a", {"job_req_id": "1"}, {"job_req_id": "2", "export_date": TUESDAY}
    )
    prepare_feed_a(export_df, ledger(spark), FeedASettings(), output)
    rerun = prepare_feed_a(
        export_df, ledger(spark, "1", "2"), FeedASettings(), output, [MONDAY, WEDNESDAY]
    )
    assert values(rerun.runs, "outcome") == ["none_new", "none_new"]
    assert values(read_review_files(spark, "a", output), "client_req_number") == ["2"]


def test_feed_b_publishes_workbook(spark, output):
    north = {
        "business_unit": "North Campus",
        "grade_code": "11.0",
        "classification": "Nonexempt",
    }
    export_df = feed(
        spark,
        "b",
        *[
            {
                "requisition_number": "1.0",
                "requisition_type": "Pipeline",
                "per_diem": "Yes",
                **north,
            }
        ]
        * 2,
        {"requisition_number": "2", "recruiter": "Fox, Al Q"},
        {"requisition_number": "3", "recruiter": "Reed, Bo"},
        {"requisition_number": "4", "recruiter": "Moss, Di"},
        {"requisition_number": "5", "creation_date": datetime(2024, 7, 26)},
        {"requisition_number": "6-A"},
    )
    settings = FeedBSettings(
        STAMPS, sites=[NORTH], roster_overrides=["Fox"], blanked_owners=["Reed"]
    )
    bands_df = tables.annual_bands(spark, ("11ENorth", "100.50", "201.50"))
    published = prepare_feed_b(
        export_df, ledger(spark), tables.users(spark), bands_df, settings, output
    )
    content = Path(output, "review", "Batch B - 11.4.24.xlsx").read_bytes()
    header, *records = docs.read_workbook_bytes(content).values()
    assert len(header) == 25
    assert {
        name: cell
        for name, cell in zip(header, min(records, key=lambda r: r[0]))
        if cell
    } == {
        "Requisition Number": "1",
        "Job Owner": "Ada Vale",
        "Job Name": "Lab Clerk - 1",
        "FLSA": "Non-Exempt",
        "Creation Date": "45597.354166666664",
        "Hiring Manager": "Hal Moor",
        "Salary Grade": "Salary Grade 12",
        "Client Req Number": "1",
        "Account Manager": "Al Boss",
        "Customer Agreement": "Deal",
        "Project": "North",
        "State/Area": "QA",
        "Regional Area": "North Metro",
        "Company": "Firm",
        "Pay Grade": "11ENorth",
        "Record Type": "Pipeline",
        "FTE": "Per Diem",
        "Salary Low": "100",
        "Salary High": "202",
        "Coach": "Bo Reed",
    }
    assert_same_rows(
        published.batch.select("client_req_number", "job_owner", "coach"),
        [(1, "Ada Vale", "Bo Reed"), (2, "Fox, Al", None), (3, " ", " ")],
    )
    assert values(published.rejects, "requisition_number") == ["6-A"]


def test_exceeding_row_cap_blocks_entire_daily_batch(spark, output, sheets):
    dates = (MONDAY, MONDAY, TUESDAY)
    export_df = feed(
        spark,
        "b",
        *(
            {"requisition_number": str(n), "export_date": d}
            for n, d in enumerate(dates)
        ),
    )
    published = prepare_feed_b(
        export_df,
        ledger(spark),
        tables.users(spark),
        sheets[2],
        FeedBSettings(row_cap=1),
        output,
    )
    assert_same_rows(
        published.runs.select("batch_rows", "outcome"), [(2, "blocked"), (1, "ready")]
    )
    assert values(read_review_files(spark, "b", output), "run_date") == [TUESDAY]


def test_export_with_missing_column_raises(spark, sheets):
    with pytest.raises(ValueError, match="43 columns"):
        draft_retired_feed_b(
            feed(spark, "b").drop("job_type"), ledger(spark), *sheets, FeedBSettings()
        )


def test_retired_job_emits_one_row_per_coach_mapping_match(spark, output, sheets):
    recruiters = ("Ada Vale Q", "Bo Reed", "Di Moss", None)
    export_df = feed(
        spark,
        "b",
        *(
            {"requisition_number": str(n), "recruiter": r}
            for n, r in enumerate(recruiters)
        ),
    )
    settings = FeedBSettings(
        STAMPS, denied_recruiters=["Bo Reed"], blanked_owners=["Moss"]
    )
    prepare_retired_feed_b(export_df, ledger(spark), *sheets, settings, output)
    rows = parse_csv_output(output)
    assert len(rows[0]) == 25
    assert_same_rows(
        (
            [row[h] for h in ("Client Req Number", "Job Owner", "Emp ID", "Coach")]
            for row in rows
        ),
        [("0", "Ada Vale", "70", "Bo")] * 2 + [("2", "", "", ""), ("3", "", "", "")],
    )


def test_compare_jobs_reports_field_differences_and_unmatched_rows(spark, sheets):
    export_df = feed(
        spark,
        "b",
        {"requisition_number": "1", "full_time_part_time": "Part time"},
        {"requisition_number": "2", "recruiter": "Ada Vale"},
        {"requisition_number": "3", "recruiter": "Reed, Bo"},
    )
    settings = FeedBSettings(STAMPS)
    current = draft_feed_b(
        export_df, ledger(spark), tables.users(spark), sheets[2], settings
    )
    retired_settings = replace(settings, denied_recruiters=["Reed, Bo"])
    assert_same_rows(
        compare_jobs(
            current,
            draft_retired_feed_b(export_df, ledger(spark), *sheets, retired_settings),
        ),
        [
            (MONDAY, 1, "differs", "job_owner", "Ada Vale", "Vale, Ada"),
            (MONDAY, 1, "differs", "coach", "Bo Reed", None),
            (MONDAY, 2, "only_retired", "job_owner", None, "Ada Vale"),
            (MONDAY, 3, "only_current", "job_owner", "Bo Reed", None),
        ],
    )


def test_feed_c_deduplicates_applications_and_warns_on_remaining_duplicates(
    spark, output
):
    export_df = feed(
        spark,
        "c",
        *({"job_requisition_id": "R123", "candidate_id": str(n)} for n in range(3)),
        {"job_requisition_id": "R123", "hiring_manager": "Eve Lund"},
        {"job_requisition_id": "R12"},
        {"job_requisition_id": "R12", "export_date": TUESDAY},
        {"job_requisition_id": "JR_70001"},
        {"job_requisition_id": "R5", "job_requisition": "R5 Open Heart Nurse (Filled)"},
        {"job_requisition_id": None},
    )
    bands_df = tables.hourly_bands(
        spark, ("G1", "K1", "$40", "EXEMPT"), ("G1", "K1", "$20", "NON-EXEMPT")
    )
    settings = FeedCSettings(
        STAMPS,
        recruiters=["Ada Vale (1)[C]"],
        owner_aliases={"Ada Vale (1)[C]": "Addie Vale"},
        manager_group_lead="Hal Moor",
    )
    published = prepare_feed_c(
        export_df, ledger(spark, "70001"), bands_df, settings, output
    )
    rows = parse_csv_output(output)
    assert len(rows[0]) == 18
    headers = ("Job Name", "Record Owner", "Contact", "Hiring Manager", "Salary High")
    assert_same_rows(
        ([row[header] for header in headers] for row in rows),
        [
            ("Unit Clerk - R123", "Addie Vale", "Hal Moor", "true", "41600.0"),
            ("Unit Clerk - R123", "Addie Vale", "Eve Lund", "", "41600.0"),
        ],
    )
    assert values(published.rejects, "reason") == ["no_key", "shadowed_key"]
    assert_same_rows(
        published.runs.select("run_date", "outcome"),
        [(MONDAY, "ready_with_warning"), (TUESDAY, "ready")],
    )


def test_each_inbox_is_reconciled_with_its_own_ledger(spark, output):
    export = docs.export_bytes(
        "a", {"job_req_id": "1"}, {"job_req_id": "2"}, {"job_req_id": "TBD"}
    )
    export_files = [
        File(f"inbox/a/{site}", "Requisitions.csv", export) for site in "xyz"
    ]
    ledger_files = [
        File("inbox/a/x", "report1.csv", docs.ledger_bytes("1", "N/A")),
        File("inbox/a/y", "report1.csv", docs.ledger_bytes("02")),
    ]
    batches_df = prepare_inboxes(
        docs.file_table(spark, *export_files, *ledger_files), output
    )
    assert_same_rows(
        batches_df.select("folder", "req_number"), [("inbox/a/x", 2), ("inbox/a/y", 1)]
    )
    assert values(spark.read.parquet(f"{output}/set_aside"), "key") == [
        "N/A",
        "TBD",
        "TBD",
        "TBD",
    ]
    assert prepare_inboxes(docs.file_table(spark, *export_files), output).isEmpty()


def test_union_of_quarantined_and_clean_rows_equals_input(spark, output):
    export_df = feed(
        spark, "a", {"job_req_id": "1"}, *[{"recruiter": None, "salary_range": "5"}] * 2
    )
    invalid_df = quarantine_invalid_rows(export_df, output)
    assert values(invalid_df, "reasons") == ["bad_key,bad_salary,no_recruiter"] * 2
    assert_same_rows(
        spark.read.parquet(f"{output}/clean").union(invalid_df.drop("reasons")),
        export_df,
    )
