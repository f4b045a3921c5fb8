"""End-to-end tests for the daily run and the CLI, from input files to CRM tables."""

from datetime import datetime
from pathlib import Path

import pytest

from reqsync.cli import main
from reqsync.queries.catalog import QUERIES
from reqsync.settings import read_settings
from reqsync.sinks.delivery import OutageError
from tests import documents as docs
from tests import tables
from tests.documents import File
from tests.support import assert_same_rows, values

ACCOUNT_TOML = (
    'crm = { account_id = "ACC", agreement_id = "AGR", account_manager_id = "MGR" }'
)
SETTINGS_TOML = f"""
[a]
{ACCOUNT_TOML}
[b]
{ACCOUNT_TOML}
[c]
{ACCOUNT_TOML}
recruiters = ["Ada Vale (1)[C]"]
"""


@pytest.fixture
def options(spark, tmp_path, output) -> dict[str, str]:
    """Create one inbox per feed and all tables except feed C's pay bands; return CLI options."""
    exports = {
        "a": ("Requisitions.csv", [{"job_req_id": key} for key in "129"]),
        "b": ("Output1.xlsx", [{"requisition_number": 3}]),
        "c": ("REC - Applications.xlsx", [{"job_requisition_id": "R4"}] * 2),
    }
    for feed, (name, rows) in exports.items():
        docs.write_input_files(
            tmp_path / "store",
            File(f"inbox/{feed}/site", name, docs.export_bytes(feed, *rows)),
            File(f"inbox/{feed}/site", "report1.csv", docs.ledger_bytes("9")),
        )
    input_tables = {
        "crm_users": tables.users(spark),
        "crm_contacts": tables.contacts(spark, "Eve Lund"),
        "pay_bands_b": tables.annual_bands(spark, ("12", "1", "2")),
        "job_ledger": tables.ledger(spark, "9"),
        "feed_a": tables.feed(spark, "a", *exports["a"][1]),
    }
    for name, rows in input_tables.items():
        rows.write.parquet(f"{tmp_path}/data/{name}.parquet")
    (tmp_path / "settings").write_text(SETTINGS_TOML)
    return {name: str(tmp_path / name) for name in ("store", "data", "settings")} | {
        "output": output
    }


def run(command: str, options: dict[str, str], *option_names: str) -> int:
    return main(
        [
            *command.split(),
            *(f"--{name}={options[name]}" for name in option_names or options),
        ]
    )


def test_daily_run_resumes_after_failure_and_manual_edit(spark, options, output):
    def read_report(run_date: str, *columns: str):
        return spark.read.parquet(f"{output}/reports/{run_date}").select(
            "job", *columns
        )

    assert run("daily --run-date 2024-11-04 --no-load", options) == 1
    assert_same_rows(
        read_report("2024-11-04", "status", "batch_rows", "error"),
        [
            ("a", "published", 2, None),
            ("b", "published", 1, None),
            (
                "c",
                "failed",
                0,
                "publish_c: LookupError: missing lookup tables: pay_bands_c",
            ),
        ],
    )

    (batch_path,) = Path(output).glob("a/review/*/*/*.csv")
    batch_path.write_text(
        batch_path.read_text().replace(
            '"Clerk - 2","Ada Vale"', '"Clerk - 2","Zed Fox"'
        )
    )
    bands_df = tables.hourly_bands(spark, ("G1", "K1", "$20", None))
    bands_df.write.parquet(f"{options['data']}/pay_bands_c.parquet")
    assert run("daily --run-date 2024-11-04", options) == 4
    assert_same_rows(
        read_report(
            "2024-11-04", "status", "inboxes", "rows_read", "loaded_rows", "failed_rows"
        ),
        [
            ("a", "rows_failed", 1, 3, 1, 1),
            ("b", "loaded", 1, 1, 1, 0),
            ("c", "loaded", 1, 2, 1, 0),
        ],
    )
    assert values(spark.read.parquet(f"{output}/crm/contacts"), "full_name") == [
        "Hal Moor"
    ]

    assert run("daily --run-date 2024-11-05", options) == 0
    assert_same_rows(
        read_report("2024-11-05", "outcome", "loaded_rows"),
        [("a", "ready", 1), ("b", "none_new", 0), ("c", "none_new", 0)],
    )
    assert values(spark.read.parquet(f"{output}/crm/jobs_a"), "req_number") == [1, 2]


def export(site: str, *keys: str, hour: int = 6) -> File:
    content = (
        docs.export_bytes("a", *({"job_req_id": key} for key in keys)) if keys else b""
    )
    return File(
        f"inbox/a/{site}", "Requisitions.csv", content, datetime(2024, 11, 4, hour)
    )


def ledger_file(site: str, *keys: str) -> File:
    return File(f"inbox/a/{site}", "report1.csv", docs.ledger_bytes(*keys))


def test_missing_store_raises_file_not_found(spark, options):
    with pytest.raises(FileNotFoundError, match="no folder"):
        run(
            "daily --run-date 2024-11-04",
            options | {"store": f"{options['store']}-mistyped"},
        )


def salary_band_file(site: str, sheet_name: str, mid_pay: float) -> File:
    sheet_xml = docs.sheet_xml([["MID", "SG", "MIN", "MAX"], [mid_pay, 12, 10, 90]])
    return File(
        f"lookups/{site}",
        "Salary Grades.xlsx",
        docs.build_xlsx_package({sheet_name: sheet_xml}),
    )


def test_daily_run_uses_lookup_sheets_from_selected_site(
    spark, tmp_path, options, output
):
    header = ["Compensation Grade", "Job Class ID", "MIN", "MID", "MAX", "FLSA"]
    rates_csv = docs.csv_bytes([header, ["G1", "K1", "$10", "$20", "$30", "EXEMPT"]])
    sheets = [salary_band_file("1", "Main", 50), salary_band_file("2", "Main", 60)]
    docs.write_input_files(
        tmp_path / "store", *sheets, File("lookups/1", "Hourly Rates.csv", rates_csv)
    )
    assert run(f"sheets --output {tmp_path}/sheets", options, "store") == 0
    command = (
        f"daily --run-date 2024-11-04 --no-load --sheets {tmp_path}/sheets lookups/1"
    )
    assert run(command, options) == 0
    salaries = [
        values(spark.read.parquet(f"{output}/{job}/audit"), "salary_high")
        for job in "bc"
    ]
    assert salaries == [[50], [41_600]]


def test_load_saved_loads_review_files_from_store(spark, tmp_path, options, output):
    review_csv = docs.csv_bytes(
        [["Client Req Number", "Job Name", "Record Owner"], [5, "Cook", "Vale"]]
    )
    review_files = [
        File("review/a/1", f"{stem}.csv", review_csv)
        for stem in ("20241104", "undated")
    ]
    docs.write_input_files(tmp_path / "store", *review_files)
    assert run("load-saved --run-date 2024-11-04", options) == 0
    assert main(["compact", f"{output}/jobs_a"]) == 0
    assert values(spark.read.parquet(f"{output}/jobs_a"), "job_name") == ["Cook"]


def test_prepare_and_load_as_separate_commands(spark, options, output):
    assert (
        run("prepare a --run-date 2024-11-04", options, "data", "settings", "output")
        == 0
    )
    assert (
        run(f"load a --published {output}", options, "data", "settings", "output") == 0
    )
    assert values(spark.read.parquet(f"{output}/jobs_a"), "salary_high") == [
        90_000,
        90_000,
    ]


def test_learned_names_resolve_previously_rejected_owner(spark, options, output):
    data_dir = options["data"]
    option_names = ("data", "settings", "output")
    feed_df = tables.feed(spark, "a", {"job_req_id": "1", "recruiter": "Ada Holloway"})
    feed_df.write.mode("overwrite").parquet(f"{data_dir}/feed_a.parquet")
    name_reviews_df = spark.createDataFrame(
        [("Holloway, Ada", 1)] * 12, "typed_name string, user_id long"
    )
    name_reviews_df.write.parquet(f"{data_dir}/name_reviews.parquet")
    assert run(f"learn-names --output {output}-names", options, "data") == 0
    assert run("prepare a --run-date 2024-11-04", options, *option_names) == 0
    assert run(f"load a --published {output}", options, *option_names) == 4
    assert (
        run(
            f"load a --published {output} --names {output}-names",
            options,
            *option_names,
        )
        == 0
    )
    assert spark.read.parquet(f"{output}/jobs_a").count() == 1


def test_daily_and_load_saved_use_learned_names(spark, tmp_path, options, output):
    export_csv = docs.export_bytes(
        "a", {"job_req_id": "1", "recruiter": "Ada Holloway"}
    )
    header = ["Client Req Number", "Job Name", "Record Owner"]
    review_csv = docs.csv_bytes(
        [header, [5, "Cook", "Ada Holloway"], [6, "Cook", "Zed Fox"]]
    )
    store = docs.write_input_files(
        tmp_path / "renamed",
        File("inbox/a/1", "Requisitions.csv", export_csv),
        File("review/a/1", "20241104.csv", review_csv),
        ledger_file("1", "9"),
    )
    (tmp_path / "settings").write_text(f"[a]\n{ACCOUNT_TOML}")
    name_reviews_df = spark.createDataFrame(
        [("Holloway, Ada", 1)] * 12, "typed_name string, user_id long"
    )
    name_reviews_df.write.parquet(f"{options['data']}/name_reviews.parquet")
    assert run(f"learn-names --output {output}-names", options, "data") == 0
    options |= {"store": store, "names": f"{output}-names", "run-date": "2024-11-04"}
    assert (run("daily", options), run("load-saved", options)) == (0, 4)
    for table_dir, req_number in (("crm/jobs_a", 1), ("jobs_a", 5)):
        jobs_df = spark.read.parquet(f"{output}/{table_dir}")
        assert_same_rows(jobs_df.select("req_number", "owner_id"), [(req_number, 1)])
    rejects_df = spark.read.parquet(f"{output}/loads/a/2024-11-04/rejects")
    assert_same_rows(
        rejects_df.select("file_name", "record_owner"), [("20241104.csv", "Zed Fox")]
    )


def test_exit_status_distinguishes_failed_rows_from_outage(spark, options, output):
    assert (
        run("prepare a --run-date 2024-11-04", options, "data", "settings", "output")
        == 0
    )
    # Use `int` as a stub writer because it raises a TypeError on every call.
    load_command = f"load a --published {output} --writer builtins:int --attempts 1"
    with pytest.raises(OutageError, match="2 unsent after 1 attempts"):
        run(
            f"{load_command} --passing builtins:TypeError",
            options,
            "data",
            "settings",
            "output",
        )
    with pytest.raises(
        OutageError, match="1 unsent after too many failures in a row: TypeError"
    ):
        run(
            f"{load_command} --connections 1 --failures-in-a-row 1",
            options,
            "data",
            "settings",
            "output",
        )
    assert not Path(f"{output}/loads/a/all/rejects").exists()
    assert run(load_command, options, "data", "settings", "output") == 4
    assert (
        values(spark.read.parquet(f"{output}/loads/a/all/rejects"), "reason")
        == ["failed"] * 2
    )


@pytest.mark.parametrize(
    "command, source, table, rows",
    [
        ("fetch c", "store", "export", 2),
        ("inboxes", "store", "batches", 2),
        ("watch", "store", "staging/exports", 3),
        ("intake", "store data", "jobs", 2),
        ("cycle", "data", "jobs", 2),
        ("dates", "store", "date_cells", 2),
    ],
)
def test_subcommand_writes_expected_row_count(
    spark, options, output, command, source, table, rows
):
    assert run(command, options, *source.split(), "output") == 0
    assert spark.read.parquet(f"{output}/{table}").count() == rows


def test_queries_can_be_listed_and_saved(spark, options, output, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert run(f"query pay_by_location --save {output}", options, "data") == 0
    assert values(spark.read.parquet(output), "offers") == [3]


@pytest.mark.parametrize(
    "text, error", [("[d]", ValueError), ("[a]\nrow_kap = 5", TypeError)]
)
def test_rejects_unknown_settings(tmp_path, text, error):
    (tmp_path / "settings").write_text(text)
    with pytest.raises(error):
        read_settings(tmp_path / "settings")
