"""Tests for concurrent writers whose only shared state is the target table."""

import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reqsync.plans.load import Crm, load_feed, plan_load
from reqsync.settings import CrmAccount
from reqsync.sinks.loader import load_records
from reqsync.sinks.tables import append_rows, get_last_write_number
from reqsync.workspace import rename_if_absent, run_concurrently
from tests import tables
from tests.support import assert_same_rows, values
from tests.tables import reviewed

ACCOUNT = CrmAccount("ACC", "AGR", "MGR")

# Plans a load, prints "planned", then blocks on stdin before writing anything.
LOADER_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tests.conftest import QUICK_ON_SMALL_DATA
from tests.test_simultaneous_loads import plan

root, feed, *managers = sys.argv[1:]
settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local[2]").config(map=QUICK_ON_SMALL_DATA | settings)
planned = plan(spark.getOrCreate(), root, feed, managers)
print("planned", flush=True)
sys.stdin.readline()
planned.begin().commit()
"""


def make_crm(spark, root: str) -> Crm:
    return Crm(
        tables.ledger(spark),
        tables.users(spark),
        tables.contacts(spark, "Hal Moor"),
        root,
    )


def lines(spark, feed: str, managers: list[str]):
    """Build one reviewed job row per manager, using the manager's name as the job name."""
    rows = (
        dict.fromkeys(("job_name", "hiring_manager", "contact"), name)
        for name in managers
    )
    return reviewed(
        spark,
        *(
            {"feed": feed, "client_req_number": str(n)} | row
            for n, row in enumerate(rows)
        ),
    )


def plan(spark, root: str, feed: str, managers: list[str]):
    return plan_load(feed, lines(spark, feed, managers), make_crm(spark, root), ACCOUNT)


def assert_each_manager_has_one_contact(
    spark, root: str, managers: dict[str, list[str]]
):
    contacts = make_crm(spark, root).contact_book.read().collect()
    ids_by_name = {
        contact.full_name.lower(): contact.contact_id for contact in contacts
    }
    assert len(contacts) == len(ids_by_name) == len(set(ids_by_name.values()))
    for feed, names in managers.items():
        jobs_df = spark.read.parquet(f"{root}/jobs_{feed}").select(
            "job_name", "contact_id"
        )
        assert_same_rows(jobs_df, [(name, ids_by_name[name.lower()]) for name in names])


def test_concurrent_appends_get_unique_write_numbers(spark, output):
    run_concurrently(
        spark, *(partial(append_rows, spark.range(n, n + 1), output) for n in range(12))
    )
    assert values(spark.read.parquet(output), "id") == list(range(12))
    assert (
        get_last_write_number(spark, output) == len(list(Path(output).iterdir())) == 12
    )


def test_conflicting_or_failed_append_leaves_no_files(spark, output):
    assert append_rows(spark.range(1), output, after=0)
    assert not append_rows(spark.range(5), output, after=0)
    with pytest.raises(Exception, match="stopped"):
        append_rows(
            spark.range(1).select(F.raise_error("stopped").cast("long")), output
        )
    assert [path.name for path in Path(output).iterdir()] == ["write_no=1"]
    assert spark.read.parquet(output).count() == 1


@pytest.mark.parametrize("is_local", [True, False])
def test_rename_if_absent_preserves_existing_target(spark, tmp_path, is_local):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.claims.link./t", f"file:{tmp_path}"
    )
    root = str(tmp_path) if is_local else "viewfs://claims/t"
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
        (tmp_path / name / name).touch()
    assert rename_if_absent(spark, f"{root}/first", f"{root}/target")
    assert not rename_if_absent(spark, f"{root}/second", f"{root}/target")
    remaining_paths = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")
    )
    assert remaining_paths == ["second/second", "target/first"]


def test_concurrent_loaders_insert_each_key_once(spark, output):
    overlapping_dfs = (spark.range(start, start + 20) for start in (0, 5, 10, 15))
    run_concurrently(
        spark, *(partial(load_records, df, output, ["id"]) for df in overlapping_dfs)
    )
    assert values(spark.read.parquet(output), "id") == list(range(35))


def test_interrupted_load_does_not_block_or_roll_back_other_loads(spark, output):
    managers = {"a": ["Eve Lund", "Jo Pike"], "c": ["EVE LUND", "Kit Ash", "Hal Moor"]}
    interrupted_load, other_load = run_concurrently(
        spark,
        *(partial(plan, spark, output, *load_args) for load_args in managers.items()),
    )
    interrupted_load.begin()
    # Simulate staging files left by a loader that was killed before claiming a write number.
    tables.contacts(spark, "Kit Ash").write.parquet(
        f"{output}/contacts/.draft-0/rows/write_no=0"
    )
    other_load.begin().commit()
    load_feed("a", lines(spark, "a", managers["a"]), make_crm(spark, output), ACCOUNT)
    assert_each_manager_has_one_contact(spark, output, managers)
    assert get_last_write_number(spark, f"{output}/contacts") == 2


def test_loaders_in_separate_processes_store_all_contacts_with_unique_ids(
    spark, output
):
    shared = [f"Sam No{n}" for n in range(20)]
    managers = {
        "a": [*shared, "Eve Lund"],
        "c": [*map(str.upper, shared), "Jo Pike", "Hal Moor"],
    }
    loaders = [
        subprocess.Popen(
            [sys.executable, "-c", LOADER_SCRIPT, output, feed, *names],
            cwd=Path(__file__).parents[1],
            stdin=subprocess.PIPE,
            stdout=subprocess.PIPE,
            text=True,
        )
        for feed, names in managers.items()
    ]
    assert all("planned\n" in loader.stdout for loader in loaders)
    for loader in loaders:
        loader.stdin.close()
    assert [loader.wait(300) for loader in loaders] == [0, 0]
    assert_each_manager_has_one_contact(spark, output, managers)
