"""Test the incremental ledger's persisted key set. The corrupt export used here is synthetic."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from reqsync.cli import main
from reqsync.plans.growing_ledger import IncrementalLedger, find_existing_keys
from reqsync.sinks.journal import Journal
from reqsync.sinks.key_tables import BucketedTable, RangePartitionedTable, key_range
from reqsync.sinks.tables import append_rows, compact_appended
from reqsync.streaming.drops import FileDropIngestionJob
from tests import documents as docs
from tests.documents import File
from tests.support import assert_same_rows, configured, values
from tests.tables import MONDAY, TUESDAY, WEDNESDAY, single_column_table, feed, table

DAYS = (MONDAY, TUESDAY, WEDNESDAY)
NEW_KEYS = [
    ("a", MONDAY, "2", 2),
    ("c", MONDAY, "JR_70001", 1),
    ("c", TUESDAY, "JR_70001", 1),
    *(("a", day, "3", 1) for day in DAYS),
]


@pytest.fixture
def feeds(spark) -> dict[str, DataFrame]:
    def make_daily_feed(name: str, key_column: str, *keys: str | None) -> DataFrame:
        return feed(
            spark,
            name,
            *({key_column: k, "export_date": day} for day in DAYS for k in keys),
        )

    return {
        "a": make_daily_feed("a", "job_req_id", "1", "2", "02", "3", "4", "TBD"),
        "b": make_daily_feed("b", "requisition_number", "3", None),
        "c": make_daily_feed("c", "job_requisition_id", "JR_70001"),
    }


@pytest.fixture
def ledger(spark) -> DataFrame:
    jobs = [
        ("001", datetime(2024, 11, 3, 23, 59, 59)),
        ("3.0", datetime(2022, 1, 1)),
        ("4", None),
        ("2", datetime(2024, 11, 4)),
        ("2", datetime(2024, 11, 5, 9)),
        ("70001", datetime(2024, 11, 5, 9)),
        (None, datetime(2024, 11, 5)),
    ]
    return table(spark, "client_req_number string, loaded_at timestamp_ntz", jobs)


def read_part_files(folder: str) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(folder).rglob("part-*")}


def corrupt_other_ranges(spark, folder: str, key: int) -> int:
    """Corrupt all part files outside the range partition of `key` and return their count."""
    key_partition = f"key_range={single_column_table(spark, 'k long', [key]).select(key_range('k')).first()[0]}"
    other_files = [
        path for path in read_part_files(folder) if path.parent.name != key_partition
    ]
    for path in other_files:
        path.write_bytes(b"not to be read")
    return len(other_files)


def test_interrupted_run_resumes_without_rewriting_keys(
    spark, output, feeds, ledger, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    job = IncrementalLedger(spark, output, buckets=2)
    assert job.run(feeds, ledger, MONDAY) == [MONDAY]
    initial_files = read_part_files(output)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Journal, "mark", interrupt)
        job.run(feeds, ledger, TUESDAY)
    assert job.run(feeds, ledger.filter("loaded_at >= '2024-11-04'")) == [
        TUESDAY,
        WEDNESDAY,
    ]
    assert_same_rows(job.new_keys(), NEW_KEYS)
    keys = job.key_set.read().select("feed", "req_key")
    assert keys.count() == keys.distinct().count()
    final_files = read_part_files(output)
    assert job.run(feeds, ledger) == [] and initial_files.items() < final_files.items()
    assert read_part_files(output) == final_files
    assert_same_rows(
        job.reconcile(feeds, [MONDAY]), [key for key in NEW_KEYS if MONDAY in key]
    )


def test_repacked_key_set_resumes_after_last_processed_day(
    spark, output, feeds, ledger
):
    source = IncrementalLedger(spark, f"{output}/old", buckets=3)
    source.add_jobs(ledger, before=MONDAY)
    source.run(feeds, ledger, TUESDAY)
    source_files = read_part_files(source.output)
    target = IncrementalLedger(spark, f"{output}/new")
    assert (
        main(
            ["repack-keys", source.output, "--output", target.output, "--buckets", "1"]
        )
        == 0
    )
    assert_same_rows(target.key_set.read(), source.key_set.read())
    partitions = [path.parent.name for path in read_part_files(target.output)]
    assert (
        len(set(partitions))
        == len(partitions)
        < len(read_part_files(source.key_set.path))
    )
    assert target.run(feeds, ledger.filter("loaded_at >= '2024-11-05'")) == [WEDNESDAY]
    assert_same_rows(source.new_keys().union(target.new_keys()), NEW_KEYS)
    for existing in (source, target):
        with pytest.raises(FileExistsError):
            source.repack(existing.output)
    assert read_part_files(source.output) == source_files


def test_retried_repack_includes_keys_added_after_interruption(
    spark, output, ledger, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    source = IncrementalLedger(spark, f"{output}/old", buckets=2)
    with pytest.raises(FileNotFoundError, match="no key set"):
        source.repack(f"{output}/new")
    source.add_jobs(ledger, before=MONDAY)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Journal, "mark", interrupt)
        source.repack(f"{output}/new", buckets=3)
    source.add_jobs(ledger, before=WEDNESDAY)
    assert_same_rows(
        source.repack(f"{output}/new").key_set.read(), source.key_set.read()
    )


def test_cli_bootstraps_keys_from_export_and_writes_nothing_if_corrupt(
    spark, tmp_path, output, feeds, ledger
):
    for name, df in {
        "job_ledger": ledger,
        **{f"feed_{f}": feeds[f] for f in feeds},
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    export_path = tmp_path / "ledger.csv"
    content = docs.ledger_bytes("001", "3.0", "4", "2", "N/A")
    start_args = [
        "start-keys",
        str(export_path),
        "--taken-on",
        str(TUESDAY),
        "--output",
        output,
    ]
    export_path.write_bytes(content + b'"cut sho')
    with pytest.raises(Exception, match="cannot read ledger.csv"):
        main(start_args)
    assert not Path(output).exists()
    export_path.write_bytes(content)
    assert (
        main(start_args)
        == main(["reconcile", "--data", str(tmp_path), "--output", output])
        == 0
    )
    new_keys = IncrementalLedger(spark, output).new_keys()
    assert_same_rows(new_keys, [key for key in NEW_KEYS if MONDAY not in key])


def test_bucketed_lookup_avoids_shuffling_stored_keys_and_prunes_partitions(
    spark, tmp_path, capsys
):
    keys_df = spark.range(0, 100_000, 7).toDF("k")
    path = f"{tmp_path}/the client's 100% keys"
    BucketedTable(spark, path, ["k"], keys_df.schema, buckets=3).append(
        keys_df.filter("k % 2 = 0")
    )
    key_table = BucketedTable(spark, path, ["k"], keys_df.schema, buckets=5)
    key_table.append(keys_df.filter("k % 2 = 1"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = key_table.matching(spark.range(0, 200_000, 5).toDF("k"))
        assert sorted(row.k for row in matched_df.collect()) == list(
            range(0, 100_000, 35)
        )
        matched_df.explain()
    above_scan, _, scan = capsys.readouterr().out.partition("FileScan")
    assert "SortMergeJoin" in above_scan and "Exchange" not in above_scan
    assert re.search(
        "Bucketed: true.*PartitionFilters: .*key_range", scan.splitlines()[0]
    )
    assert corrupt_other_ranges(spark, path, 70_000) > 40
    assert values(
        key_table.matching(single_column_table(spark, "k long", [70_000, 70_001])), "k"
    ) == [70_000]
    with pytest.raises(ValueError, match="buckets"):
        compact_appended(spark, path)


def test_compaction_preserves_range_partitions(spark, output):
    df = single_column_table(
        spark, "k string", ["", "7", "JR_10001", "JR_10002", "JR_20001", None]
    )
    key_table = RangePartitionedTable(spark, output, ["k"], df.schema)
    for _ in range(2):
        key_table.append(df)
    compact_appended(spark, output)
    assert_same_rows(key_table.read(), df.union(df))
    matched_df = key_table.matching(df.filter("k = 'JR_10002'"))
    assert (
        values(matched_df, "k") == ["JR_10002"] * 2
        and len(matched_df.inputFiles()) == 1
    )
    assert key_table.matching(df.limit(0)).isEmpty()


def test_lookup_scans_unpartitioned_writes_in_full(spark, output):
    df = single_column_table(spark, "k long", [7, 70_000])
    key_table = RangePartitionedTable(spark, output, ["k"], df.schema)
    append_rows(df, output)
    key_table.append(df)
    assert values(key_table.matching(df.filter("k = 7")), "k") == [7, 7]
    compact_appended(spark, output)
    assert values(key_table.matching(df.filter("k = 7")), "k") == [7, 7]


def test_small_micro_batch_reads_only_matching_partitions(spark, output):
    def make_file_drop(day: int, export_keys, ledger_keys) -> DataFrame:
        export = docs.export_bytes("a", *({"job_req_id": key} for key in export_keys))
        files = {
            "Requisitions.csv": export,
            "report1.csv": docs.ledger_bytes(*ledger_keys),
        }
        modified_at = datetime(2024, 11, day)
        return docs.file_table(
            spark, *(File("inbox/a/1", *f, modified_at) for f in files.items())
        )

    crm_ledger = IncrementalLedger(spark, f"{output}/crm", buckets=2)
    job = FileDropIngestionJob(spark, output, crm_ledger)
    with pytest.raises(FileNotFoundError, match="no key set"):
        find_existing_keys(crm_ledger, "a", spark.range(1).toDF("req_number"))
    jobs = [(str(key), datetime(2024, 1, 1)) for key in range(10_002, 200_000, 10_000)]
    crm_ledger.add_jobs(
        table(spark, "client_req_number string, loaded_at timestamp_ntz", jobs), MONDAY
    )
    job.write(
        make_file_drop(
            4, range(10_000, 200_000, 10_000), range(10_001, 200_000, 10_000)
        ),
        0,
    )
    for table_dir in ("jobs", "ledger_keys", "crm/keys"):
        assert corrupt_other_ranges(spark, f"{output}/{table_dir}", 50_000) > 10
    job.write(make_file_drop(5, range(50_000, 50_005), [50_003]), 1)
    assert values(spark.read.parquet(f"{output}/jobs/write_no=2"), "req_number") == [
        50_004
    ]
