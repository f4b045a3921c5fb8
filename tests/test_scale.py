"""Cluster scalability tests covering data skew, shuffle size, scan pruning and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync import workspace
from reqsync.operators.joins import (
    flag_existing_keys,
    keep_keys,
    new_records,
    intersect_keys,
    anti_join_history,
)
from reqsync.operators.spelling import fuzzy_match_names
from reqsync.plans.estimates import find_frequent_values
from reqsync.plans.publish import publish_revisions
from reqsync.queries.catalog import QUERIES
from reqsync.sinks.review_store import ReviewStore
from reqsync.sinks.tables import KeyedTable
from reqsync.sources.document_store import scan_ledgers, scan_reviewed
from reqsync.sources.tables import read_table
from reqsync.streaming.drops import ExportFileIngestionJob
from reqsync.streaming.monitors import LatestBatchesMonitor
from tests import documents as docs
from tests.support import assert_same_rows, configured
from tests.tables import MONDAY, TUESDAY, reviewed

# Make small tables behave as if they were too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
}


@pytest.fixture
def executed_plan(capsys):
    def explain(df: DataFrame) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def max_shuffle_rows(plan: str) -> float:
    return max(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)))


@pytest.mark.parametrize(
    "join", [keep_keys, new_records, lambda *args: flag_existing_keys(*args, "found")]
)
def test_skewed_join_key_is_split_across_tasks(spark, executed_plan, join):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(id::string) AS v"
    )
    keys_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS k")
    with configured(spark, LARGE_DATA_CONF):
        joined_df = join(skewed_df, keys_df, "k")
        agg_df = (
            joined_df.groupBy("k")
            .agg(F.max(F.struct("*")).alias("row"))
            .agg(F.max("row"))
        )
        assert "skew=true" in executed_plan(agg_df)


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_contained_ids",
        "resolve_user_ids",
        "resolve_employee_ids",
        "first_user_matches",
        "suggest_owner_spellings",
        "ledger_owner_audit",
        "unloaded_backlog_age",
        "price_feed_b",
        "approx_new_key_screen",
        "compare_current_with_retired",
    ],
)
def test_matching_avoids_nested_loop_joins_and_python_udfs(
    spark, data_root, executed_plan, name
):
    plan = executed_plan(QUERIES[name](spark, f"{data_root}/sf0.001"))
    assert not re.search("NestedLoop|Cartesian|Python|MapInArrow", plan)


def test_small_batch_filters_large_history_before_shuffle(spark, executed_plan):
    history_df, batch_df = (
        spark.range(size).selectExpr("id * 2 AS k") for size in (3_000_000, 5)
    )
    assert (
        max_shuffle_rows(executed_plan(intersect_keys(history_df, batch_df, "k"))) <= 5
    )


def test_single_day_anti_join_avoids_full_ledger_shuffle(spark, executed_plan):
    ledger_df = spark.range(3_000_000).selectExpr("id * 2 AS k")
    daily_df = spark.range(3_000_000).selectExpr("id AS k").filter("k % 100000 = 0")
    assert (
        max_shuffle_rows(executed_plan(anti_join_history(daily_df, ledger_df, "k")))
        <= 30
    )


@pytest.mark.parametrize(
    "typed, known, most_keys",
    [(10, 1000, 28_000), (1000, 1000, 84_000), (1000, 10, 28_000)],
)
def test_fuzzy_match_generates_fewer_keys_per_name_on_larger_side(
    spark, executed_plan, typed, known, most_keys
):
    def make_names(count: int, column: str) -> DataFrame:
        return spark.range(count).selectExpr(f"left(md5(id::string), 16) AS {column}")

    matches_df = fuzzy_match_names(
        make_names(typed, "t"), "t", make_names(known, "k"), "k"
    )
    assert max_shuffle_rows(executed_plan(matches_df)) == most_keys


def test_micro_batch_avoids_full_history_shuffle(
    spark, output, executed_plan, monkeypatch
):
    def make_exports(count: int) -> DataFrame:
        content = docs.export_bytes(
            "a", *({"job_req_id": str(key)} for key in range(count))
        )
        files = (
            docs.File(f"inbox/a/{site}", "Requisitions", content)
            for site in range(count)
        )
        return docs.file_table(spark, *files)

    def make_batches(count: int) -> DataFrame:
        return reviewed(spark, *({"batch_id": batch_id} for batch_id in range(count)))

    jobs = {
        ExportFileIngestionJob(spark, output): make_exports,
        LatestBatchesMonitor(spark, output): make_batches,
    }
    for job, make_input in jobs.items():
        for batch_no in range(2):
            job.write(job.transform(make_input(100)), batch_no)
    plans = []
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda _, df, __: plans.append(executed_plan(df))
    )
    for job, make_input in jobs.items():
        job.write(job.transform(make_input(1)), 2)
    assert [max_shuffle_rows(plan) <= 3 for plan in plans] == [True, True]


def test_sketch_merging_is_distributed_across_tasks(spark):
    df = spark.range(10_000, numPartitions=70).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS v"
    )
    frequent_df = find_frequent_values(df, ["v"])
    assert frequent_df.collect() == [("v", "0", 3334, 10_000)]
    assert spark.read.parquet(*frequent_df.inputFiles()).count() == 3


def test_files_are_scanned_once_and_old_versions_dropped_before_shuffle(
    spark, data_root, capsys
):
    files_df = read_table(spark, f"{data_root}/sf0.001", "drop_files")
    scan_ledgers(files_df).rows.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    scan_reviewed(files_df).rows.explain()
    assert re.search(
        "WindowGroupLimit.*Partial", capsys.readouterr().out.rpartition("Exchange")[2]
    )


def test_replace_materialized_deletes_only_previous_intermediate_table(spark, output):
    spark.range(3).write.parquet(output)
    external_df = spark.read.parquet(output)
    first_df = workspace.replace_materialized(external_df, external_df)
    old_files = first_df.inputFiles()
    assert (
        workspace.replace_materialized(first_df, first_df).count()
        == spark.read.parquet(output).count()
        == 3
    )
    assert not any(workspace.exists(spark, path) for path in old_files)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_root, executed_plan
):
    plan = executed_plan(QUERIES["stale_open_jobs"](spark, f"{data_root}/sf0.001"))
    assert "EqualTo(job_status,Open)" in plan and "hiring_manager_comment" not in plan


def test_review_store_read_by_date_prunes_partitions(spark, output, executed_plan):
    reviewed_df = reviewed(spark, {}, {"batch_id": 2, "run_date": TUESDAY})
    store = ReviewStore(spark, output, reviewed_df.schema)
    store.publish(reviewed_df)
    assert re.search(
        r"PartitionFilters: .*= 2024-11-04", executed_plan(store.read("a", MONDAY))
    )


def test_publish_scans_input_twice_regardless_of_revision_count(spark, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    revisions = [{"batch_id": 1, "revision": revision} for revision in (10, None, 2, 1)]
    reviewed_df = reviewed(spark, *revisions, {"batch_id": 2, "revision": 2})
    store = ReviewStore(spark, output, reviewed_df.schema)
    publish_revisions(reviewed_df.mapInArrow(count_rows, reviewed_df.schema), store)
    assert rows_read.value == 2 * reviewed_df.count()
    assert_same_rows(store.read().select("batch_id", "revision"), [(1, 10), (2, 2)])


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    paths = workspace.materialize(spark.range(3)).inputFiles()
    assert paths and all(shared_folder in path for path in paths)


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
