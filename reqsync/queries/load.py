"""Queries that load reviewed batches into the CRM."""

from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.classify import first_matching_label
from reqsync.operators.contacts import CREATED
from reqsync.operators.joins import lookup_join
from reqsync.operators.ranking import get_latest_revisions
from reqsync.operators.shape import (
    union_by_name,
    fill_defaults,
    map_columns,
    filter_not_null,
)
from reqsync.plans.load import (
    MANAGER_COLUMNS,
    BulkLoad,
    Crm,
    Loaded,
    PlannedLoad,
    job_key,
    build_job_payloads,
    prepare_load_lines,
    load_feed,
    load_feeds,
    load_saved_files,
    plan_load,
    find_preflight_rejects,
)
from reqsync.queries import SETTINGS
from reqsync.queries.unsteady_crm import FlakyCrm
from reqsync.sinks.delivery import (
    FAILED,
    REFUSED,
    SENT,
    OutageError,
    SendPolicy,
    deliver,
)
from reqsync.sinks.folder_writer import FolderWriter, read_delivered
from reqsync.sinks.tables import overwrite_table
from reqsync.sources.tables import read_table, read_tables
from reqsync.workspace import qualify_path, run_concurrently, new_scratch_path

# Maximum job name length accepted by the external CRM.
JOB_NAME_LENGTH = 80

_ACCOUNTS = {feed: SETTINGS[feed].crm for feed in ("a", "b", "c")}


def _batches_and_crm(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Crm]:
    reviewed, *snapshots = read_tables(
        spark, data_dir, "reviewed_rows", "job_ledger", "crm_users", "crm_contacts"
    )
    return get_latest_revisions(reviewed), Crm(
        *snapshots, new_scratch_path(spark, "crm")
    )


def _load(spark: SparkSession, data_dir: str, feed: str) -> tuple[DataFrame, Crm]:
    batches, crm = _batches_and_crm(spark, data_dir)
    return load_feed(feed, batches, crm, _ACCOUNTS[feed]).jobs, crm


def _combine_sent_and_rejected_jobs(load_results: dict[str, Loaded]) -> DataFrame:
    """Union the jobs recorded as sent with those the writer refused or failed to send."""
    return union_by_name(
        df.select(
            F.lit(feed).alias("feed"),
            F.col("req_number").cast("string").alias("req_key"),
            outcome.alias("outcome"),
            job_key(feed),
        )
        for feed, result in load_results.items()
        for outcome, df in (
            (F.lit(SENT), result.jobs),
            (
                F.col("reason"),
                result.rejects.filter(F.col("reason").isin(REFUSED, FAILED)),
            ),
        )
    )


def _replace_new_contact_ids(jobs: DataFrame, crm: Crm) -> DataFrame:
    """For contacts created by the load, null out `contact_id` and put the name in `new_contact`."""
    new_contacts = map_columns(
        crm.contact_book.created(), "contact_id", new_contact=F.lower("full_name")
    )
    existing_id = F.when(F.col("new_contact").isNull(), F.col("contact_id"))
    return lookup_join(jobs, new_contacts, "contact_id").withColumn(
        "contact_id", existing_id
    )


def load_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed A's reviewed batches and return the loaded jobs."""
    return _replace_new_contact_ids(*_load(spark, data_dir, "a")).select(
        "req_number",
        "job_name",
        "owner_id",
        "contact_id",
        "new_contact",
        "department_number",
        "flsa",
        "state_area",
        "regional_area",
        "salary_high",
    )


def load_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed B's reviewed batches and return the loaded jobs."""
    return _replace_new_contact_ids(*_load(spark, data_dir, "b")).select(
        "req_number",
        "job_name",
        "owner_id",
        "coach_id",
        "contact_id",
        F.col("budgeted_start_date").alias("start_date"),
        "position_number",
        "salary_high",
        "project",
        "flsa",
        F.col("record_type_id").alias("record_type"),
    )


def load_feed_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed C's reviewed batches and return the loaded jobs."""
    return _replace_new_contact_ids(*_load(spark, data_dir, "c")).select(
        "req_number",
        "job_name",
        "owner_id",
        "contact_id",
        "new_contact",
        "department_number",
        "flsa",
        "pay_grade",
        "job_family",
        "salary_high",
    )


def load_saved_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load jobs for all feeds directly from the CSV files and workbooks saved by reviewers."""
    files, *snapshots = read_tables(
        spark, data_dir, "annex_files", "job_ledger", "crm_users", "crm_contacts"
    )
    crm = Crm(*snapshots, new_scratch_path(spark, "crm"))
    load_results, _ = load_saved_files(_ACCOUNTS, files, crm)
    jobs = union_by_name(
        map_columns(
            result.jobs,
            "job_name",
            "owner_id",
            "contact_id",
            feed=F.lit(feed),
            req_key=F.col("req_number").cast("string"),
            salary_high=F.col("salary_high").cast("double"),
            start_date=(
                "budgeted_start_date" if feed == "b" else F.lit(None).cast("date")
            ),
        )
        for feed, result in load_results.items()
    )
    return _replace_new_contact_ids(jobs, crm).select(
        "feed",
        "req_key",
        "job_name",
        "owner_id",
        "contact_id",
        "salary_high",
        "start_date",
    )


def send_resolved_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's state in the external CRM after an interrupted run is retried."""
    batches, crm = _batches_and_crm(spark, data_dir)
    writer = FolderWriter(
        new_scratch_path(spark, "outbox"), max_lengths={"job_name": JOB_NAME_LENGTH}
    )
    lines = prepare_load_lines(batches, list(_ACCOUNTS), crm)
    # Simulate a worst-case interruption: feed A's jobs are sent but not yet recorded as sent.
    plan_load("a", lines, crm, _ACCOUNTS["a"]).begin().send(writer)
    jobs = _combine_sent_and_rejected_jobs(
        load_feeds(_ACCOUNTS, lines, crm, writer=writer)
    )
    payload_schema = (
        "job_name string, owner_id long, salary_high double, contact_id long"
    )
    delivered = read_delivered(spark, writer.folder, payload_schema)
    delivered = _replace_new_contact_ids(
        delivered.withColumn("has_contact", F.isnotnull("contact_id")), crm
    )
    output_cols = ("job_name", "owner_id", "salary_high", "contact_id", "has_contact")
    return (
        lookup_join(jobs, delivered, "delivery_key")
        .groupBy("feed", "req_key", "outcome")
        .agg(
            F.count("has_contact").alias("stored_records"),
            *(F.max(name).alias(name) for name in output_cols),
        )
    )


def load_past_failing_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's outcome with a flaky CRM client, after a first run during an outage."""
    batches, crm = _batches_and_crm(spark, data_dir)
    client = FlakyCrm(new_scratch_path(spark, "outbox"))
    policy = SendPolicy(passing=(ConnectionError,), max_attempts=3, first_pause=0.01)
    with suppress(OutageError):
        load_feeds(
            _ACCOUNTS, batches, crm, writer=replace(client, is_down=True), policy=policy
        )
    jobs = (
        _combine_sent_and_rejected_jobs(
            load_feeds(_ACCOUNTS, batches, crm, writer=client, policy=policy)
        )
        .groupBy("feed", "req_key", "outcome", "delivery_key")
        .agg(F.count_if(F.col("outcome") != SENT).alias("reject_records"))
    )
    delivered_counts = (
        read_delivered(spark, client.folder, "job_name string")
        .groupBy("delivery_key")
        .count()
    )
    return map_columns(
        jobs.join(delivered_counts, "delivery_key", "left"),
        "feed",
        "req_key",
        "outcome",
        stored_records=F.zeroifnull("count"),
        reject_records="reject_records",
    )


def load_feeds_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs and contacts per hiring manager after three loaders create them concurrently."""
    batches, crm = _batches_and_crm(spark, data_dir)
    crm = replace(crm, contacts=overwrite_table(crm.contacts, f"{crm.root}/directory"))

    def execute_load(plan: PlannedLoad) -> DataFrame:
        """Commit the load and return its jobs, each with the manager from its source row."""
        manager = F.lower(MANAGER_COLUMNS[plan.feed])
        manager_names = map_columns(plan.decisions.keys, "req_number", name_key=manager)
        jobs = plan.begin().commit().jobs.join(manager_names, "req_number")
        return map_columns(jobs, "name_key", "contact_id", feed=F.lit(plan.feed))

    # Force the worst-case race condition: every loader reads the contacts before any inserts.
    plans = run_concurrently(
        spark,
        *(
            partial(plan_load, feed, batches, crm, _ACCOUNTS[feed])
            for feed in _ACCOUNTS
        ),
    )
    jobs = union_by_name(
        run_concurrently(spark, *(partial(execute_load, plan) for plan in plans))
    )
    managers = (
        filter_not_null(jobs, "name_key")
        .groupBy("name_key")
        .agg(
            *(
                F.count_if(F.col("feed") == feed).alias(f"jobs_{feed}")
                for feed in _ACCOUNTS
            ),
            F.count_distinct("contact_id").alias("linked_contacts"),
            F.min("contact_id").alias("contact_id"),
        )
    )
    name_key = F.lower("full_name").alias("name_key")
    existing_ids = crm.contacts.groupBy(name_key).agg(
        F.min("contact_id").alias("existing_id")
    )
    added_counts = (
        crm.contact_book.created()
        .groupBy(name_key)
        .agg(F.count("*").alias("added_contacts"))
    )
    contacts = managers.join(existing_ids, "name_key", "left").join(
        added_counts, "name_key", "left"
    )
    outcomes = {
        "found": F.isnotnull("existing_id"),
        CREATED: F.col("added_contacts") > 0,
    }
    return fill_defaults(contacts, {"added_contacts": 0}).select(
        "name_key",
        first_matching_label(outcomes, "failed").alias("outcome"),
        "existing_id",
        "jobs_a",
        "jobs_b",
        "jobs_c",
        "added_contacts",
        "linked_contacts",
        "contact_id",
    )


def preflight_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewed rows that the next load would reject, with the reason."""
    reviewed, *snapshots = read_tables(
        spark, data_dir, "reviewed_rows", "job_ledger", "crm_users"
    )
    return find_preflight_rejects(get_latest_revisions(reviewed), *snapshots).select(
        "feed", "client_req_number", "job_name", "record_owner", "copies", "reason"
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by feed and outcome for a bulk load stopped after its first feed and resumed."""
    reviewed, ledger = read_tables(spark, data_dir, "reviewed_rows", "job_ledger")
    load_args = (
        get_latest_revisions(reviewed),
        ledger,
        new_scratch_path(spark, "bulk-load"),
    )
    next(BulkLoad(*load_args).steps())
    return BulkLoad(*load_args).run()


def deliver_job_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send feed B's JSON job payloads to a `FolderWriter` and return each with its status."""
    output_dir = qualify_path(spark, new_scratch_path(spark, "delivery"))
    reviewed = get_latest_revisions(read_table(spark, data_dir, "reviewed_rows"))
    writer = FolderWriter(
        f"{output_dir}/payloads", required=("client_req_number", "job_name")
    )
    receipts = deliver(
        build_job_payloads(reviewed, SETTINGS["b"].crm), writer, output_dir
    )
    return map_columns(
        receipts.withColumn(
            "members", F.map_values(F.from_json("payload", "map<string,string>"))
        ),
        "batch_id",
        "client_req_number",
        "record_variant",
        "payload",
        member_count=F.size("members"),
        null_members=F.size(F.filter("members", F.isnull)),
        delivered="delivered",
    )
