"""Queries that reconcile the feeds and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from reqsync.layouts import KEY_COLUMNS
from reqsync.operators.reconcile import LEDGER_KEY, check_key_presence
from reqsync.plans import ledger as audits
from reqsync.plans.growing_ledger import IncrementalLedger
from reqsync.queries import read_feeds
from reqsync.sources.tables import read_table, read_tables
from reqsync.workspace import new_scratch_path


def split_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine non-numeric keys and normalize each job's key to every feed's format."""
    ledger = read_table(spark, data_dir, "job_ledger")
    audits.quarantine_non_numeric_keys(ledger, new_scratch_path(spark, "ledger"))
    return audits.normalize_ledger_keys(ledger)


def new_keys_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys across all feeds that are missing from the ledger."""
    return audits.new_keys(
        read_feeds(spark, data_dir), read_table(spark, data_dir, "job_ledger")
    )


def reconcile_growing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each export's keys missing from the ledger that morning, using a persisted key set.

    Runs in three increments: the first day, a catch-up run, and the last day.
    """
    feeds = read_feeds(spark, data_dir)
    ledger = read_table(spark, data_dir, "job_ledger")
    job = IncrementalLedger(spark, new_scratch_path(spark, "growing-ledger"))
    pending_dates = job.due_days(feeds)
    for end_date in sorted({*pending_dates[:1], *pending_dates[-2:]}):
        job.run(feeds, ledger, end_date)
    return job.new_keys().withColumnRenamed("run_date", "export_date")


def feed_ledger_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known keys, new keys and rows without a key in each export."""
    return audits.count_ledger_overlap(
        read_feeds(spark, data_dir), read_table(spark, data_dir, "job_ledger")
    )


def reconcile_contained_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed C id as known, new, or shadowed (a substring of a longer id)."""
    return audits.classify_ids_by_substring(
        *read_tables(spark, data_dir, "feed_c", "job_ledger")
    )


def probe_reviewed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each reviewed key for an exact string match in the ledger and in each feed."""
    reviewed, ledger = read_tables(spark, data_dir, "reviewed_rows", "job_ledger")
    feeds = {f"feed_{name}": feed for name, feed in read_feeds(spark, data_dir).items()}
    key_cols = [LEDGER_KEY, *KEY_COLUMNS.values()]
    key_presence = check_key_presence(
        reviewed, {"ledger": ledger} | feeds, key_cols, last_seen="export_date"
    )
    return key_presence.withColumnRenamed("export_date", "last_export")


def unloaded_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of feed B's open, unloaded requisitions per business unit."""
    return audits.compute_backlog_age(
        *read_tables(spark, data_dir, "feed_b", "job_ledger")
    )


def days_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay before each feed's open requisitions are loaded into the CRM."""
    feeds = read_feeds(spark, data_dir)
    ledger = read_table(spark, data_dir, "job_ledger")
    return audits.compute_load_delays(feeds, ledger)


def double_loaded_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requisitions that were loaded more than once."""
    return audits.find_duplicate_loads(read_table(spark, data_dir, "job_ledger"))


def stale_open_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs still open in the CRM that feed A no longer lists as open."""
    return audits.find_stale_jobs(*read_tables(spark, data_dir, "job_ledger", "feed_a"))


def requisition_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root talent-pool requisition of each feed B requisition."""
    return audits.find_root_requisitions(
        *read_tables(spark, data_dir, "feed_b", "job_ledger")
    )
