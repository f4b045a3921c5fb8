"""Queries that replay a table through a streaming job and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.operators.shape import union_by_name, map_columns
from reqsync.settings import FileNamePatterns
from reqsync.sources.routing import is_export
from reqsync.sources.tables import read_table, read_tables
from reqsync.streaming.drops import FileDropIngestionJob, ExportFileIngestionJob
from reqsync.streaming.intake import ContactIngestionJob, RequisitionIngestionJob
from reqsync.streaming.monitors import (
    CurrentRequisitionsMonitor,
    ExportCountsMonitor,
    LatestBatchesMonitor,
)
from reqsync.streaming.replay import replay
from reqsync.workspace import new_scratch_path


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def stream_intake_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed A's open requisitions, appending each new job exactly once."""
    job = RequisitionIngestionJob(
        spark,
        new_scratch_path(spark, "intake"),
        lambda: read_table(spark, data_dir, "job_ledger"),
    )
    return replay(read_table(spark, data_dir, "feed_a"), "received_at", job)


def stream_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per inbox as feed A's export files arrive."""
    exports = read_table(spark, data_dir, "drop_files").filter(is_export("a"))
    return replay(
        exports,
        "modified_at",
        ExportFileIngestionJob(spark, new_scratch_path(spark, "files")),
    )


def stream_drops_to_new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed A's export and ledger files from all sites, appending new jobs exactly once."""
    job = FileDropIngestionJob(
        spark,
        new_scratch_path(spark, "drops"),
        lambda: read_table(spark, data_dir, "job_ledger"),
        FileNamePatterns(ledger=("report1", "Loaded Jobs")),
    )
    files = union_by_name(read_tables(spark, data_dir, "drop_files", "annex_files"))
    return replay(job.transform(files), "modified_at", job)


def stream_create_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each missing contact once as reviewed rows are saved; output names are lowercased."""
    reviewed_df, contacts = read_tables(
        spark, data_dir, "reviewed_rows", "crm_contacts"
    )
    job = ContactIngestionJob(
        spark, new_scratch_path(spark, "contact-intake"), contacts
    )
    return map_columns(
        replay(reviewed_df, "saved_at", job),
        name_key=F.lower("full_name"),
        first_name=F.lower("first_name"),
        last_name=F.lower("last_name"),
        contact_id="contact_id",
    )


def stream_export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per feed B export and business unit, including late-arriving rows."""
    job = ExportCountsMonitor(
        spark, new_scratch_path(spark, "export-counts"), _default_parallelism(spark)
    )
    return replay(read_table(spark, data_dir, "feed_b"), "received_at", job)


def stream_latest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each review batch, with its pre-load checks."""
    job = LatestBatchesMonitor(
        spark, new_scratch_path(spark, "latest-batches"), _default_parallelism(spark)
    )
    return replay(read_table(spark, data_dir, "reviewed_rows"), "saved_at", job)


def stream_collapse_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current row of each feed C requisition as applications arrive."""
    job = CurrentRequisitionsMonitor(
        spark,
        new_scratch_path(spark, "current-requisitions"),
        _default_parallelism(spark),
    )
    return replay(read_table(spark, data_dir, "feed_c"), "received_at", job)
