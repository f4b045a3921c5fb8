"""Ingest the files in client inboxes into staging tables.

`files` is a table of files or, for a folder tree, the result of `folder_tree.list_files`.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.classify import first_matching_label
from reqsync.functions.dates import parse_timestamp
from reqsync.functions.keys import lenient_number
from reqsync.functions.numbers import to_number
from reqsync.functions.text import join_fields
from reqsync.layouts import (
    EXPORTS,
    FEED_B_COLUMNS,
    LEDGER_EXPORT,
    SAVED_REVIEW_FILE,
    Layout,
)
from reqsync.operators.joins import new_records
from reqsync.operators.reconcile import LEDGER_KEY
from reqsync.operators.shape import union_by_name, rename_columns_by_position
from reqsync.settings import FileNamePatterns
from reqsync.sinks.tables import overwrite_table
from reqsync.sources.document_store import scan_directory, scan_reviewed
from reqsync.sources.routing import (
    in_inbox,
    inbox_manifest,
    is_export,
    is_ledger,
    newest_files,
)
from reqsync.sources.scan import OK, ScanResult, scan_files
from reqsync.workspace import run_concurrently

KEYED_LEDGER_LAYOUT = replace(LEDGER_EXPORT, required=(LEDGER_KEY,))


@dataclass(frozen=True)
class StagedFeed:
    """A feed's staging tables. `report` holds the `verdict` for each inbox's export and ledger."""

    export: DataFrame
    ledger: DataFrame
    report: DataFrame

    @property
    def inboxes(self) -> DataFrame:
        """One row per `folder`, with `is_usable` set if both its export and ledger are valid."""
        is_usable = F.bool_and(F.col("verdict") == OK)
        return self.report.groupBy("folder").agg(is_usable.alias("is_usable"))

    @property
    def reconcilable(self) -> DataFrame:
        """Export rows from inboxes with a valid ledger. Without one, every key would appear new."""
        return new_records(
            self.export, self.report.filter(F.col("verdict") != OK), "folder"
        )


def stage_scan(scan: ScanResult, staging_path: str, table: str) -> ScanResult:
    """Decode files once and overwrite a staging table with their records and the rejected files."""
    return ScanResult(overwrite_table(scan.rows, f"{staging_path}/{table}"))


def fetch_feed(
    files: DataFrame,
    feed: str,
    staging_path: str,
    file_patterns: FileNamePatterns = FileNamePatterns(),
    export_layout: Layout | None = None,
    ledger_layout: Layout = KEYED_LEDGER_LAYOUT,
) -> StagedFeed:
    """Stage the latest export and the latest ledger from each of a feed's inboxes.

    A missing or rejected file is reported and produces no rows. There is no fallback to an older
    file, since that would present stale requisitions as current. Unless `export_layout` specifies
    otherwise, date cells in any column are staged as dates.
    """
    inbox_files = files.filter(in_inbox(feed))
    export_layout = export_layout or replace(EXPORTS[feed], date_cells=True)

    def stage_latest_files(
        role_filter: Column, layout: Layout, table: str
    ) -> ScanResult:
        return stage_scan(
            scan_files(newest_files(inbox_files.filter(role_filter)), layout),
            staging_path,
            table,
        )

    export_scan, ledger_scan = run_concurrently(
        files.sparkSession,
        lambda: stage_latest_files(
            is_export(feed, file_patterns), export_layout, "export"
        ),
        lambda: stage_latest_files(is_ledger(file_patterns), ledger_layout, "ledger"),
    )
    verdicts_df = union_by_name(
        scan.files.select(
            "folder", F.lit(role).alias("file_role"), "verdict", "record_count"
        )
        for role, scan in (("feed", export_scan), ("ledger", ledger_scan))
    )
    report_df = inbox_manifest(inbox_files, file_patterns).join(
        verdicts_df, ["folder", "file_role"], "left"
    )
    staged_report_df = overwrite_table(
        report_df.fillna("missing", "verdict"), f"{staging_path}/report"
    )
    return StagedFeed(export_scan.records, ledger_scan.records, staged_report_df)


def read_staged_feed(spark: SparkSession, staging_path: str) -> StagedFeed:
    """Read the tables that `fetch_feed` wrote to `staging_path`."""
    export_df, ledger_df, report_df = (
        spark.read.parquet(f"{staging_path}/{table}")
        for table in ("export", "ledger", "report")
    )
    return StagedFeed(
        ScanResult(export_df).records, ScanResult(ledger_df).records, report_df
    )


def fetch_reviewed(
    files: DataFrame, staging_path: str, run_date: date | None = None
) -> ScanResult:
    """Stage the latest file per day and folder under `review/<feed>/`, adding a `feed` column."""
    feed_conditions = {
        feed: F.col("folder").startswith(f"review/{feed}/") for feed in EXPORTS
    }
    review_files = files.withColumn(
        "feed", first_matching_label(feed_conditions)
    ).filter(F.isnotnull("feed"))
    return stage_scan(
        scan_reviewed(review_files, run_date, SAVED_REVIEW_FILE),
        staging_path,
        "reviewed",
    )


def check_exports(files: DataFrame) -> DataFrame:
    """Return the `verdict` and `record_count` of every export, including older versions."""
    return union_by_name(
        scan_files(files.filter(is_export(feed)), layout).files.withColumn(
            "feed", F.lit(feed)
        )
        for feed, layout in EXPORTS.items()
    )


def snapshot_directory(files: DataFrame, output: str) -> DataFrame:
    """Write each folder's distinct active users and record any malformed pages."""
    active_users_df = stage_scan(scan_directory(files), output, "pages").records.filter(
        "is_active"
    )
    columns = ("folder", "user_id", "full_name", "first_name", "last_name", "coach")
    return overwrite_table(
        active_users_df.select(*columns).distinct(), f"{output}/active_users"
    )


def stage_typed_feed_b(feed: DataFrame, staging_path: str) -> DataFrame:
    """Stage feed B with typed keys, dates and hours. `bad_cells` counts parse failures per row."""
    coercions = {
        "req_number": (lenient_number, "requisition_number"),
        "created_at": (parse_timestamp, "requisition_creation_date"),
        "updated_at": (parse_timestamp, "last_update_date"),
        "hours": (to_number, "weekly_hours"),
    }
    typed_df = rename_columns_by_position(feed, FEED_B_COLUMNS).withColumns(
        {name: parse(source) for name, (parse, source) in coercions.items()}
    )
    parse_failures = [
        F.isnull(name) & F.isnotnull(source) for name, (_, source) in coercions.items()
    ]
    manager_name_columns = ["hiring_manager_first_name", "hiring_manager_last_name"]
    derived_columns = {
        "hiring_manager": join_fields(manager_name_columns, " "),
        "req_status": join_fields(["current_phase", "current_state"], " - "),
        "bad_cells": sum(parse_failed.cast("int") for parse_failed in parse_failures),
    }
    return overwrite_table(
        typed_df.withColumns(derived_columns), f"{staging_path}/feed_b_typed"
    )
