"""Validation and publishing steps of the daily job, shared by all feeds.

A job's output directory contains, per run date:

    audit/    every prepared row, typed and with its internal column names
    review/   the dated files for manual review, which are also the input to the load
    rejects/  the feed rows that could not be prepared, with a reason
    runs/     one row of counts and the outcome

Rerunning a date overwrites that date in all four and leaves other dates unchanged.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync import layouts
from reqsync.functions.classify import first_matching_label
from reqsync.operators.joins import new_records
from reqsync.operators.quality import check_row_limit
from reqsync.operators.shape import (
    union_by_name,
    count_by_day,
    filter_not_in,
    list_days,
    map_columns,
)
from reqsync.sinks.csv_files import list_csv_files, write_csv
from reqsync.sinks.review_store import ReviewStore
from reqsync.sinks.tables import overwrite_date_partitions, overwrite_table
from reqsync.sinks.workbooks import list_workbooks, write_workbooks
from reqsync.sources.scan import scan_files
from reqsync.sources.tables import single_row_table
from reqsync.workspace import materialize, run_concurrently

# The format and the columns of each job's review files.
REVIEW_FILES = {
    "a": (layouts.CSV, layouts.BATCH_A_COLUMNS),
    "b": (layouts.XLSX, layouts.BATCH_B_COLUMNS),
    "b0": (layouts.CSV, layouts.RETIRED_BATCH_B_COLUMNS),
    "c": (layouts.CSV, layouts.BATCH_C_COLUMNS),
}

RUN_COUNTS = ("rows_read", "rejected_rows", "batch_rows", "warnings")


@dataclass(frozen=True)
class Draft:
    """A job's transformed output for `feed`, before it is validated or written.

    `count_warnings` aggregates `rows` into a `warnings` count per `run_date`. Its input includes
    the rows matching `excluded_keys`, which are audited but not published.
    """

    job: str
    feed: DataFrame
    rows: DataFrame
    rejects: DataFrame
    row_cap: int | None = None
    excluded_keys: Sequence = ()
    count_warnings: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class PublishResult:
    batch: DataFrame
    rejects: DataFrame
    runs: DataFrame


def run_outcome(new_rows_col: str, warnings_col: str) -> Column:
    conditions = {
        "none_new": F.col(new_rows_col) == 0,
        "ready_with_warning": F.col(warnings_col) > 0,
    }
    return first_matching_label(conditions, "ready")


def workbook_title(job: str) -> str:
    return f"Batch {job.upper()}"


def publish(
    draft: Draft, output_dir: str, run_dates: Sequence[date] | None = None
) -> PublishResult:
    """Write each run's batch, rejects and report. A batch over the row limit is blocked entirely.

    Covers every export date in the feed, plus any `run_dates`, even those with no export.
    """
    spark = draft.feed.sparkSession
    rows_read = dict.fromkeys(run_dates or (), 0) | count_by_day(
        draft.feed, "export_date"
    )
    dates = sorted(rows_read)
    dated_rejects = draft.rejects.withColumnRenamed("export_date", "run_date")
    audit_rows, rejects = run_concurrently(
        spark,
        lambda: overwrite_date_partitions(draft.rows, f"{output_dir}/audit", dates),
        lambda: overwrite_date_partitions(
            dated_rejects, f"{output_dir}/rejects", dates
        ),
    )
    eligible_rows = filter_not_in(audit_rows, "client_req_number", draft.excluded_keys)
    batch_sizes = check_row_limit(eligible_rows, draft.row_cap, ["run_date"])
    batch = filter_not_in(
        eligible_rows,
        "run_date",
        list_days(batch_sizes.filter("is_blocked"), "run_date"),
    )
    metrics = [
        map_columns(rejects, "run_date", rejected_rows=F.lit(1)),
        batch_sizes.withColumnRenamed("row_count", "batch_rows"),
        *([draft.count_warnings(audit_rows)] if draft.count_warnings else []),
    ]
    runs, _ = run_concurrently(
        spark,
        lambda: overwrite_date_partitions(
            _build_run_report(rows_read, metrics), f"{output_dir}/runs", dates
        ),
        lambda: _write_review_files(draft.job, batch, dates, f"{output_dir}/review"),
    )
    return PublishResult(batch, rejects, runs)


def _build_run_report(
    rows_read: Mapping[date, int], metrics: Sequence[DataFrame]
) -> DataFrame:
    dates = F.lit(list(rows_read)).cast("array<date>")
    counts = F.lit(list(rows_read.values())).cast("array<long>")
    base_counts = single_row_table(metrics[0].sparkSession).select(
        F.inline(F.arrays_zip(dates, counts)).alias("run_date", "rows_read"),
        F.lit(0).alias("warnings"),
    )
    totals = (
        union_by_name([base_counts, *metrics])
        .groupBy("run_date")
        .agg(
            *(F.zeroifnull(F.sum(column)).alias(column) for column in RUN_COUNTS),
            F.bool_or("is_blocked").alias("is_blocked"),
        )
    )
    unblocked_outcome = run_outcome("batch_rows", "warnings")
    outcome = F.when(F.col("is_blocked"), "blocked").otherwise(unblocked_outcome)
    return map_columns(totals, "run_date", *RUN_COUNTS, outcome=outcome)


def _write_review_files(
    job: str, batch: DataFrame, run_dates: Sequence[date], review_dir: str
) -> None:
    file_format, columns = REVIEW_FILES[job]
    if file_format == layouts.XLSX:
        write_workbooks(batch, review_dir, workbook_title(job), columns, run_dates)
    else:
        runs = [(job, run_date) for run_date in run_dates]
        write_csv(batch.withColumn("feed", F.lit(job)), review_dir, columns, runs)


def read_review_files(
    spark: SparkSession, job: str, output_dir: str, run_date: date | None = None
) -> DataFrame:
    """Read a job's saved review files, for one run date or all, into the load's input schema.

    Reviewers may have reordered or added columns. An unreadable file raises an error, since
    loading only the remaining files would silently drop its jobs.
    """
    file_format, _ = REVIEW_FILES[job]
    if file_format == layouts.XLSX:
        files = list_workbooks(spark, f"{output_dir}/review", workbook_title(job))
    else:
        files = list_csv_files(spark, f"{output_dir}/review", job)
    if run_date is not None:
        files = files.filter(F.col("run_date") == run_date)
    layout = replace(
        layouts.SAVED_REVIEW_FILE, required=("client_req_number",), date_cells=True
    )
    rows = scan_files(files, layout).records_or_fail
    return map_columns(
        rows,
        "folder",
        "file_name",
        "run_date",
        *layouts.REVIEW_CELLS,
        feed=F.lit(layouts.FEED_OF_JOB[job]),
    )


def publish_revisions(reviewed: DataFrame, store: ReviewStore) -> None:
    """Publish saved revisions in revision order, each overwriting the previous one."""
    store.publish_in_turn(reviewed, "revision")


def publish_within_row_limit(
    df: DataFrame, store: ReviewStore, row_limit: int, output_dir: str
) -> DataFrame:
    """Publish batches of up to `row_limit` rows, and write each batch's size and `is_blocked`."""
    df = materialize(df)
    batch_sizes = overwrite_table(
        check_row_limit(df, row_limit, ["batch_id"]), f"{output_dir}/batch_sizes"
    )
    # Materialize so Spark knows this side is small and drops the blocked batches' many rows at
    # the scan instead of shuffling them.
    blocked_batches = materialize(batch_sizes.filter("is_blocked"))
    store.publish(new_records(df, blocked_batches, "batch_id"))
    return batch_sizes
