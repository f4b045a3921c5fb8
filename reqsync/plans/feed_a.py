"""Feed A: requisitions with numeric keys, a free-text location and a free-text salary range."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import all_matching_labels, is_open
from reqsync.functions.keys import strict_number
from reqsync.functions.names import resolve_alias_by_substring
from reqsync.functions.numbers import range_midpoint
from reqsync.functions.text import WORD_CHARACTERS, has_two_runs, parse_location
from reqsync.functions.titles import job_label
from reqsync.layouts import BATCH_A_COLUMNS, CSV, EXPORTS
from reqsync.operators.joins import anti_join_history
from reqsync.operators.quality import check_range
from reqsync.operators.reconcile import (
    LEDGER_KEY,
    ledger_keys,
    split_numeric_keys,
    with_req_number,
)
from reqsync.operators.shape import (
    add_constants,
    union_by_name,
    filter_days,
    list_days,
    map_columns,
)
from reqsync.plans.fetch import KEYED_LEDGER_LAYOUT, fetch_feed
from reqsync.plans.ledger import quarantine_non_numeric_keys
from reqsync.plans.publish import Draft, PublishResult, publish, run_outcome
from reqsync.settings import PAY_LIMITS, FeedASettings
from reqsync.sinks.tables import overwrite_date_partitions, overwrite_table
from reqsync.workspace import materialize, run_concurrently


def open_rows(feed: DataFrame) -> DataFrame:
    """Return open requisitions with the key parsed as `req_number` (null if non-numeric)."""
    return with_req_number(feed.filter(is_open("a")), "a")


def filter_unloaded_requisitions(
    feed: DataFrame, loaded_keys_df: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Return open requisitions with a non-null `req_number` that is not in `loaded_keys_df`."""
    keyed_df = open_rows(feed).filter(F.isnotnull("req_number"))
    return anti_join_history(keyed_df, loaded_keys_df, [*extra_join_keys, "req_number"])


def validation_errors() -> Column:
    """Return a column listing each row's failed validation checks; empty for a valid row."""
    error_conditions = {
        "bad_key": strict_number("job_req_id").isNull(),
        "bad_location": ~has_two_runs("job_location", WORD_CHARACTERS),
        "bad_salary": ~has_two_runs("salary_range", "0-9"),
        "no_recruiter": F.col("recruiter").isNull(),
    }
    return all_matching_labels(error_conditions)


def draft_feed_a(feed: DataFrame, ledger: DataFrame, settings: FeedASettings) -> Draft:
    """Build a draft of cleaned open requisitions not in the ledger. Duplicates are preserved."""
    unloaded_df = anti_join_history(
        open_rows(feed), ledger_keys(ledger, "a"), "req_number"
    )
    validated_df = materialize(unloaded_df.withColumn("reason", validation_errors()))
    is_valid = F.col("reason") == ""
    location = parse_location("job_location")
    cleaned_df = map_columns(
        validated_df.filter(is_valid),
        "hiring_manager",
        run_date="export_date",
        client_req_number="req_number",
        job_name=job_label("external_title", "req_number"),
        record_owner=resolve_alias_by_substring("recruiter", settings.owner_aliases),
        department_number="job_region",
        contact="hiring_manager_comment",
        regional_area=location["regional_area"],
        state_area=location["state_area"],
        flsa=F.lit("Exempt"),
        pay_grade="local_pay_grade",
        salary_high=range_midpoint("salary_range"),
    )
    return Draft(
        job="a",
        feed=feed,
        rows=add_constants(cleaned_df, asdict(settings.stamps)).select(
            "run_date", *BATCH_A_COLUMNS
        ),
        rejects=validated_df.filter(~is_valid).select(*feed.columns, "reason"),
        row_cap=settings.row_cap,
        excluded_keys=settings.excluded_keys,
        count_warnings=lambda batch: map_columns(
            check_range(batch, "salary_high", settings.pay_limits, ["run_date"]),
            "run_date",
            warnings=F.col("below_rows") + F.col("above_rows"),
        ),
    )


def prepare_feed_a(
    feed: DataFrame,
    ledger: DataFrame,
    settings: FeedASettings,
    output: str,
    run_dates: Sequence[date] | None = None,
) -> PublishResult:
    """Publish a dated CSV batch for each export date in `run_dates` (default: all dates)."""
    feed = filter_days(feed, "export_date", run_dates)
    publish_result, _ = run_concurrently(
        feed.sparkSession,
        lambda: publish(draft_feed_a(feed, ledger, settings), output, run_dates),
        lambda: quarantine_non_numeric_keys(ledger, f"{output}/ledger"),
    )
    return publish_result


def prepare_inboxes(files: DataFrame, output: str) -> DataFrame:
    """Publish the open requisitions in each inbox's latest export that are not in its own ledger.

    A batch's `run_date` is the modification date of its export file.
    """
    required_columns = (
        "job_req_id",
        "external_title",
        "requisition_status",
        "recruiter",
    )
    staged = fetch_feed(
        files,
        "a",
        f"{output}/staging",
        export_layout=replace(EXPORTS["a"], required=required_columns),
        ledger_layout=replace(KEYED_LEDGER_LAYOUT, formats=(CSV,)),
    )
    loaded_keys_df, invalid_ledger_df = split_numeric_keys(staged.ledger)
    _, invalid_export_df = split_numeric_keys(staged.export, "job_req_id")
    quarantine_df = union_by_name(
        map_columns(df, "folder", "file_name", "record_no", key=key)
        for df, key in (
            (invalid_ledger_df, LEDGER_KEY),
            (invalid_export_df, "job_req_id"),
        )
    )
    run_date = F.col("modified_at").cast("date")
    batches_df = map_columns(
        filter_unloaded_requisitions(staged.reconcilable, loaded_keys_df, ["folder"]),
        "folder",
        run_date=run_date,
        req_number="req_number",
        job_name=job_label("external_title", "req_number"),
        recruiter="recruiter",
    )
    partition_dates = list_days(
        staged.report.filter(F.col("file_role") == "feed"), run_date
    )
    published_df, _ = run_concurrently(
        files.sparkSession,
        lambda: overwrite_date_partitions(
            batches_df, f"{output}/batches", partition_dates
        ),
        lambda: overwrite_table(quarantine_df, f"{output}/set_aside"),
    )
    return published_df


def quarantine_invalid_rows(feed: DataFrame, output: str) -> DataFrame:
    """Split the feed into `clean` and `quarantine` tables and return the quarantined rows."""
    validated_df = feed.withColumn("reasons", validation_errors())
    is_valid = F.col("reasons") == ""
    quarantine_df, _ = run_concurrently(
        feed.sparkSession,
        lambda: overwrite_table(validated_df.filter(~is_valid), f"{output}/quarantine"),
        lambda: overwrite_table(
            validated_df.filter(is_valid).drop("reasons"), f"{output}/clean"
        ),
    )
    return quarantine_df


def report_runs(
    feed: DataFrame,
    ledger: DataFrame,
    output: str,
    pay_limits: Sequence[float] = PAY_LIMITS,
) -> DataFrame:
    """Write each export's outcome before rejects and exclusions, without preparing a batch."""
    unloaded_df = filter_unloaded_requisitions(feed, ledger_keys(ledger, "a"))
    pay_metrics_df = map_columns(
        check_range(
            unloaded_df, range_midpoint("salary_range"), pay_limits, ["export_date"]
        ),
        "export_date",
        new_rows="row_count",
        unpriced_rows="unpriced_rows",
        pay_warnings=F.col("below_rows") + F.col("above_rows"),
    )
    daily_counts_df = feed.groupBy("export_date").agg(F.count("*").alias("rows_read"))
    metrics_df = daily_counts_df.join(pay_metrics_df, "export_date", "left").fillna(0)
    report_df = metrics_df.withColumn(
        "outcome", run_outcome("new_rows", "pay_warnings")
    )
    return overwrite_table(report_df, f"{output}/run_report")
