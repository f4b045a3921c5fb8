"""Feed C: one row per application, with string keys and hourly pay bands."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import first_matching_label, group_flag, is_open
from reqsync.functions.names import strip_name_id
from reqsync.functions.text import leading_code, recode
from reqsync.functions.titles import coded_title, job_label
from reqsync.layouts import BATCH_C_COLUMNS, FEED_C_COLUMNS
from reqsync.operators.enrich import HOURLY_EXEMPT, add_pay_by_grade_and_class
from reqsync.operators.joins import lookup_join, new_records
from reqsync.operators.quality import check_unique, drop_superseded, flag_superseded
from reqsync.operators.reconcile import ledger_keys, reconcile_by_substring
from reqsync.operators.shape import (
    add_constants,
    rename_columns_by_position,
    filter_days,
    filter_not_in,
    map_columns,
    filter_not_null,
)
from reqsync.plans.publish import Draft, PublishResult, publish
from reqsync.settings import FeedCSettings
from reqsync.workspace import materialize

KEY = "job_requisition_id"

# The columns that describe the requisition rather than the application.
REQUISITION_COLUMNS = (
    KEY,
    "job_requisition",
    "recruiter",
    "hiring_manager",
    "supervisory_organization",
    "compensation_grade",
    "job_class",
)


def _manager_flag(settings: FeedCSettings) -> Column:
    return group_flag("contact", settings.manager_group, settings.manager_group_lead)


def _count_duplicates(batch: DataFrame) -> DataFrame:
    uniqueness_df = check_unique(
        batch, "client_req_number", BATCH_C_COLUMNS, ["run_date"]
    )
    return map_columns(
        uniqueness_df,
        "run_date",
        warnings=F.col("distinct_rows") - F.col("distinct_keys"),
    )


def draft_feed_c(
    feed: DataFrame, ledger: DataFrame, bands: DataFrame, settings: FeedCSettings
) -> Draft:
    """Build a deduplicated draft of open, unloaded requisitions, enriched with annual pay.

    Only requisitions assigned to the firm's recruiters are included. If a requisition matches both
    exempt and non-exempt pay bands, the exempt row is dropped.
    """
    feed = rename_columns_by_position(feed, FEED_C_COLUMNS)
    is_firm_recruiter = F.col("recruiter").isin(list(settings.recruiters))
    eligible_df = feed.filter(is_open("c") & is_firm_recruiter)
    requisitions_df = materialize(
        eligible_df.select("export_date", *REQUISITION_COLUMNS).distinct()
    )
    verdicts_df = reconcile_by_substring(
        requisitions_df, ledger_keys(ledger, "c", KEY), KEY, ["export_date"]
    )
    reconciled_df = materialize(
        lookup_join(requisitions_df, verdicts_df, ["export_date", KEY])
    )

    new_df = filter_not_in(
        reconciled_df.filter(F.col("verdict") == "new"), KEY, settings.excluded_keys
    )
    mapped_df = map_columns(
        new_df,
        "compensation_grade",
        run_date="export_date",
        client_req_number=KEY,
        job_name=job_label(coded_title("job_requisition"), KEY),
        record_owner=recode(
            "recruiter", settings.owner_aliases, strip_name_id("recruiter")
        ),
        contact=strip_name_id("hiring_manager"),
        pay_grade="compensation_grade",
        job_family="job_class",
        department_number="supervisory_organization",
        job_class_id=leading_code("job_class"),
    ).withColumn("hiring_manager", _manager_flag(settings))
    with_pay_df = add_pay_by_grade_and_class(
        mapped_df, bands, settings.non_exempt_classes
    )
    resolved_df = drop_superseded(
        with_pay_df, ["run_date", "client_req_number"], F.col("flsa") == HOURLY_EXEMPT
    )
    batch = add_constants(resolved_df, asdict(settings.stamps)).select(
        "run_date", *BATCH_C_COLUMNS
    )

    reject_conditions = {
        "no_key": F.col(KEY).isNull(),
        "shadowed_key": F.col("verdict") == "shadowed",
    }
    validated_df = map_columns(
        reconciled_df,
        *requisitions_df.columns,
        reason=first_matching_label(reject_conditions)
    )
    return Draft(
        job="c",
        feed=feed,
        rows=batch.distinct(),
        rejects=validated_df.filter(F.isnotnull("reason")),
        row_cap=settings.row_cap,
        count_warnings=_count_duplicates,
    )


def prepare_feed_c(
    feed: DataFrame,
    ledger: DataFrame,
    bands: DataFrame,
    settings: FeedCSettings,
    output: str,
    run_dates: Sequence[date] | None = None,
) -> PublishResult:
    """Publish a dated CSV batch for each export date in `run_dates` (default: all dates)."""
    feed = filter_days(feed, "export_date", run_dates)
    return publish(draft_feed_c(feed, ledger, bands, settings), output, run_dates)


def find_unlisted_recruiters(
    feed: DataFrame, ledger: DataFrame, users: DataFrame, settings: FeedCSettings
) -> DataFrame:
    """Find recruiters who match an active user by name but are missing from the manual allowlist.

    The job silently skips their open, unloaded requisitions, so those are counted here.
    """
    unlisted_df = filter_not_in(
        feed.filter(is_open("c")), "recruiter", settings.recruiters
    )
    missed_counts_df = (
        new_records(
            filter_not_null(unlisted_df, KEY), ledger_keys(ledger, "c", KEY), KEY
        )
        .groupBy("recruiter")
        .agg(
            F.count_distinct(KEY).alias("missed_requisitions"),
            F.max("export_date").alias("last_export"),
        )
    )
    active_users_df = (
        users.filter("is_active")
        .groupBy(F.lower("full_name").alias("name_key"))
        .agg(F.min("user_id").alias("user_id"))
    )
    keyed_df = missed_counts_df.withColumn(
        "name_key", F.lower(strip_name_id("recruiter"))
    )
    return lookup_join(keyed_df, active_users_df, "name_key", "inner").drop("name_key")


def price_requisitions(
    feed: DataFrame, bands: DataFrame, settings: FeedCSettings
) -> DataFrame:
    """Return each distinct requisition, grade and class with its annual pay and overtime class."""
    grades_df = map_columns(
        feed, KEY, "compensation_grade", job_class_id=leading_code("job_class")
    )
    with_pay_df = add_pay_by_grade_and_class(
        grades_df.distinct(), bands, settings.non_exempt_classes
    )
    return flag_superseded(
        materialize(with_pay_df), [KEY], F.col("flsa") == HOURLY_EXEMPT
    )


def aggregate_applications(feed: DataFrame, settings: FeedCSettings) -> DataFrame:
    """Count source rows and distinct candidates by export date, requisition and its attributes."""
    group_columns = [
        "export_date",
        KEY,
        "contact",
        "supervisory_organization",
        "compensation_grade",
    ]
    return (
        feed.withColumn("contact", strip_name_id("hiring_manager"))
        .groupBy(*group_columns)
        .agg(
            _manager_flag(settings).alias("group_flag"),
            F.count("*").alias("source_rows"),
            F.count_distinct("candidate_id").alias("candidates"),
        )
    )
