"""Feed B: requisitions with pay grades, prepared by the current job and its retired predecessor.

The current job looks up owners and coaches in the CRM's users. The retired job uses manually
maintained spreadsheets, and is retained so that the two can be compared.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions import classify
from reqsync.functions.keys import lenient_number
from reqsync.functions.names import resolve_alias_by_substring, first_two_words
from reqsync.functions.numbers import to_code
from reqsync.functions.text import contains_any, join_fields, token_at, trailing_word
from reqsync.functions.titles import base_title, job_label, shorten_title
from reqsync.layouts import BATCH_B_COLUMNS, FEED_B_COLUMNS, RETIRED_BATCH_B_COLUMNS
from reqsync.operators.compare import compare_versions
from reqsync.operators.enrich import (
    apply_site_overrides,
    lookup_band,
    lookup_mapping,
    add_pay_by_grade,
)
from reqsync.operators.joins import flag_existing_keys, anti_join_history
from reqsync.operators.quality import count_rows_by_stage
from reqsync.operators.reconcile import ledger_keys, with_req_number
from reqsync.operators.resolve import filter_roster, resolve_employee, resolve_owner
from reqsync.operators.shape import (
    add_constants,
    union_by_name,
    rename_columns_by_position,
    filter_days,
    filter_not_in,
    filter_recent,
    map_columns,
    apply_overrides,
    mask_owner,
)
from reqsync.plans.publish import Draft, PublishResult, publish
from reqsync.settings import LOOK_BACK_DAYS, FeedBSettings, Site
from reqsync.workspace import materialize

# Placeholder for the owner and coach of a job that needs manual assignment.
BLANK = " "
NO_GRADE = "NO DATA"

# Columns that the two jobs derive using different rules.
COMPARED_COLUMNS = (
    "job_owner",
    "coach",
    "pay_grade",
    "salary_low",
    "salary_high",
    "fte",
    "record_type",
)


def _select_unloaded_requisitions(
    feed: DataFrame,
    ledger: DataFrame,
    settings: FeedBSettings,
    pay_grade: Column,
    fte: Column,
) -> DataFrame:
    """Return recent open requisitions not in the ledger, with the columns common to both jobs."""
    open_df = feed.filter(classify.is_open("b"))
    recent_df = filter_recent(
        open_df, "creation_date", "export_date", settings.look_back_days
    )
    keyed_df = with_req_number(recent_df, "b").filter(F.isnotnull("req_number"))
    manager_name = join_fields(
        ["hiring_manager_first_name", "hiring_manager_last_name"], " "
    )
    mapped_df = map_columns(
        anti_join_history(keyed_df, ledger_keys(ledger, "b"), "req_number"),
        "recruiter",
        "business_unit",
        "position_number",
        "department_name",
        "creation_date",
        "salary_grade",
        "requisition_type",
        run_date="export_date",
        requisition_number="req_number",
        client_req_number="req_number",
        job_name=job_label(
            base_title(shorten_title("requisition_title")), "req_number"
        ),
        department_number="department_id",
        flsa=classify.overtime_class("classification"),
        shift_information="full_time_part_time",
        budgeted_start_date="budgeted_start_month",
        hiring_manager=first_two_words(manager_name),
        pay_grade=pay_grade,
        fte=fte,
    )
    return materialize(
        apply_site_overrides(
            add_constants(mapped_df, asdict(settings.stamps)), settings.sites
        )
    )


def _select_missing_key_rows(feed: DataFrame) -> DataFrame:
    """Return rows without a valid key, with enough columns for the client to identify them."""
    return map_columns(
        feed.filter(lenient_number("requisition_number").isNull()),
        "export_date",
        "requisition_number",
        "job_requisition_id",
        "requisition_title",
        "recruiter",
        reason=F.lit("bad_key"),
    )


def draft_feed_b(
    feed: DataFrame,
    ledger: DataFrame,
    users: DataFrame,
    bands: DataFrame,
    settings: FeedBSettings,
) -> Draft:
    """Build a deduplicated draft of unloaded requisitions, enriched with owner, coach and pay.

    Only requisitions assigned to the firm's recruiters are included.
    """
    feed = rename_columns_by_position(feed, FEED_B_COLUMNS)
    fte = classify.employment_type(
        "requisition_title", "per_diem", "full_time_part_time"
    )
    df = _select_unloaded_requisitions(
        feed, ledger, settings, to_code("grade_code"), fte
    ).withColumns(
        {
            "roster_name": resolve_alias_by_substring(
                "recruiter", settings.owner_aliases
            ),
            "short_name": first_two_words("recruiter"),
            "record_type": classify.record_type("requisition_type"),
        }
    )
    df = filter_roster(df, users, "roster_name", settings.roster_overrides).withColumns(
        {
            "job_owner": F.coalesce("owner.full_name", "short_name"),
            "coach": F.col("owner.coach"),
        }
    )
    df = mask_owner(
        df, "short_name", settings.blanked_owners, ["job_owner", "coach"], BLANK
    )
    batch = add_pay_by_grade(df, bands).select("run_date", *BATCH_B_COLUMNS).distinct()
    return Draft("b", feed, batch, _select_missing_key_rows(feed), settings.row_cap)


def prepare_feed_b(
    feed: DataFrame,
    ledger: DataFrame,
    users: DataFrame,
    bands: DataFrame,
    settings: FeedBSettings,
    output: str,
    run_dates: Sequence[date] | None = None,
) -> PublishResult:
    """Publish a dated batch workbook for each export date in `run_dates` (default: all dates)."""
    feed = filter_days(feed, "export_date", run_dates)
    return publish(
        draft_feed_b(feed, ledger, users, bands, settings), output, run_dates
    )


def with_mapped_coaches(df: DataFrame, coach_map: DataFrame) -> DataFrame:
    """Deduplicate rows and join `coach_map` on `job_owner`, producing one row per matching entry."""
    return lookup_mapping(
        df.drop("coach").distinct(), coach_map, "job_owner", "feed_name", "coach"
    )


def draft_retired_feed_b(
    feed: DataFrame,
    ledger: DataFrame,
    employees: DataFrame,
    coach_map: DataFrame,
    bands: DataFrame,
    settings: FeedBSettings,
) -> Draft:
    """Build a draft of unloaded requisitions with payroll ID and coach, excluding denied recruiters."""
    feed = rename_columns_by_position(feed, FEED_B_COLUMNS)
    allowed_df = filter_not_in(feed, "recruiter", settings.denied_recruiters)
    fte = classify.employment_type_by_hours(
        "weekly_hours", "per_diem", "requisition_title"
    )
    owner = resolve_alias_by_substring(
        "recruiter", settings.owner_aliases, first_two_words("recruiter")
    )
    df = _select_unloaded_requisitions(
        allowed_df, ledger, settings, trailing_word("salary_grade", NO_GRADE), fte
    )
    df = df.withColumn("job_owner", owner)
    df = mask_owner(df, "recruiter", settings.blanked_owners, ["job_owner"], None)
    df = resolve_employee(
        df, employees, "job_owner", token_at("job_owner", 1), token_at("job_owner", 2)
    )
    columns = ["run_date", *RETIRED_BATCH_B_COLUMNS]
    with_pay_df = lookup_band(df, bands).select("*", "exact_band.*").select(*columns)
    batch = with_mapped_coaches(with_pay_df, coach_map).select(*columns)
    return Draft("b0", feed, batch, _select_missing_key_rows(feed), settings.row_cap)


def prepare_retired_feed_b(
    feed: DataFrame,
    ledger: DataFrame,
    employees: DataFrame,
    coach_map: DataFrame,
    bands: DataFrame,
    settings: FeedBSettings,
    output: str,
    run_dates: Sequence[date] | None = None,
) -> PublishResult:
    """Publish the retired job's CSV batch for each export date in `run_dates` (default: all dates)."""
    feed = filter_days(feed, "export_date", run_dates)
    draft = draft_retired_feed_b(feed, ledger, employees, coach_map, bands, settings)
    return publish(draft, output, run_dates)


def compare_jobs(current: Draft, retired: Draft) -> DataFrame:
    """Return one row per requisition found in only one draft, and one per mismatched field."""
    key_columns = ["run_date", "client_req_number"]
    combined_df = union_by_name(
        draft.rows.withColumn("is_current", F.lit(draft is current))
        for draft in (current, retired)
    )
    in_both = F.col("in_old") & F.col("in_new")
    diff_conditions = {"differs": in_both, "only_current": F.col("in_new")}
    diff_df = compare_versions(
        combined_df, F.col("is_current"), key_columns, COMPARED_COLUMNS
    )
    return map_columns(
        diff_df.filter(in_both | (F.col("field_name") == "job_owner")),
        export_date="run_date",
        req_number="client_req_number",
        difference=classify.first_matching_label(diff_conditions, "only_retired"),
        field_name="field_name",
        current_value="new_value",
        retired_value="old_value",
    )


def assign_owners(
    feed: DataFrame, users: DataFrame, blanked_owners: Iterable[str]
) -> DataFrame:
    """Add `resolution`, `job_owner` and `coach` to every row, without filtering by recruiter."""
    df = feed.withColumn("short_name", first_two_words("recruiter"))
    masked_values = {"resolution": "suppressed", "job_owner": BLANK, "coach": BLANK}
    mask_rule = (contains_any("short_name", blanked_owners), masked_values)
    return apply_overrides(resolve_owner(df, users, "short_name"), [mask_rule]).drop(
        "short_name"
    )


def add_requisition_pay(
    feed: DataFrame, bands: DataFrame, sites: Iterable[Site]
) -> DataFrame:
    """Return each distinct requisition, unit and grade with its pay band and match method."""
    grades_df = feed.select(
        "requisition_number", "business_unit", "grade_code"
    ).distinct()
    with_sites_df = apply_site_overrides(
        grades_df.withColumn("pay_grade", to_code("grade_code")), sites
    )
    return add_pay_by_grade(with_sites_df.drop("regional_area"), bands)


def classify_rows(feed: DataFrame) -> DataFrame:
    """Derive each row's shift code, overtime class, record type and both employment type variants."""
    return map_columns(
        feed,
        "export_date",
        "requisition_number",
        shift_code=classify.shift_code("full_time_part_time"),
        fte=classify.employment_type(
            "requisition_title", "per_diem", "full_time_part_time"
        ),
        fte_by_hours=classify.employment_type_by_hours(
            "weekly_hours", "per_diem", "requisition_title"
        ),
        flsa=classify.overtime_class("classification"),
        record_type=classify.record_type("requisition_type"),
    )


def count_stages(
    feed: DataFrame, ledger: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Count the rows remaining after each filter, per export, to diagnose small or empty batches."""
    filter_inputs_df = map_columns(
        feed,
        "export_date",
        req_number=lenient_number("requisition_number"),
        is_open=classify.is_open("b"),
        is_recent=classify.is_recent("creation_date", "export_date", look_back_days),
        has_comma=F.col("recruiter").contains(","),
    )
    stages = {
        "with_status": F.col("is_open"),
        "with_key": F.col("req_number").isNotNull(),
        "not_in_ledger": ~F.col("in_ledger"),
        "recent": F.col("is_recent"),
        "with_comma": F.col("has_comma"),
    }
    flagged_df = flag_existing_keys(
        filter_inputs_df, ledger_keys(ledger, "b"), "req_number", "in_ledger"
    )
    return count_rows_by_stage(flagged_df, stages, "req_number", ["export_date"])
