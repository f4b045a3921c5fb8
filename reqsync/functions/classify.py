"""Column expressions for statuses, employment types, overtime classes and other labels."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqsync.functions.text import ColumnLike, as_column, recode

OPEN = "Open"

# Feed C appends the requisition status to the title.
OPEN_MARKER = "(Open)"

# Maps feed B phases to the states in which a requisition counts as open.
OPEN_STATES = {
    "Open": ("Posted", "Unposted", "Not Posted"),
    "Job formatting": ("In Progress",),
}

STANDARD_RECORD = "RPO"
POOL_RECORD = "Pipeline"
NON_EXEMPT = "Non-Exempt"


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    cases = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*cases, F.lit(default).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions; empty if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def is_open(feed: str) -> Column:
    """Return whether a requisition is open, using the client-specific rule for `feed`."""
    if feed == "a":
        return F.col("requisition_status") == OPEN
    if feed == "c":
        return F.col("job_requisition").contains(OPEN_MARKER)
    phase = F.col("current_phase")
    state = F.col("current_state")
    return reduce(
        or_, ((phase == name) & state.isin(*OPEN_STATES[name]) for name in OPEN_STATES)
    )


def is_recent(created_at: ColumnLike, as_of: ColumnLike, lookback_days: int) -> Column:
    """Return whether `created_at` is at most `lookback_days` before `as_of`. Later dates pass."""
    return as_column(created_at).cast("date") >= F.date_sub(as_of, lookback_days)


def shift_code(schedule: ColumnLike) -> Column:
    schedule = as_column(schedule)
    return first_matching_label(
        {"FT": schedule.contains("Full"), "PT": schedule.contains("Part")}, ""
    )


def employment_type(
    title: ColumnLike, per_diem: ColumnLike, schedule: ColumnLike
) -> Column:
    """Classify the employment type. On-call and per-diem work take precedence over the schedule."""
    conditions = {
        "PRN": as_column(title).contains("PRN"),
        "Per Diem": as_column(per_diem) == "Yes",
        "Full Time": as_column(schedule).contains("Full"),
        "Part Time": as_column(schedule).contains("Part"),
    }
    return first_matching_label(conditions, "")


def employment_type_by_hours(
    hours: ColumnLike, per_diem: ColumnLike, title: ColumnLike
) -> Column:
    """Classify the employment type by the legacy rule, where a 40-hour week takes precedence."""
    conditions = {
        "Full Time": as_column(hours) == "40",
        "Per Diem": as_column(per_diem) == "Yes",
        "PRN": as_column(title).contains("PRN"),
    }
    return first_matching_label(conditions, "Part Time")


def overtime_class(classification: ColumnLike) -> Column:
    """Normalize the FLSA class to the CRM's spelling."""
    return recode(classification, {"Nonexempt": NON_EXEMPT})


def record_type(requisition_type: ColumnLike) -> Column:
    return first_matching_label(
        {POOL_RECORD: as_column(requisition_type) == POOL_RECORD}, STANDARD_RECORD
    )


def group_flag(name: ColumnLike, members: Iterable[str], lead: str | None) -> Column:
    """Return true for a group's lead, false for its other members and null for non-members."""
    name = as_column(name)
    return F.when(name == lead, True).when(name.isin(list(members)), False)
