"""Queries that resolve names against the user, employee and contact directories."""

from pyspark.sql import DataFrame, SparkSession

from reqsync.operators.shape import union_by_name
from reqsync.plans import people
from reqsync.plans.feed_b import assign_owners
from reqsync.plans.feed_c import find_unlisted_recruiters
from reqsync.queries import SETTINGS
from reqsync.sinks.contact_book import ContactStore
from reqsync.sources.tables import read_table, read_tables, query_temp_view
from reqsync.workspace import new_scratch_path

# Recruiters treated as internal without a matching user, and owners that are assigned manually.
ROSTER_OVERRIDES = ("Ostrey",)
BLANKED_OWNERS = ("Dunmarrow",)

MAX_CANDIDATES = 5

EMPLOYEE_SEARCH_SQL = """
    SELECT :surname_part AS surname_part, :given_part AS given_part,
           employee_id, first_name, last_name
    FROM payroll_sheet
    WHERE contains(lower(last_name), :surname_part) AND contains(lower(first_name), :given_part)
"""
SEARCHED_NAMES = (("o'fal", ""), ("marrow", ""), ("dale", "el"), ("%", "_"))


def screen_recruiter_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which of feed B's recruiters work for the firm."""
    feed, users = read_tables(spark, data_dir, "feed_b", "crm_users")
    return people.screen_roster(feed, users, ROSTER_OVERRIDES)


def unlisted_recruiters_feed_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal recruiters whose requisitions are skipped as feed C's allowlist omits them."""
    tables = read_tables(spark, data_dir, "feed_c", "job_ledger", "crm_users")
    return find_unlisted_recruiters(*tables, SETTINGS["c"])


def resolve_owner_and_coach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the owner and coach of each feed B row."""
    feed, users = read_tables(spark, data_dir, "feed_b", "crm_users")
    rows = feed.select("export_date", "requisition_number", "recruiter")
    return assign_owners(rows, users, BLANKED_OWNERS)


def resolve_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each owner and coach name in the reviewed batches to a user id."""
    return people.user_ids(*read_tables(spark, data_dir, "reviewed_rows", "crm_users"))


def first_user_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five candidate users matching each feed A recruiter's surname."""
    feed, users = read_tables(spark, data_dir, "feed_a", "crm_users")
    return people.find_surname_candidates(feed, users, MAX_CANDIDATES)


def resolve_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each feed B recruiter to a payroll id."""
    return people.employee_ids(*read_tables(spark, data_dir, "feed_b", "employees"))


def sql_employee_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized SQL payroll lookup for several names and union the results."""
    employees = read_table(spark, data_dir, "employees")
    param_sets = (
        {"surname_part": surname, "given_part": given}
        for surname, given in SEARCHED_NAMES
    )
    return union_by_name(
        query_temp_view(employees, "payroll_sheet", EMPLOYEE_SEARCH_SQL, params)
        for params in param_sets
    )


def map_recruiter_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coach's workload from the manually maintained coach mapping."""
    return people.compute_coach_workloads(
        *read_tables(spark, data_dir, "feed_b", "coach_map")
    )


def get_or_create_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create a contact for each hiring manager in the reviewed batches."""
    reviewed, contacts = read_tables(spark, data_dir, "reviewed_rows", "crm_contacts")
    contact_store = ContactStore(contacts, new_scratch_path(spark, "contacts"))
    return people.get_or_create_contacts(reviewed, contact_store)


def suggest_owner_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest-matching active user for each unmatched owner name."""
    return people.suggest_spellings(
        *read_tables(spark, data_dir, "reviewed_rows", "crm_users")
    )


def ledger_owner_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive, unknown and ambiguous users who own open jobs."""
    return people.find_owner_issues(
        *read_tables(spark, data_dir, "job_ledger", "crm_users")
    )


def coach_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the people and open jobs under each user across all levels of the coach hierarchy."""
    return people.roll_up_coach_teams(
        *read_tables(spark, data_dir, "crm_users", "job_ledger")
    )


def merge_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate contacts and report each surviving record and the jobs that now reference it."""
    contacts, ledger = read_tables(spark, data_dir, "crm_contacts", "job_ledger")
    return people.merge_contacts(
        contacts, ledger, new_scratch_path(spark, "merged-ledger")
    )
