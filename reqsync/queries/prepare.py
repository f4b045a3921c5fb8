"""Queries that build review batches from feeds, run the daily jobs and report on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.plans import feed_a, feed_b, feed_c, fetch
from reqsync.plans.cycle import DailyCycle
from reqsync.plans.daily import DailyRun
from reqsync.plans.lookups import read_lookups
from reqsync.plans.publish import PublishResult
from reqsync.queries import SETTINGS
from reqsync.sources.tables import read_table, read_tables
from reqsync.workspace import run_concurrently, new_scratch_path


def _select_main_columns(published: PublishResult, *columns: str) -> DataFrame:
    df = published.batch.select("run_date", "client_req_number", *columns)
    return df.toDF("export_date", "req_number", *columns)


def prepare_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return feed A's batches of cleaned open requisitions not in the ledger."""
    tables = read_tables(spark, data_dir, "feed_a", "job_ledger")
    return _select_main_columns(
        feed_a.prepare_feed_a(
            *tables, SETTINGS["a"], new_scratch_path(spark, "prepare-a")
        ),
        "job_name",
        "record_owner",
        "department_number",
        "contact",
        "regional_area",
        "state_area",
        "flsa",
        "pay_grade",
        "salary_high",
        "hiring_manager",
    )


def prepare_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return feed B's recent unloaded requisitions with owner, coach and pay band."""
    tables = read_tables(
        spark, data_dir, "feed_b", "job_ledger", "crm_users", "pay_bands_b"
    )
    return _select_main_columns(
        feed_b.prepare_feed_b(
            *tables, SETTINGS["b"], new_scratch_path(spark, "prepare-b")
        ),
        "job_name",
        "job_owner",
        "coach",
        "pay_grade",
        "salary_low",
        "salary_high",
    ).distinct()


def prepare_retired_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retired job's batches, one row per distinct assignment and coach map entry."""
    feed, ledger, employees, coach_map, pay_bands = read_tables(
        spark, data_dir, "feed_b", "job_ledger", "employees", "coach_map", "pay_bands_b"
    )
    published = feed_b.prepare_retired_feed_b(
        feed,
        ledger,
        employees,
        coach_map,
        pay_bands,
        SETTINGS["b0"],
        new_scratch_path(spark, "prepare-b0"),
    )
    df = _select_main_columns(
        published,
        "job_owner",
        "employee_id",
        "coach",
        "pay_grade",
        "salary_low",
        "salary_high",
    )
    return feed_b.with_mapped_coaches(df, coach_map).select(*df.columns)


def prepare_feed_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return feed C's unloaded open requisitions with annual pay and FLSA status."""
    tables = read_tables(spark, data_dir, "feed_c", "job_ledger", "pay_bands_c")
    df = _select_main_columns(
        feed_c.prepare_feed_c(
            *tables, SETTINGS["c"], new_scratch_path(spark, "prepare-c")
        ),
        "job_name",
        "record_owner",
        "contact",
        "pay_grade",
        "flsa",
        "salary_high",
    )
    return df.withColumnRenamed("pay_grade", "compensation_grade").distinct()


def compare_current_with_retired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requisitions and fields that differ between feed B's current and retired jobs."""
    feed, ledger, users = read_tables(
        spark, data_dir, "feed_b", "job_ledger", "crm_users"
    )
    *lookups, pay_bands = read_tables(
        spark, data_dir, "employees", "coach_map", "pay_bands_b"
    )
    drafts = run_concurrently(
        spark,
        lambda: feed_b.draft_feed_b(feed, ledger, users, pay_bands, SETTINGS["b"]),
        lambda: feed_b.draft_retired_feed_b(
            feed, ledger, *lookups, pay_bands, SETTINGS["b0"]
        ),
    )
    return feed_b.compare_jobs(*drafts)


def daily_cycle_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each feed A requisition was up for review, with its load date and owner."""
    feed, ledger, users = read_tables(
        spark, data_dir, "feed_a", "job_ledger", "crm_users"
    )
    cycle = DailyCycle(ledger, users, new_scratch_path(spark, "cycle"))
    cycle.run(feed)
    return cycle.history()


def daily_run_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full inbox-to-CRM pipeline for the latest file's date and return its report."""
    files = read_table(spark, data_dir, "drop_files")
    run_date = files.agg(F.max("modified_at").cast("date")).first()[0] or date.today()
    lookups = read_lookups(spark, data_dir)
    return DailyRun(
        files, lookups, SETTINGS, new_scratch_path(spark, "daily"), run_date
    ).run()


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed A export's outcome: nothing new, ready, or ready with a pay warning."""
    tables = read_tables(spark, data_dir, "feed_a", "job_ledger")
    return feed_a.report_runs(*tables, new_scratch_path(spark, "run-report"))


def quarantine_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed A's malformed rows, each with all of its validation errors."""
    invalid_df = feed_a.quarantine_invalid_rows(
        read_table(spark, data_dir, "feed_a"), new_scratch_path(spark, "checked")
    )
    return invalid_df.select(
        "export_date",
        "job_req_id",
        "job_location",
        "salary_range",
        "recruiter",
        "reasons",
    )


def stage_typed_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage feed B and return the typed columns of the staging table."""
    feed = read_table(spark, data_dir, "feed_b")
    return fetch.stage_typed_feed_b(feed, new_scratch_path(spark, "staging")).select(
        "export_date",
        "req_number",
        "hiring_manager",
        "req_status",
        "created_at",
        "updated_at",
        F.col("hours").alias("weekly_hours"),
        "bad_cells",
    )


def stage_counts_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each filter in feed B's daily job."""
    return feed_b.count_stages(*read_tables(spark, data_dir, "feed_b", "job_ledger"))
