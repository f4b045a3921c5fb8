"""Queries that clean, price, classify and track the requisitions in the feeds."""

from pyspark.sql import DataFrame, SparkSession

from reqsync.functions.names import (
    resolve_alias_by_substring,
    first_two_words,
    strip_name_id,
)
from reqsync.functions.text import recode
from reqsync.plans import feed_b, feed_c, requisitions
from reqsync.plans.state import RequisitionState
from reqsync.queries import SETTINGS, read_feeds
from reqsync.sources.tables import read_table, read_tables
from reqsync.streaming.replay import split_by_arrival
from reqsync.workspace import new_scratch_path

# Feed C recruiters who have a different name in the CRM.
FEED_C_ALIASES = {"Teodric Marvick (70012)[C]": "Teo Marvick"}


def stack_feeds_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three feeds into one requisitions table."""
    return requisitions.union_feeds(read_feeds(spark, data_dir))


def clean_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the base title and job name from each title in feeds B and C."""
    return requisitions.extract_job_titles(
        *read_tables(spark, data_dir, "feed_b", "feed_c")
    )


def normalize_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and split the recruiter names in every feed."""
    name_exprs = {
        "a": resolve_alias_by_substring("recruiter", SETTINGS["a"].owner_aliases),
        "b": first_two_words("recruiter"),
        "c": recode("recruiter", FEED_C_ALIASES, strip_name_id("recruiter")),
    }
    return requisitions.extract_recruiter_names(read_feeds(spark, data_dir), name_exprs)


def classify_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the shift code, employment type, FLSA status and record type of each feed B row."""
    return feed_b.classify_rows(read_table(spark, data_dir, "feed_b"))


def collapse_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed C's applications to requisition level within each export."""
    return feed_c.aggregate_applications(
        read_table(spark, data_dir, "feed_c"), SETTINGS["c"]
    )


def price_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pay band of each feed B requisition."""
    feed, pay_bands = read_tables(spark, data_dir, "feed_b", "pay_bands_b")
    return feed_b.add_requisition_pay(feed, pay_bands, SETTINGS["b"].sites)


def price_feed_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the annual pay and FLSA status of each feed C requisition."""
    feed, pay_bands = read_tables(spark, data_dir, "feed_c", "pay_bands_c")
    return feed_c.price_requisitions(feed, pay_bands, SETTINGS["c"])


def audit_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grades in use whose pay band is missing, is duplicated or has no midpoint."""
    tables = read_tables(
        spark, data_dir, "feed_b", "feed_c", "pay_bands_b", "pay_bands_c"
    )
    return requisitions.find_band_gaps(*tables, SETTINGS["b"].sites)


def pay_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed A's advertised pay by area and state."""
    return requisitions.pay_by_location(read_table(spark, data_dir, "feed_a"))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect status, recruiter and salary changes between feed A's listings."""
    return requisitions.detect_listing_changes(read_table(spark, data_dir, "feed_a"))


def upsert_requisition_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed B into the state table one batch at a time and return the final state."""
    state = RequisitionState(spark, new_scratch_path(spark, "requisition-state"))
    batches = split_by_arrival(read_table(spark, data_dir, "feed_b"), "received_at")
    for batch_id, batch_df in enumerate(batches):
        state.merge(batch_df, str(batch_id))
    return state.read().drop("received_at")
