"""Queries that return sketch-based approximations or model predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reqsync.learning.decisions import (
    build_alias_lists,
    backtest_names,
    learn_names,
    match_names,
)
from reqsync.learning.overtime import learn_overtime_class
from reqsync.learning.owners import learn_aliases
from reqsync.learning.pay import learn_pay
from reqsync.operators.shape import union_by_name, map_columns
from reqsync.plans import estimates
from reqsync.queries import read_feeds
from reqsync.sources.tables import read_table, read_tables
from reqsync.workspace import new_scratch_path

# Requisitions first listed, and names reviewed, on or after this date are held out from training.
TRAINING_CUTOFF = date(2024, 11, 18)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct requisitions and recruiters, per export and cumulatively.

    The estimates come from persisted daily sketches.
    """
    summaries = estimates.summarize_exports(
        read_feeds(spark, data_dir), new_scratch_path(spark, "days")
    )
    return estimates.estimate_cumulative_distinct(summaries)


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of reviewed pay per feed and grade."""
    return estimates.estimate_pay_quantiles(
        read_table(spark, data_dir, "reviewed_rows")
    )


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feed A keys that are definitely new, using a persisted Bloom filter of the ledger."""
    feed, ledger = read_tables(spark, data_dir, "feed_a", "job_ledger")
    bloom_filter = estimates.write_ledger_bloom_filter(
        ledger, new_scratch_path(spark, "ledger-summary")
    )
    return estimates.flag_definitely_new_keys(feed, bloom_filter)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requisitions, recruiters, managers and candidates in at least 1% of feed C rows."""
    fields = ("job_requisition_id", "recruiter", "hiring_manager", "candidate_id")
    return estimates.find_frequent_values(read_table(spark, data_dir, "feed_c"), fields)


def learn_flsa_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each feed B requisition is exempt from overtime."""
    feed = read_table(spark, data_dir, "feed_b")
    result = learn_overtime_class(
        feed, TRAINING_CUTOFF, new_scratch_path(spark, "overtime-model")
    )
    return result.predictions.select(
        "requisition_number",
        "known_exempt",
        "is_training",
        "exempt_probability",
        "predicted_exempt",
    )


def learn_missing_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed A requisition's pay from its title, grade and region."""
    feed = read_table(spark, data_dir, "feed_a")
    result = learn_pay(feed, TRAINING_CUTOFF, new_scratch_path(spark, "pay-model"))
    return result.predictions.select(
        "job_req_id", "known_pay", "is_training", "estimated_pay"
    )


def _read_owner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    columns_by_table = {
        "feed_a": ("recruiter", "job_req_id"),
        "feed_b": ("recruiter", "requisition_number"),
        "reviewed_rows": ("record_owner", "client_req_number"),
    }
    return union_by_name(
        map_columns(
            read_table(spark, data_dir, table), typed_name=name_col, requisition=key_col
        )
        for table, (name_col, key_col) in columns_by_table.items()
    )


def learn_owner_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each recruiter and owner name to the most likely user, with a confidence score."""
    owner_names = _read_owner_names(spark, data_dir)
    users = read_table(spark, data_dir, "crm_users")
    return learn_aliases(owner_names, users, new_scratch_path(spark, "aliases")).aliases


def learn_alias_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive nicknames and former surnames from manually matched names."""
    return build_alias_lists(*read_tables(spark, data_dir, "name_reviews", "crm_users"))


def match_owners_by_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each recruiter and owner name to a user with a model trained on manual matches."""
    decisions, users = read_tables(spark, data_dir, "name_reviews", "crm_users")
    model = learn_names(decisions, users, new_scratch_path(spark, "names"))
    return match_names(_read_owner_names(spark, data_dir), model)


def backtest_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recent name review decisions with predictions based on the earlier ones."""
    decisions, users = read_tables(spark, data_dir, "name_reviews", "crm_users")
    result = backtest_names(
        decisions, users, TRAINING_CUTOFF, new_scratch_path(spark, "names")
    )
    return result.predictions
