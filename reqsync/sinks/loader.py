"""Assign an outcome to every row of an insert-only load so that row counts reconcile."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import first_matching_label
from reqsync.operators.joins import flag_existing_keys, new_records, intersect_keys
from reqsync.sinks.tables import append_rows, get_last_write_number, read_appended

LOADED = "loaded"
KNOWN = "known"
COPY = "copy"
NO_KEY = "no_key"
SKIPPED_OUTCOMES = (KNOWN, COPY)


def deduplicate_with_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct combination of `columns`, with its row count in `copies`."""
    return rows.groupBy(*columns).agg(F.count("*").alias("copies"))


def flag_conflicts(deduplicated_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `is_conflict`, true where distinct rows share a key and none takes precedence."""
    duplicate_keys = deduplicated_df.groupBy(*key).count().filter(F.col("count") > 1)
    return flag_existing_keys(deduplicated_df, duplicate_keys, key, "is_conflict")


def assign_outcomes(
    flagged_df: DataFrame, key: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Assign the first matching `outcome` to each row. Requires `in_ledger` and `is_conflict`.

    Precedence: `no_key`, `known`, `conflict`, the name of the first true check, then `loaded`.
    """
    conditions = {
        NO_KEY: F.col(key).isNull(),
        KNOWN: F.col("in_ledger"),
        "conflict": F.col("is_conflict"),
        **checks,
    }
    outcomes_df = flagged_df.withColumn(
        "outcome", first_matching_label(conditions, LOADED)
    )
    return outcomes_df.drop("in_ledger", "is_conflict")


def accepted(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.filter(F.col("outcome") == LOADED)


def rejected(outcomes_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows that need manual correction, with their `reason`."""
    rejected_df = outcomes_df.filter(~F.col("outcome").isin(LOADED, *SKIPPED_OUTCOMES))
    return rejected_df.withColumnRenamed("outcome", "reason")


def count_outcomes(outcomes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count input rows per outcome. A loaded row counts once, and its duplicates count as `copy`."""
    outcome_count = F.when(F.col("outcome") == LOADED, 1).otherwise(F.col("copies"))
    stacked_counts = F.stack(
        F.lit(2), "outcome", outcome_count, F.lit(COPY), F.col("copies") - outcome_count
    )
    return (
        outcomes_df.select(*by, stacked_counts.alias("outcome", "rows"))
        .filter(F.col("rows") > 0)
        .groupBy(*by, "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )


def load_records(records: DataFrame, target: str, key: Sequence[str]) -> None:
    """Append the `records`, one per key, that are not already in `target`.

    Safe to rerun after an interruption and to run concurrently with other loads into `target`.
    """
    spark = records.sparkSession
    while True:
        read_version = get_last_write_number(spark, target)
        existing_keys = intersect_keys(
            read_appended(spark, target, records.schema), records, key
        )
        if append_rows(
            new_records(records, existing_keys, key).select(*records.columns),
            target,
            read_version,
        ):
            return
