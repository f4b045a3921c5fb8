"""Reconcile feeds against the ledger of jobs that already exist in the CRM."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import first_matching_label
from reqsync.functions.keys import (
    KEY_RULES,
    normalize_feed_key,
    key_rule_name,
    strict_number,
)
from reqsync.layouts import KEY_COLUMNS
from reqsync.operators.containment import explode_substrings
from reqsync.operators.joins import (
    distinct_keys,
    flag_existing_keys,
    lookup_join,
    intersect_keys,
)
from reqsync.operators.shape import fill_defaults, map_columns, filter_not_null
from reqsync.operators.tuning import prevent_inlining, prevent_broadcast

LEDGER_KEY = "client_req_number"


def ledger_keys(
    ledger: DataFrame, feed: str, output_column: str = "req_number"
) -> DataFrame:
    """Return each ledger row's key, normalized for `feed`. Invalid keys are dropped."""
    key = prevent_inlining(KEY_RULES[feed].of_ledger(LEDGER_KEY))
    return filter_not_null(ledger.select(key.alias(output_column)))


def with_req_number(df: DataFrame, feed: str) -> DataFrame:
    """Add the feed's normalized key as `req_number`, or null if the key is invalid."""
    key = KEY_RULES[feed].of_feed(KEY_COLUMNS[feed])
    return df.withColumn("req_number", prevent_inlining(key))


def split_numeric_keys(
    df: DataFrame, column: str = LEDGER_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a numeric key, added as `req_number`, and all other rows."""
    numeric_key = strict_number(column)
    numeric_df = df.filter(numeric_key.isNotNull()).withColumn(
        "req_number", numeric_key
    )
    return numeric_df, df.filter(numeric_key.isNull())


def explode_normalized_keys(rule_column: str) -> Column:
    """Explode each ledger row by key rule, with the normalized key as the string `req_key`."""
    normalized_keys = [
        F.struct(
            F.lit(name).alias(rule_column),
            rule.of_ledger(LEDGER_KEY).cast("string").alias("req_key"),
        )
        for name, rule in KEY_RULES.items()
    ]
    return F.inline(F.array(*normalized_keys))


def flag_in_ledger(
    df: DataFrame, ledger: DataFrame, key: str = LEDGER_KEY
) -> DataFrame:
    """Add `req_key` and `in_ledger` to rows from multiple feeds, using each feed's key rule."""
    keyed_df = df.withColumns(
        {"key_rule": key_rule_name("feed"), "req_key": normalize_feed_key("feed", key)}
    )
    existing_keys = ledger.select(explode_normalized_keys("key_rule"))
    join_keys = ["key_rule", "req_key"]
    return flag_existing_keys(
        keyed_df,
        intersect_keys(existing_keys, keyed_df, join_keys),
        join_keys,
        "in_ledger",
    ).drop("key_rule")


def reconcile_by_substring(
    feed_df: DataFrame, existing_df: DataFrame, key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Classify each distinct string key as `known`, `shadowed` or `new` in `verdict`.

    `ledger_hits` counts exact matches in `existing_df`. `feed_hits` counts the distinct keys in
    the same group that contain the key, including itself. A key that is a substring of another
    may be a truncated duplicate, so it is classified as `shadowed` instead of `new`.
    """
    keys = distinct_keys(feed_df, [*group_by, key])
    substring_counts = (
        explode_substrings(
            keys.withColumnRenamed(key, "container"), "container", keys, key
        )
        .filter(F.col(key) != F.col("container"))
        .groupBy(*group_by, key)
        .agg((F.count("*") + 1).alias("feed_hits"))
    )
    ledger_counts = existing_df.groupBy(key).agg(F.count("*").alias("ledger_hits"))
    ledger_counts = ledger_counts.join(keys.select(key), key, "left_semi")
    match_counts = lookup_join(
        keys.join(prevent_broadcast(substring_counts), [*group_by, key], "left"),
        ledger_counts,
        key,
    )
    conditions = {"known": F.col("ledger_hits") > 0, "shadowed": F.col("feed_hits") > 1}
    return map_columns(
        fill_defaults(match_counts, {"ledger_hits": 0, "feed_hits": 1}),
        *group_by,
        key,
        "ledger_hits",
        "feed_hits",
        verdict=first_matching_label(conditions, "new"),
    )


def count_key_overlap(
    feed_df: DataFrame, existing_df: DataFrame, key: str, group_by: Sequence[str]
) -> DataFrame:
    """Count total rows, null-key rows, and distinct known and new keys per group."""
    key_counts = feed_df.groupBy(*group_by, key).agg(F.count("*").alias("rows"))
    is_null_key = F.col(key).isNull()
    return (
        flag_existing_keys(key_counts, existing_df, key, "is_known")
        .groupBy(*group_by)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_null_key, F.col("rows")).otherwise(0)).alias(
                "keyless_rows"
            ),
            F.count_if("is_known").alias("known_keys"),
            F.count_if(~is_null_key & ~F.col("is_known")).alias("new_keys"),
        )
    )


def find_key_column(df: DataFrame, candidates: Sequence[str]) -> str:
    """Return the first column name in `candidates` that exists in `df`."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(f"none of the key columns {list(candidates)} is in {df.columns}")


def check_key_presence(
    keys_df: DataFrame,
    tables: Mapping[str, DataFrame],
    candidates: Sequence[str],
    last_seen: str | None = None,
) -> DataFrame:
    """Flag which tables have an exact match for each distinct key in `keys_df`, as `in_<name>`.

    Each table's key column is the first of `candidates` that it contains. If `last_seen` names a
    column, its maximum across all rows with that key is also returned.
    """
    key = find_key_column(keys_df, candidates)
    result = distinct_keys(keys_df, key)
    last_seen_columns: list[Column] = []
    for name, table in tables.items():
        aggregations = [F.lit(True).alias(f"in_{name}")]
        if last_seen in table.columns:
            aggregations.append(F.max(last_seen).alias(f"seen_in_{name}"))
            last_seen_columns.append(F.col(f"seen_in_{name}"))
        table_keys = table.groupBy(
            F.col(find_key_column(table, candidates)).alias(key)
        ).agg(*aggregations)
        result = result.join(table_keys, key, "left")
    columns = {f"in_{name}": F.col(f"in_{name}").isNotNull() for name in tables}
    if last_seen_columns:
        columns[last_seen] = F.array_max(F.array(*last_seen_columns))
    return map_columns(result, key, **columns)
