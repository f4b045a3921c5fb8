"""Sketch-based approximations for queries that would otherwise rescan or reshuffle a feed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsync.functions.numbers import to_amount
from reqsync.operators.key_filter import build_bloom_filter, flag_absent_keys
from reqsync.operators.ranking import get_latest_revisions
from reqsync.operators.reconcile import ledger_keys, with_req_number
from reqsync.operators.shape import union_by_name, map_columns, filter_not_null
from reqsync.plans.requisitions import select_common_columns
from reqsync.sinks.tables import KeyedTable, overwrite_table
from reqsync.workspace import materialize

# 2**14 registers keep the standard error of a distinct count under 1%.
SKETCH_BITS = 14

# A percentile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The error in a frequent value's count, as a fraction of all rows, is at most
# 3.5 / MAX_TRACKED_ITEMS + 1 / MAX_FORWARDED_ITEMS.
MAX_TRACKED_ITEMS = 6000
MAX_FORWARDED_ITEMS = 3000

# Maximum number of input partitions whose sketches are merged by a single task.
SKETCHES_PER_MERGE = 32


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing values first because it would otherwise skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def summarize_exports(feeds: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Upsert a summary of each export in `feeds` and return the full summary table."""
    exports_df = union_by_name(
        select_common_columns(name, feed) for name, feed in feeds.items()
    )
    summaries_df = exports_df.groupBy("feed", "export_date").agg(
        F.count("*").alias("row_count"),
        _distinct_sketch("req_key").alias("keys"),
        _distinct_sketch("recruiter").alias("recruiters"),
    )
    table = KeyedTable(
        exports_df.sparkSession, path, ["feed", "export_date"], summaries_df.schema
    )
    table.upsert(summaries_df)
    return table.read()


def estimate_cumulative_distinct(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct keys per export and cumulative distinct keys and recruiters from sketches."""
    cumulative_window = Window.partitionBy("feed").orderBy("export_date")
    return map_columns(
        summaries_df,
        "feed",
        "export_date",
        "row_count",
        day_keys=F.hll_sketch_estimate("keys"),
        keys_to_date=F.hll_sketch_estimate(
            F.hll_union_agg("keys").over(cumulative_window)
        ),
        recruiters_to_date=F.hll_sketch_estimate(
            F.hll_union_agg("recruiters").over(cumulative_window)
        ),
    )


def estimate_pay_quantiles(reviewed_df: DataFrame) -> DataFrame:
    """Estimate percentiles of reviewed pay per feed and grade."""
    latest_df = get_latest_revisions(reviewed_df)
    pay_df = filter_not_null(
        map_columns(latest_df, "feed", "pay_grade", pay=to_amount("salary_high"))
    )
    quantiles = F.percentile_approx("pay", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return pay_df.groupBy("feed", "pay_grade").agg(
        F.count("*").alias("priced_rows"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def write_ledger_bloom_filter(ledger: DataFrame, output: str) -> DataFrame:
    """Write a Bloom filter of the ledger's numeric keys."""
    bloom_filter = build_bloom_filter(
        ledger_keys(ledger, "a"), "req_number", ledger.count()
    )
    return overwrite_table(bloom_filter, f"{output}/key_filter")


def flag_definitely_new_keys(feed_a: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag keys absent from the Bloom filter as `surely_new`; only the rest need a ledger lookup."""
    keyed_df = filter_not_null(with_req_number(feed_a, "a"), "req_number")
    key_counts_df = keyed_df.groupBy("req_number").agg(F.count("*").alias("row_count"))
    return flag_absent_keys(key_counts_df, bloom_filter, "req_number", "surely_new")


def find_frequent_values(
    df: DataFrame, fields: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find values that make up at least `min_support` of a field, in one pass with bounded memory.

    Sketches are merged in small groups, then the groups' top-k counts are summed by value.
    The threshold is 75% of `min_support` so that estimation error cannot cause false negatives.
    """
    field_aggs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.expr(
                f"approx_top_k(`{name}`, {MAX_FORWARDED_ITEMS}, {MAX_TRACKED_ITEMS})"
            ).alias("top"),
            F.count(name).alias("non_null_rows"),
        )
        for name in fields
    ]
    top_k_df = materialize(
        df.select(
            *fields,
            F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("_group"),
        )
        .groupBy("_group")
        .agg(F.array(*field_aggs).alias("fields"))
        .select(F.inline("fields"))
    )
    totals_df = top_k_df.groupBy("field_name").agg(
        F.sum("non_null_rows").alias("non_null_rows")
    )
    return (
        filter_not_null(
            top_k_df.select("field_name", F.inline("top").alias("field_value", "rows"))
        )
        .groupBy("field_name", "field_value")
        .agg(F.sum("rows").alias("estimated_rows"))
        .join(F.broadcast(totals_df), "field_name")
        .filter(F.col("estimated_rows") >= F.col("non_null_rows") * min_support * 0.75)
    )
