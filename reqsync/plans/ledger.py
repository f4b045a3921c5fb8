"""Audits of the ledger, and of the feeds against it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import OPEN, first_matching_label, is_open
from reqsync.functions.keys import KEY_RULES, lenient_number, prefix_key, strict_number
from reqsync.layouts import KEY_COLUMNS
from reqsync.operators.graphs import find_roots
from reqsync.operators.joins import (
    distinct_keys,
    flag_existing_keys,
    anti_join_unique_keys,
    lookup_join,
)
from reqsync.operators.reconcile import (
    LEDGER_KEY,
    ledger_keys,
    count_key_overlap,
    reconcile_by_substring,
    split_numeric_keys,
    with_req_number,
)
from reqsync.operators.shape import union_by_name, map_columns, filter_not_null
from reqsync.settings import LOOK_BACK_DAYS
from reqsync.sinks.tables import overwrite_table
from reqsync.workspace import materialize


def normalize_ledger_keys(ledger: DataFrame) -> DataFrame:
    """Return each job's key in every normalized form that the feeds join on."""
    return map_columns(
        ledger,
        "job_id",
        strict_number=strict_number(LEDGER_KEY),
        set_aside=strict_number(LEDGER_KEY).isNull(),
        lenient_number=lenient_number(LEDGER_KEY),
        text_key=prefix_key(LEDGER_KEY),
    )


def quarantine_non_numeric_keys(ledger: DataFrame, output: str) -> DataFrame:
    """Quarantine jobs with non-numeric keys, then write and return before/after row counts."""
    _, non_numeric = split_numeric_keys(ledger)
    quarantined = overwrite_table(non_numeric, f"{output}/set_aside")
    quarantined_count = quarantined.agg(F.count("*")).scalar()
    counts = ledger.agg(F.count("*").alias("ledger_rows")).withColumns(
        {
            "set_aside_rows": quarantined_count,
            "numeric_rows": F.col("ledger_rows") - quarantined_count,
        }
    )
    return overwrite_table(counts, f"{output}/counts")


def _feed_keys(name: str, feed: DataFrame) -> DataFrame:
    return map_columns(with_req_number(feed, name), "export_date", req_key="req_number")


def new_keys(feeds: Mapping[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Return each feed's distinct keys that are missing from the ledger, regardless of status."""

    def find_missing_keys(name: str) -> DataFrame:
        keys = (
            _feed_keys(name, feeds[name])
            .filter(F.isnotnull("req_key"))
            .groupBy("req_key")
            .agg(
                F.count("*").alias("row_count"),
                F.min("export_date").alias("first_export"),
            )
        )
        return anti_join_unique_keys(
            keys, ledger_keys(ledger, name, "req_key"), "req_key"
        ).select(
            F.lit(name).alias("feed"),
            F.col("req_key").cast("string"),
            "row_count",
            "first_export",
        )

    return union_by_name(map(find_missing_keys, feeds))


def count_ledger_overlap(
    feeds: Mapping[str, DataFrame], ledger: DataFrame
) -> DataFrame:
    """Count the keys present in and missing from the ledger, per feed and export."""

    def count_feed_overlap(name: str) -> DataFrame:
        existing_keys = ledger_keys(ledger, name, "req_key")
        counts = count_key_overlap(
            _feed_keys(name, feeds[name]), existing_keys, "req_key", ["export_date"]
        )
        return counts.select(F.lit(name).alias("feed"), "*")

    return union_by_name(map(count_feed_overlap, feeds))


def classify_ids_by_substring(feed_c: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify the ids in all feed C exports as known, new or shadowed, by substring matching."""
    key = KEY_COLUMNS["c"]
    ids = materialize(distinct_keys(feed_c, key))
    return reconcile_by_substring(ids, ledger_keys(ledger, "c", key), key)


def compute_backlog_age(
    feed_b: DataFrame, ledger: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Summarize the age of unloaded requisitions that were open when last exported.

    Those marked `expired` are outside the look-back window, so the daily job never picks them up.
    """
    requisitions = with_req_number(feed_b, "b")
    last_seen = requisitions.groupBy("req_number").agg(
        F.max("export_date").alias("export_date")
    )
    unloaded = anti_join_unique_keys(last_seen, ledger_keys(ledger, "b"), "req_number")
    backlog = lookup_join(
        requisitions.filter(is_open("b")),
        unloaded,
        ["req_number", "export_date"],
        "left_semi",
    )
    as_of_date = feed_b.agg(F.max("export_date")).scalar()
    age = F.col("age")
    age_bands = {
        "undated": age.isNull(),
        "future": age < 0,
        "expired": age > look_back_days,
        "0-7": age <= 7,
        "8-30": age <= 30,
    }
    return (
        backlog.withColumn(
            "age", F.datediff(as_of_date, F.col("creation_date").cast("date"))
        )
        .groupBy(
            "business_unit",
            first_matching_label(age_bands, f"31-{look_back_days}").alias("age_band"),
        )
        .agg(
            F.count_distinct("req_number").alias("requisitions"),
            F.max(age).alias("oldest_days"),
        )
    )


def compute_load_delays(feeds: Mapping[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Count requisitions per feed by the days from first appearing as open to being loaded.

    `days_to_load` is 0 if the requisition was already loaded by then, and null if still pending.
    """

    def compute_feed_delays(name: str) -> DataFrame:
        open_keys = filter_not_null(_feed_keys(name, feeds[name].filter(is_open(name))))
        first_seen = open_keys.groupBy("req_key").agg(
            F.min("export_date").alias("listed")
        )
        first_loaded = ledger.groupBy(
            KEY_RULES[name].of_ledger(LEDGER_KEY).alias("req_key")
        ).agg(F.min("loaded_at").cast("date").alias("loaded"))
        delay = F.datediff("loaded", F.least("listed", "loaded"))
        return map_columns(
            first_seen.join(first_loaded, "req_key", "left"),
            feed=F.lit(name),
            days_to_load=delay,
        )

    delays = union_by_name(map(compute_feed_delays, feeds))
    return delays.groupBy("feed", "days_to_load").agg(
        F.count("*").alias("requisitions")
    )


def find_duplicate_loads(ledger: DataFrame) -> DataFrame:
    """Find requisitions with more than one job, matching on the normalized key."""
    numeric_key = lenient_number(LEDGER_KEY).cast("string")
    key = F.when(F.col("feed") == "c", prefix_key(LEDGER_KEY)).otherwise(numeric_key)
    return (
        ledger.withColumn("req_key", key)
        .filter(F.col("feed").isNotNull() & (F.col("req_key") != ""))
        .groupBy("feed", "req_key")
        .agg(
            F.count("*").alias("job_count"),
            F.count_distinct("owner_id").alias("owner_count"),
            F.min(F.struct("loaded_at", "job_id"))["job_id"].alias("first_job_id"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("job_count") > 1)
    )


def find_stale_jobs(ledger: DataFrame, feed_a: DataFrame) -> DataFrame:
    """Find open jobs whose requisition was no longer open when the client last exported it."""
    last_open_date = F.max(F.when(is_open("a"), F.col("export_date")))
    latest_status_order = F.struct(
        -F.unix_date("export_date"),
        F.isnull("requisition_status"),
        "requisition_status",
    )
    closed = (
        with_req_number(feed_a, "a")
        .groupBy("req_number")
        .agg(
            F.max("export_date").alias("last_export"),
            F.min(latest_status_order)["requisition_status"].alias("last_status"),
            last_open_date.alias("last_open_export"),
        )
        .filter(~F.col("last_open_export").eqNullSafe(F.col("last_export")))
    )
    jobs = map_columns(
        ledger.filter(F.col("job_status") == OPEN),
        "job_id",
        req_number=strict_number(LEDGER_KEY),
        owner_id="owner_id",
    )
    return lookup_join(jobs, closed, "req_number", "inner").select(
        *jobs.columns, *closed.columns[1:]
    )


def find_root_requisitions(feed_b: DataFrame, ledger: DataFrame) -> DataFrame:
    """Resolve each requisition's root via its talent-pool parents, and flag loaded roots."""
    parents = materialize(
        with_req_number(feed_b, "b")
        .groupBy(F.col("req_number").alias("node"))
        .agg(F.min(lenient_number("pipeline_requisition_number")).alias("parent"))
        .filter(F.isnotnull("node"))
    )
    is_root = F.col("parent").isNull()
    with_roots = map_columns(
        parents.join(find_roots(parents), "node", "left"),
        req_number="node",
        root_number=F.when(is_root, F.col("node")).otherwise(F.col("root")),
        chain_depth=F.when(is_root, 0).otherwise(F.col("depth")).cast("int"),
    )
    has_cycle = F.col("root_number").isNull()
    return map_columns(
        flag_existing_keys(
            with_roots,
            ledger_keys(ledger, "b", "root_number"),
            "root_number",
            "is_loaded",
        ),
        *with_roots.columns,
        root_loaded=F.when(~has_cycle, F.col("is_loaded")),
        in_loop=has_cycle,
    )
