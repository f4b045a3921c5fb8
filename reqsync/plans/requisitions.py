"""Views of the requisitions across feeds and across exports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsync.functions.classify import first_matching_label
from reqsync.functions.names import split_name
from reqsync.functions.numbers import range_midpoint, to_code
from reqsync.functions.text import leading_code, parse_location
from reqsync.functions.titles import base_title, coded_title, job_label, shorten_title
from reqsync.operators.enrich import apply_site_overrides
from reqsync.operators.joins import lookup_join
from reqsync.operators.shape import union_by_name, map_columns
from reqsync.settings import Site

# Per-feed mapping of common column name to source column, for the columns the feed provides.
COMMON_COLUMNS = {
    "a": {
        "req_key": "job_req_id",
        "title": "external_title",
        "recruiter": "recruiter",
        "pay_grade": "local_pay_grade",
        "department_number": "job_region",
        "salary_range": "salary_range",
    },
    "b": {
        "req_key": "requisition_number",
        "title": "requisition_title",
        "recruiter": "recruiter",
        "pay_grade": "grade_code",
        "department_number": "department_id",
        "business_unit": "business_unit",
    },
    "c": {
        "req_key": "job_requisition_id",
        "title": "job_requisition",
        "recruiter": "recruiter",
        "pay_grade": "compensation_grade",
        "department_number": "supervisory_organization",
        "job_class": "job_class",
    },
}

TRACKED_FIELDS = ("requisition_status", "recruiter", "salary_range")


def select_common_columns(feed_name: str, feed: DataFrame) -> DataFrame:
    return map_columns(
        feed,
        feed=F.lit(feed_name),
        export_date="export_date",
        **COMMON_COLUMNS[feed_name],
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds into one requisition table, deduplicating feed C's per-application rows."""
    tables = {name: select_common_columns(name, feed) for name, feed in feeds.items()}
    return union_by_name(
        df.distinct() if name == "c" else df for name, df in tables.items()
    )


def extract_job_titles(feed_b: DataFrame, feed_c: DataFrame) -> DataFrame:
    """Return each distinct key and title with its base title and the derived job name."""
    title_rules = {
        "b": (feed_b, base_title(shorten_title("raw_title"))),
        "c": (feed_c, coded_title("raw_title")),
    }
    titles = union_by_name(
        map_columns(
            select_common_columns(name, feed), "feed", "req_key", raw_title="title"
        )
        .distinct()
        .withColumn("base_title", title_expr)
        for name, (feed, title_expr) in title_rules.items()
    )
    return titles.withColumn("job_name", job_label("base_title", "req_key"))


def extract_recruiter_names(
    feeds: Mapping[str, DataFrame], cleaning_exprs: Mapping[str, Column]
) -> DataFrame:
    """Clean each feed's distinct `recruiter` names with its expression and split them."""
    names = union_by_name(
        map_columns(
            feed.filter(F.isnotnull("recruiter")).groupBy("recruiter").count(),
            feed=F.lit(name),
            raw_name="recruiter",
            clean_name=cleaning_exprs[name],
            row_count="count",
        )
        for name, feed in feeds.items()
    )
    return names.withColumn("parts", split_name("clean_name")).select(
        "feed", "raw_name", "clean_name", "parts.*", "row_count"
    )


def pay_by_location(feed_a: DataFrame) -> DataFrame:
    """Aggregate the advertised pay of distinct offers by area and state."""
    offers = feed_a.select("job_req_id", "job_location", "salary_range").distinct()
    return (
        map_columns(
            offers,
            place=parse_location("job_location"),
            pay=range_midpoint("salary_range"),
        )
        .groupBy("place.regional_area", "place.state_area")
        .agg(
            F.count("*").alias("offers"),
            F.count("pay").alias("priced_offers"),
            F.min("pay").alias("min_pay"),
            F.avg("pay").alias("mean_pay"),
            F.max("pay").alias("max_pay"),
        )
    )


def detect_listing_changes(feed_a: DataFrame) -> DataFrame:
    """Return the fields that changed since each requisition's previous listing.

    Insert-only loads miss these changes. Only the last row received per requisition and export
    is used, so each window partition has one row per export date.
    """
    history_window = Window.partitionBy("job_req_id").orderBy("export_date")
    change_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            "previous_export",
            F.col(f"previous.{name}").alias("old_value"),
            F.col(f"listing.{name}").alias("new_value"),
        )
        for name in TRACKED_FIELDS
    ]
    return (
        feed_a.filter(F.isnotnull("job_req_id"))
        .groupBy("job_req_id", "export_date")
        .agg(F.max(F.struct("received_at", *TRACKED_FIELDS)).alias("listing"))
        .withColumn("previous_export", F.lag("export_date").over(history_window))
        .withColumn("previous", F.lag("listing").over(history_window))
        .filter(F.isnotnull("previous_export"))
        .select("job_req_id", "export_date", F.inline(F.array(*change_structs)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def find_band_gaps(
    feed_b: DataFrame,
    feed_c: DataFrame,
    annual_bands: DataFrame,
    hourly_bands: DataFrame,
    sites: Iterable[Site],
) -> DataFrame:
    """Find grades in use that have no pay band, multiple bands, or a band without a midpoint."""
    join_keys = ["feed", "pay_grade", "job_class_id"]
    normalized_b = select_common_columns("b", feed_b).withColumn(
        "pay_grade", to_code("pay_grade")
    )
    feed_grades = [
        apply_site_overrides(normalized_b, sites).withColumn("job_class_id", F.lit("")),
        select_common_columns("c", feed_c).withColumn(
            "job_class_id", leading_code("job_class")
        ),
    ]
    band_tables = [
        annual_bands.select(F.lit("b"), "sg", F.lit(""), F.isnull("mid_pay")),
        hourly_bands.select(
            F.lit("c"), "compensation_grade", "job_class_id", F.isnull("mid_rate")
        ),
    ]
    bands = (
        union_by_name(df.toDF(*join_keys, "no_midpoint") for df in band_tables)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("band_count"),
            F.bool_or("no_midpoint").alias("no_midpoint"),
        )
    )
    problems = {
        "missing": F.col("band_count") == 0,
        "multiple": F.col("band_count") > 1,
        "no_midpoint": F.col("no_midpoint"),
    }
    return (
        lookup_join(
            union_by_name(feed_grades).dropna(subset=join_keys), bands, join_keys
        )
        .fillna(0, "band_count")
        .withColumn("problem", first_matching_label(problems))
        .filter(F.isnotnull("problem"))
        .groupBy(*join_keys, "problem", "band_count")
        .agg(
            F.count("*").alias("feed_rows"),
            F.count_distinct("req_key").alias("requisitions"),
        )
    )
