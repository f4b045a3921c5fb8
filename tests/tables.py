"""Test DataFrame builders. Tests specify only the relevant fields; all names are fictional."""

from datetime import date, datetime, time
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reqsync.layouts import EXPORTS, REVIEW_CELLS

MONDAY = date(2024, 11, 4)
TUESDAY = date(2024, 11, 5)
WEDNESDAY = date(2024, 11, 6)

DEFAULT_CELLS = {
    "a": {
        "external_title": "Clerk",
        "job_location": "Varwick, QA",
        "salary_range": "$80,000 - $100,000",
        "hiring_manager": "Hal Moor",
        "requisition_status": "Open",
        "recruiter": "Ada Vale",
    },
    "b": {
        "requisition_title": "Lab Clerk - Nights",
        "recruiter": "Vale, Ada Q",
        "hiring_manager_first_name": "Hal",
        "hiring_manager_last_name": "Moor",
        "creation_date": datetime(2024, 11, 1, 8, 30),
        "current_phase": "Open",
        "current_state": "Posted",
        "grade_code": "12",
        "salary_grade": "Salary Grade 12",
    },
    "c": {
        "job_requisition": "R0 Unit Clerk (Open)",
        "job_class": "K1 - Care Staff",
        "recruiter": "Ada Vale (1)[C]",
        "hiring_manager": "Hal Moor (9)",
        "compensation_grade": "G1",
    },
}


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields default to null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def single_column_table(spark: SparkSession, schema: str, values) -> DataFrame:
    return table(spark, schema, [(value,) for value in values])


def feed(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    layout = EXPORTS[name]
    column_defs = [
        f"{c} {'timestamp_ntz' if c in layout.timestamps else 'string'}"
        for c in layout.columns
    ]
    rows_with_defaults = [
        {"export_date": MONDAY} | DEFAULT_CELLS[name] | row for row in rows
    ]
    timestamped_rows = [
        {"received_at": datetime.combine(row["export_date"], time(6))} | row
        for row in rows_with_defaults
    ]
    return table(
        spark,
        ", ".join([*column_defs, "export_date date, received_at timestamp_ntz"]),
        timestamped_rows,
    )


def reviewed(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {
        "batch_id": 1,
        "revision": 1,
        "feed": "a",
        "run_date": MONDAY,
        "saved_at": datetime(2024, 11, 4, 9),
        "job_name": "Clerk",
        "record_owner": "Ada Vale",
    }
    review_schema = ", ".join(f"{column} string" for column in REVIEW_CELLS)
    batch_schema = "batch_id long, revision int, feed string, run_date date, saved_at timestamp_ntz"
    return table(
        spark, f"{batch_schema}, {review_schema}", [defaults | row for row in rows]
    )


def ledger(spark: SparkSession, *keys: str | None) -> DataFrame:
    return table(spark, "job_id long, client_req_number string", enumerate(keys))


USER_SCHEMA = (
    "user_id long, full_name string, first_name string, last_name string, is_active boolean,"
    " coach string"
)


def users(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "Ada Vale", "Ada", "Vale", True, "Bo Reed"),
        (2, "Bo Reed", "Bo", "Reed", True, None),
        (3, "Cy Reed", "Cy", "Reed", True, "Ada Vale"),
        (4, "Cy Reed", "Cy", "Reed", True, "Bo Reed"),
        (5, "Di Moss", "Di", "Moss", False, None),
    ]
    return table(spark, USER_SCHEMA, rows)


def contacts(spark: SparkSession, *names: str) -> DataFrame:
    schema = "contact_id long, full_name string, first_name string, last_name string"
    return table(
        spark,
        schema,
        [
            (contact_id, name, *name.split()[:2])
            for contact_id, name in enumerate(names, 1)
        ],
    )


def annual_bands(spark: SparkSession, *bands: tuple) -> DataFrame:
    """Create annual pay bands from (grade, minimum, midpoint) tuples."""
    schema = "band_order long, sg string, min_pay decimal(12,2), mid_pay decimal(12,2)"
    rows = [
        (band_order, grade, *(amount and Decimal(amount) for amount in amounts))
        for band_order, (grade, *amounts) in enumerate(bands)
    ]
    return table(spark, schema, rows)


def hourly_bands(spark: SparkSession, *bands: tuple) -> DataFrame:
    """Create hourly pay bands from (grade, job class, midpoint, FLSA status) tuples."""
    schema = (
        "band_order long, compensation_grade string, job_class_id string, mid_rate string,"
        " flsa string"
    )
    return table(
        spark, schema, [(band_order, *band) for band_order, band in enumerate(bands)]
    )
