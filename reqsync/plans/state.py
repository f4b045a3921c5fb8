"""The current state of every feed B requisition, updated incrementally with each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.layouts import DELIVERY_COLUMNS
from reqsync.operators.reconcile import with_req_number
from reqsync.operators.shape import map_columns
from reqsync.sinks.tables import KeyedTable, overwrite_table
from reqsync.workspace import run_concurrently

_FIELDS = ("current_phase", "current_state", "recruiter", "grade_code")
_SCHEMA = (
    "req_number long, current_phase string, current_state string, recruiter string,"
    " grade_code string, first_export date, last_export date, received_at timestamp_ntz"
)


class RequisitionState:
    """State table with the latest record per requisition, by export date and then arrival time.

    The record is selected with a max aggregate, so late-arriving data never overwrites a newer
    row, and merges are idempotent and independent of delivery order.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        schema = StructType.fromDDL(_SCHEMA)
        self._table = KeyedTable(spark, f"{output}/state", ["req_number"], schema)

    def merge(self, delivery: DataFrame, delivery_name: str) -> None:
        """Upsert a delivery by key. Rows without a key are quarantined under `delivery_name`."""
        rows = with_req_number(
            delivery.select("requisition_number", *DELIVERY_COLUMNS, *_FIELDS), "b"
        )
        has_key = F.col("req_number").isNotNull()
        updates = map_columns(
            rows.filter(has_key),
            "req_number",
            "received_at",
            *_FIELDS,
            first_export="export_date",
            last_export="export_date",
        )
        merged = (
            updates.unionByName(self._table.read(among=updates))
            .groupBy("req_number")
            .agg(
                F.min("first_export").alias("first_export"),
                F.max(F.struct("last_export", "received_at", *_FIELDS)).alias("latest"),
            )
            .select("req_number", "first_export", "latest.*")
        )
        run_concurrently(
            delivery.sparkSession,
            lambda: self._table.upsert(merged),
            lambda: overwrite_table(
                rows.filter(~has_key),
                f"{self._output}/set_aside/delivery={delivery_name}",
            ),
        )

    def read(self) -> DataFrame:
        return self._table.read()
