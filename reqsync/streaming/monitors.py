"""Streaming jobs that keep running aggregates in Spark's state store and upsert changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.classify import is_open
from reqsync.operators.shape import union_by_name, map_columns, filter_not_null
from reqsync.settings import MAX_BATCH_ROWS
from reqsync.streaming.job import StreamJob
from reqsync.workspace import materialize


class _Monitor(StreamJob):
    """Maintains a table with schema `table_schema` that is unique on `keys`.

    `state_partitions` defaults to the session's shuffle partition count and cannot change after
    the first run. Each state partition adds overhead to every micro-batch.
    """

    keys: tuple[str, ...]
    table_schema: str
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ):
        super().__init__(spark, output)
        self.table = self.keyed_table("current", self.keys, self.table_schema)
        if state_partitions is not None:
            self.stream_session = spark.newSession()
            for name, value in spark.conf.getAll.items():
                if spark.conf.isModifiable(name):
                    self.stream_session.conf.set(name, value)
            self.stream_session.conf.set(
                "spark.sql.shuffle.partitions", state_partitions
            )

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        if not self.table.upsert(batch_df, batch_no):
            # The table already has this micro-batch; force evaluation to update the state store.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self.table.read()


class ExportCountsMonitor(_Monitor):
    """Tracks totals per feed B export and business unit, updating them as late rows arrive."""

    input_schema = (
        "export_date date, business_unit string, current_phase string, current_state string,"
        " received_at timestamp_ntz"
    )
    keys = ("export_date", "business_unit")
    table_schema = (
        "export_date date, business_unit string, row_count long, open_rows long, late_rows long,"
        " last_received_at timestamp_ntz"
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(*self.keys).agg(
            F.count("*").alias("row_count"),
            F.count_if(is_open("b")).alias("open_rows"),
            F.count_if(F.col("received_at").cast("date") > F.col("export_date")).alias(
                "late_rows"
            ),
            F.max("received_at").alias("last_received_at"),
        )


class LatestBatchesMonitor(_Monitor):
    """Tracks pre-load checks for each review batch's latest revision, in any arrival order."""

    input_schema = (
        "batch_id long, revision int, saved_at timestamp_ntz, client_req_number string,"
        " record_owner string"
    )
    keys = ("batch_id",)
    table_schema = (
        "batch_id long, revision int, saved_at timestamp_ntz, row_count long, keyless_rows long,"
        " ownerless_rows long, over_cap boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_partitions: int | None = None,
        row_cap: int = MAX_BATCH_ROWS,
    ):
        super().__init__(spark, output, state_partitions)
        self._row_cap = row_cap

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("batch_id", "revision").agg(
            F.max("saved_at").alias("saved_at"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("client_req_number")).alias("keyless_rows"),
            F.count_if(F.coalesce(F.trim("record_owner"), F.lit("")) == "").alias(
                "ownerless_rows"
            ),
            (F.count("*") > self._row_cap).alias("over_cap"),
        )

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        # Revisions are append-only, so within a revision the higher row count is more recent.
        other_columns = [
            name
            for name in batch_df.columns
            if name not in ("batch_id", "revision", "row_count")
        ]
        metrics = F.struct("revision", "row_count", *other_columns, "has_changed")
        updates = materialize(batch_df.withColumn("has_changed", F.lit(True)))
        latest = (
            union_by_name([updates, self.table.read(among=updates)])
            .groupBy("batch_id")
            .agg(F.max(metrics).alias("newest"))
            .select("batch_id", "newest.*")
        )
        super().write(latest.filter("has_changed"), batch_no)


class CurrentRequisitionsMonitor(_Monitor):
    """Maintains one row per feed C requisition, with an exact count of distinct candidates.

    Deduplication state is keyed by (requisition, candidate) instead of holding one set per
    requisition. This avoids skew by spreading a hot requisition's state across all partitions.
    """

    input_schema = "job_requisition_id string, job_requisition string, candidate_id string, export_date date"
    keys = ("job_requisition_id",)
    table_schema = (
        "job_requisition_id string, first_export date, last_export date, is_open boolean,"
        " source_rows long, candidates long"
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        statuses = map_columns(
            filter_not_null(stream, *self.keys),
            *self.keys,
            "export_date",
            is_open=F.coalesce(is_open("c"), F.lit(False)),
        )
        unique_applications = filter_not_null(
            stream.select(*self.keys, "candidate_id")
        ).distinct()
        last_open_date = F.max(F.when(F.col("is_open"), F.col("export_date")))
        return (
            union_by_name([statuses, unique_applications])
            .groupBy(*self.keys)
            .agg(
                F.min("export_date").alias("first_export"),
                F.max("export_date").alias("last_export"),
                last_open_date.eqNullSafe(F.max("export_date")).alias("is_open"),
                F.count("is_open").alias("source_rows"),
                F.count("candidate_id").alias("candidates"),
            )
        )
