"""Streaming jobs that ingest new requisitions and contacts exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.keys import strict_number
from reqsync.functions.titles import job_label
from reqsync.operators.joins import anti_join_unique_keys
from reqsync.operators.shape import map_columns, filter_not_null
from reqsync.plans.feed_a import open_rows
from reqsync.plans.growing_ledger import LedgerSource, find_existing_keys
from reqsync.plans.load import manager_name
from reqsync.sinks.contact_book import ContactStore
from reqsync.sinks.tables import write_partition
from reqsync.streaming.job import StreamJob


class RequisitionIngestionJob(StreamJob):
    """Appends one job for each open feed A requisition that is missing from the ledger.

    A key may reappear at any time, so deduplication uses the target table instead of expiring
    state. A micro-batch scans only the key ranges it touches. `ledger` is queried for every
    micro-batch, so jobs loaded by other writers are excluded as well.
    """

    input_schema = (
        "job_req_id string, external_title string, requisition_status string, recruiter string,"
        " export_date date, received_at timestamp_ntz"
    )
    _JOBS = "req_number long, export_date date, job_name string, recruiter string"

    def __init__(self, spark: SparkSession, output: str, ledger: LedgerSource):
        super().__init__(spark, output)
        self._ledger, self._jobs = ledger, self.ranged_table(
            "jobs", ["req_number"], self._JOBS
        )

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        arrival_order = F.struct(
            "received_at", "export_date", "external_title", "recruiter"
        )
        open_reqs = filter_not_null(open_rows(batch_df), "req_number", "external_title")
        earliest = open_reqs.groupBy("req_number").agg(
            F.min(arrival_order).alias("first")
        )
        job_keys = self._jobs.matching(open_reqs).select("req_number")
        existing_keys = find_existing_keys(self._ledger, "a", open_reqs).union(job_keys)
        new_jobs = map_columns(
            anti_join_unique_keys(earliest, existing_keys, "req_number"),
            "req_number",
            export_date="first.export_date",
            job_name=job_label("first.external_title", "req_number"),
            recruiter="first.recruiter",
        )
        self._jobs.append(new_jobs)
        rejects = batch_df.filter(strict_number("job_req_id").isNull())
        write_partition(rejects, f"{self.output}/rejects", "batch_no", batch_no)

    def read(self) -> DataFrame:
        return self._jobs.read()


class ContactIngestionJob(StreamJob):
    """Creates any missing contacts for the hiring managers in reviewed rows."""

    input_schema = "feed string, contact string, hiring_manager string"

    def __init__(self, spark: SparkSession, output: str, contacts: DataFrame):
        super().__init__(spark, output)
        self._book = ContactStore(contacts, f"{output}/contacts")

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        self._book.get_or_create(batch_df, manager_name())

    def read(self) -> DataFrame:
        return self._book.created()
