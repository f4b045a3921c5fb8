"""Streaming ingestion of files in feed A's inboxes. Each version of a file is read once."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.functions.classify import is_open
from reqsync.functions.titles import job_label
from reqsync.layouts import EXPORTS, Layout
from reqsync.operators.joins import distinct_keys, anti_join_unique_keys, new_records
from reqsync.operators.reconcile import split_numeric_keys
from reqsync.operators.shape import union_by_name, map_columns, filter_not_null
from reqsync.plans.feed_a import open_rows
from reqsync.plans.fetch import KEYED_LEDGER_LAYOUT, stage_scan
from reqsync.plans.growing_ledger import LedgerSource, find_existing_keys
from reqsync.settings import FileNamePatterns
from reqsync.sinks.tables import append_rows, read_appended, write_partition
from reqsync.sources.folder_tree import list_files
from reqsync.sources.routing import in_inbox, is_export, is_ledger
from reqsync.sources.scan import OK, ScanResult, scan_files
from reqsync.streaming.job import StreamJob
from reqsync.workspace import materialize, run_concurrently


class FileIngestionJob(StreamJob):
    """Base class for jobs that ingest files, as rows of binary content or from a folder tree."""

    input_schema = (
        "file_id long, folder string, file_name string, modified_at timestamp_ntz,"
        " file_bytes binary"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        names: FileNamePatterns = FileNamePatterns(),
    ):
        super().__init__(spark, output)
        self.names = names

    def watch(self, root: str) -> None:
        """Ingest the files that have landed under `root` since the last run, then stop.

        The stream is the file listing, which identifies a file by path, modification time and
        size. Empty files and files overwritten under the same name are therefore picked up too.
        """
        seen_path = f"{self.output}/seen"
        listing = self.transform(list_files(self.spark, root))
        new_files = new_records(
            listing, read_appended(self.spark, seen_path, listing.schema), "file_id"
        )
        append_rows(new_files, seen_path)
        reader = self.spark.readStream.schema(listing.schema).option(
            "recursiveFileLookup", True
        )
        self.catch_up(reader.parquet(seen_path))

    def staged(self, table: str = "exports") -> ScanResult:
        """Return the staged records and rejected files of all micro-batches so far."""
        return ScanResult(self.spark.read.parquet(f"{self.output}/staging/{table}"))

    def _stage(
        self, files: DataFrame, layout: Layout, table: str, batch_no: int
    ) -> ScanResult:
        staging_path = f"{self.output}/staging/{table}"
        return stage_scan(
            scan_files(files, layout), staging_path, f"batch_no={batch_no}"
        )


class ExportFileIngestionJob(FileIngestionJob):
    """Stages the records of every export and maintains running totals per inbox.

    Totals are additive and each inbox's open keys are stored in a table, so a micro-batch never
    rereads earlier records and scans only the key ranges it touches.
    """

    _LAYOUT = replace(EXPORTS["a"], required=("job_req_id", "requisition_status"))
    _KEY = ("folder", "job_req_id")
    _COUNTS = ("export_files", "refused_files", "record_count", "open_keys")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        names: FileNamePatterns = FileNamePatterns(),
    ):
        super().__init__(spark, output, names)
        columns = ["folder string", *(f"{metric} long" for metric in self._COUNTS)]
        self._totals = self.keyed_table("totals", ["folder"], ", ".join(columns))
        self._open = self.ranged_table(
            "open_keys", self._KEY, "folder string, job_req_id string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_export("a", self.names))

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        scan = self._stage(batch_df, self._LAYOUT, "exports", batch_no)
        keys = distinct_keys(scan.records.filter(is_open("a")), self._KEY)
        new_keys = materialize(
            anti_join_unique_keys(keys, self._open.matching(keys), self._KEY)
        )
        file_counts = map_columns(
            scan.files,
            "folder",
            "record_count",
            export_files=F.lit(1),
            refused_files=(F.col("verdict") != OK).cast("int"),
        )
        deltas = [file_counts, map_columns(new_keys, "folder", open_keys=F.lit(1))]
        totals = (
            union_by_name([self._totals.read(among=scan.rows), *deltas])
            .groupBy("folder")
            .agg(
                *(F.zeroifnull(F.sum(metric)).alias(metric) for metric in self._COUNTS)
            )
        )
        # Order matters: on a retry, either the totals are committed or the keys are still new.
        self._totals.upsert(totals, batch_no)
        self._open.append(new_keys)

    def read(self) -> DataFrame:
        return self._totals.read()


class FileDropIngestionJob(FileIngestionJob):
    """Ingests export and ledger files, creating one job per new open requisition.

    A key is new if it is absent from `ledger` and from every ledger file, in any inbox, that is no
    newer than the export. Its earliest record creates the job; later ledgers never remove jobs.
    A micro-batch scans only the key ranges it touches in the jobs and ledger key tables.
    """

    _JOBS = "req_number long, folder string, file_id long, job_name string, recruiter string"
    _SIGHTINGS = "req_number long, modified_at timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        ledger: LedgerSource,
        names: FileNamePatterns = FileNamePatterns(),
    ):
        super().__init__(spark, output, names)
        self._ledger, self._jobs = ledger, self.ranged_table(
            "jobs", ["req_number"], self._JOBS
        )
        self._sightings = self.ranged_table(
            "ledger_keys", ["req_number"], self._SIGHTINGS
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            is_export("a", self.names) | (in_inbox("a") & is_ledger(self.names))
        )

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        open_reqs, _ = run_concurrently(
            self.spark,
            lambda: self._first_offers(
                batch_df.filter(is_export("a", self.names)), batch_no
            ),
            lambda: self._remember_ledgers(
                batch_df.filter(is_ledger(self.names)), batch_no
            ),
        )
        job_keys = self._jobs.matching(open_reqs).select("req_number")
        existing_keys = find_existing_keys(self._ledger, "a", open_reqs).union(job_keys)
        new_jobs = map_columns(
            anti_join_unique_keys(
                self._before_any_ledger(open_reqs), existing_keys, "req_number"
            ),
            "req_number",
            "folder",
            "file_id",
            job_name=job_label("external_title", "req_number"),
            recruiter="recruiter",
        )
        self._jobs.append(new_jobs)

    def read(self) -> DataFrame:
        return self._jobs.read()

    def _first_offers(self, exports: DataFrame, batch_no: int) -> DataFrame:
        """Return the earliest open record per key, writing records with null keys to rejects."""
        records = open_rows(
            self._stage(exports, EXPORTS["a"], "exports", batch_no).records
        )
        rejects = records.filter(F.isnull("req_number")).withColumn(
            "reason", F.lit("bad_key")
        )
        write_partition(
            rejects.drop("req_number"), f"{self.output}/rejects", "batch_no", batch_no
        )
        arrival_order = F.struct(
            "modified_at",
            "file_id",
            "record_no",
            "folder",
            "external_title",
            "recruiter",
        )
        earliest = (
            filter_not_null(records, "req_number")
            .groupBy("req_number")
            .agg(F.min(arrival_order).alias("first"))
        )
        return materialize(earliest.select("req_number", "first.*"))

    def _remember_ledgers(self, ledgers: DataFrame, batch_no: int) -> None:
        """Store only each key's earliest occurrence, since ledger files are cumulative."""
        scan = self._stage(ledgers, KEYED_LEDGER_LAYOUT, "ledgers", batch_no)
        keys, _ = split_numeric_keys(scan.records)
        first_seen = keys.groupBy("req_number").agg(
            F.min("modified_at").alias("modified_at")
        )
        self._sightings.append(self._before_any_ledger(first_seen))

    def _before_any_ledger(self, df: DataFrame) -> DataFrame:
        """Keep rows older than every ledger file with their key. `df` must have unique keys."""
        history = self._sightings.matching(df)
        first_seen = history.groupBy("req_number").agg(
            F.min("modified_at").alias("since")
        )
        is_earlier = F.isnull("since") | (F.col("modified_at") < F.col("since"))
        return (
            df.join(first_seen, "req_number", "left").filter(is_earlier).drop("since")
        )
