"""Incremental daily prepare, publish and load pipeline for feed A."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.functions.classify import first_matching_label
from reqsync.functions.titles import job_label
from reqsync.operators.joins import keep_keys, lookup_join
from reqsync.operators.reconcile import ledger_keys
from reqsync.operators.resolve import SURNAME_TOKENIZERS, resolve_user
from reqsync.operators.shape import filter_days, list_days, map_columns
from reqsync.plans.feed_a import open_rows, filter_unloaded_requisitions
from reqsync.sinks.journal import Journal
from reqsync.sinks.loader import load_records
from reqsync.sinks.tables import (
    read_appended,
    read_snapshot,
    overwrite_partitions,
    write_partition,
)
from reqsync.workspace import materialize, run_concurrently

_BATCH_SCHEMA = "run_date date, req_number long, job_name string, record_owner string"
_JOB_SCHEMA = "req_number long, load_date date, job_name string, owner_id long"


class _Watermark(NamedTuple):
    """Inclusive high-water mark on export date (`day`) and ingestion time (`received`)."""

    day: date = date.min
    received: datetime = datetime.min

    @property
    def name(self) -> str:
        return f"{self.day}_{self.received.isoformat(timespec='microseconds').replace(':', '')}"

    def is_past(self, column: str) -> Column:
        return F.col(column) <= F.lit(self.day.isoformat()).cast("date")

    def has_arrived(self) -> Column:
        return F.col("received_at") <= F.lit(self.received.isoformat()).cast(
            "timestamp_ntz"
        )


@dataclass(frozen=True)
class DailyCycle:
    """Publishes each open requisition in daily batches until it is loaded, and never afterwards.

    Whether a key can be loaded on a given day depends only on that day's rows. Backfilling any
    number of days therefore takes one pass: each key is published up to its first loadable day.

    A late-arriving row, whose day is already published, is picked up by the next run under its
    original date. It goes into a supplemental batch in `late/`, which preserves manual edits to
    the published batch. This requires `received_at` to be the time the row was ingested into the
    feed table. If it is null, the row is treated as having arrived with its export.
    """

    ledger: DataFrame
    users: DataFrame
    output: str

    def run(self, feed_df: DataFrame, end_date: date | None = None) -> None:
        """Publish and load rows added since the last run, up to and including any `end_date`."""
        self.publish(feed_df, end_date)
        self.load()

    def offers(self, feed_df: DataFrame) -> DataFrame:
        """Return open requisitions whose key is in neither the ledger nor the jobs loaded since."""
        existing_keys = ledger_keys(self.ledger, "a").union(
            self.jobs().select("req_number")
        )
        return map_columns(
            filter_unloaded_requisitions(feed_df, existing_keys),
            run_date="export_date",
            req_number="req_number",
            job_name=job_label("external_title", "req_number"),
            record_owner="recruiter",
        )

    def publish(self, feed_df: DataFrame, end_date: date | None = None) -> None:
        """Load any batches pending from an earlier run, then publish the unprocessed rows."""
        self.load()
        export_timestamp = F.col("export_date").cast("timestamp_ntz")
        feed_df = feed_df.withColumn(
            "received_at", F.coalesce("received_at", export_timestamp)
        )
        last_watermark = self._progress("published")
        new_watermark = self._reach(feed_df, end_date, last_watermark)
        if new_watermark == last_watermark:
            return
        received_df = feed_df.filter(
            new_watermark.is_past("export_date") & new_watermark.has_arrived()
        )
        pending_df = received_df.filter(
            ~(last_watermark.is_past("export_date") & last_watermark.has_arrived())
        )
        candidates = self.offers(pending_df)
        if late_days := list_days(
            pending_df.filter(last_watermark.is_past("export_date")), "export_date"
        ):
            # Validate late-arriving rows together with earlier rows for the same date and key.
            processed_df = filter_days(received_df, "export_date", late_days).filter(
                last_watermark.has_arrived()
            )
            prior_candidates = keep_keys(
                self.offers(processed_df), candidates, ["run_date", "req_number"]
            )
            candidates = candidates.unionByName(prior_candidates)
        candidates = materialize(candidates)
        load_dates = self._first_loads(self._decide(candidates)).select(
            "req_number", "load_date"
        )
        should_publish = F.col("load_date").isNull() | (
            F.col("run_date") <= F.col("load_date")
        )
        batches = (
            lookup_join(candidates, load_dates, "req_number")
            .filter(should_publish)
            .select(*candidates.columns)
        )
        null_key_df = open_rows(pending_df).filter(F.col("req_number").isNull())
        null_key_df = null_key_df.withColumnRenamed("export_date", "run_date")
        run_concurrently(
            feed_df.sparkSession,
            lambda: self._store(batches, "batches", last_watermark),
            lambda: self._store(null_key_df, "keyless", last_watermark),
        )
        self._journal.mark("published", new_watermark.name)

    def load(self) -> None:
        """Load the current contents of the batches that are published but not yet loaded."""
        last_watermark, new_watermark = map(self._progress, ("loaded", "published"))
        if last_watermark == new_watermark:
            return
        is_pending = ~last_watermark.is_past("run_date") & new_watermark.is_past(
            "run_date"
        )
        on_time_df = self._read("batches").filter(is_pending)
        published_df = on_time_df.union(
            self._read(f"late/batches/after={last_watermark.name}")
        )
        validated_df = materialize(self._decide(published_df))
        run_concurrently(
            validated_df.sparkSession,
            lambda: load_records(
                self._first_loads(validated_df), f"{self.output}/jobs", ["req_number"]
            ),
            lambda: self._store(
                validated_df.filter(F.isnotnull("reason")), "rejects", last_watermark
            ),
        )
        self._journal.mark("loaded", new_watermark.name)

    def batches(self) -> DataFrame:
        return self._read("batches").union(self._read("late/batches"))

    def jobs(self) -> DataFrame:
        """Return the jobs that this cycle has added to its working copy of the ledger."""
        schema = StructType.fromDDL(_JOB_SCHEMA)
        return read_appended(self.ledger.sparkSession, f"{self.output}/jobs", schema)

    def history(self) -> DataFrame:
        """Return every published key with its daily batch count and its loaded job, if any."""
        batch_counts = (
            self.batches()
            .groupBy("req_number")
            .agg(F.count_distinct("run_date").alias("days_offered"))
        )
        return batch_counts.join(self.jobs(), "req_number", "left")

    @property
    def _journal(self) -> Journal:
        return Journal(self.ledger.sparkSession, f"{self.output}/journal")

    def _progress(self, step: str) -> _Watermark:
        if (watermark_name := self._journal.last_run(step)) is None:
            return _Watermark()
        day, received_at = watermark_name.split("_")
        return _Watermark(date.fromisoformat(day), datetime.fromisoformat(received_at))

    @staticmethod
    def _reach(
        feed_df: DataFrame, end_date: date | None, last_watermark: _Watermark
    ) -> _Watermark:
        if end_date is not None:
            feed_df = feed_df.filter(
                F.col("export_date") <= max(end_date, last_watermark.day)
            )
        day, received_at = feed_df.agg(
            F.max("export_date"), F.max("received_at")
        ).first()
        return (
            last_watermark
            if day is None
            else _Watermark(*map(max, last_watermark, (day, received_at)))
        )

    def _read(self, table: str) -> DataFrame:
        schema = StructType.fromDDL(_BATCH_SCHEMA)
        return read_snapshot(self.ledger.sparkSession, f"{self.output}/{table}", schema)

    def _store(self, df: DataFrame, table: str, last_watermark: _Watermark) -> None:
        """Write new dates to their own partitions, and already processed dates to `late/`."""
        is_late = last_watermark.is_past("run_date")
        overwrite_partitions(
            df.filter(~is_late), f"{self.output}/{table}", ["run_date"]
        )
        if last_watermark != _Watermark():
            write_partition(
                df.filter(is_late),
                f"{self.output}/late/{table}",
                "after",
                last_watermark.name,
            )

    def _decide(self, df: DataFrame) -> DataFrame:
        """Validate `df`, returning one row per date and key with its rejection `reason`, if any."""
        resolved_df = resolve_user(
            df, self.users, SURNAME_TOKENIZERS["a"], owner_id="record_owner"
        )
        job_fields = F.struct("job_name", "record_owner", "owner_id")
        rejection_rules = {
            "conflict": F.col("least") != F.col("greatest"),
            "no_name": F.col("least.job_name").isNull(),
            "no_owner": F.col("least.owner_id").isNull(),
        }
        return (
            resolved_df.groupBy("run_date", "req_number")
            .agg(F.min(job_fields).alias("least"), F.max(job_fields).alias("greatest"))
            .select(
                "run_date",
                "req_number",
                "least.*",
                first_matching_label(rejection_rules).alias("reason"),
            )
        )

    @staticmethod
    def _first_loads(validated_df: DataFrame) -> DataFrame:
        job = F.struct(F.col("run_date").alias("load_date"), "job_name", "owner_id")
        loadable_df = validated_df.filter(F.col("reason").isNull())
        earliest_df = loadable_df.groupBy("req_number").agg(F.min(job).alias("job"))
        return earliest_df.select("req_number", "job.*")
