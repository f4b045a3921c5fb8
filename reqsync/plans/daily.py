"""Daily pipeline: fetch, prepare, validate, publish, load and report on every configured feed."""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.functions.classify import first_matching_label
from reqsync.layouts import EXPORTS, FEED_OF_JOB
from reqsync.learning.decisions import NameModel
from reqsync.operators.joins import new_records
from reqsync.operators.reconcile import LEDGER_KEY
from reqsync.operators.shape import add_constants, union_by_name, map_columns
from reqsync.plans.fetch import StagedFeed, fetch_feed, read_staged_feed
from reqsync.plans.load import Crm, load_report_path, read_loaded_keys, plan_load
from reqsync.plans.lookups import Lookups
from reqsync.plans.prepare import prepare_job
from reqsync.plans.publish import RUN_COUNTS, read_review_files
from reqsync.settings import FeedSettings
from reqsync.sinks.delivery import SendPolicy, Writer
from reqsync.sinks.journal import Journal
from reqsync.sinks.loader import LOADED, SKIPPED_OUTCOMES
from reqsync.sinks.tables import is_complete, read_snapshot, overwrite_table
from reqsync.sources.routing import in_inbox
from reqsync.sources.scan import OK
from reqsync.sources.tables import single_row_table
from reqsync.workspace import run_concurrently

log = logging.getLogger(__name__)

_METRIC_COLUMNS = (
    "inboxes",
    "unusable_files",
    "rows_read",
    "rejected_rows",
    "batch_rows",
    "warnings",
    "loaded_rows",
    "skipped_rows",
    "failed_rows",
)


class UnusableFeedError(Exception):
    """Raised when a feed has inboxes, but none with both a valid export and a valid ledger."""


def _with_part_suffix(name: object, part: int) -> str:
    return f"{name}" if part == 1 else f"{name}_part{part}"


@dataclass(frozen=True)
class DailyRun:
    """Orchestrates one day's run of the jobs in `settings` over the inboxes in `files`.

    Feeds run concurrently, and a failed feed is reported without stopping the others. Completed
    steps are recorded in the journal and skipped on reruns. The run can therefore resume after a
    failure, or run with `load=False` in the morning and again after the review files are edited.

    Unusable inboxes are fetched again on every attempt. If other inboxes were published in the
    meantime, a recovered inbox becomes an additional *part* of the run, with separate review files
    under `<job>_part2` so that manual edits are not overwritten. There is a single CRM, so each
    export is reconciled against all of its feed's ledger files. The load steps apply the learned
    `names` model, if provided.
    """

    files: DataFrame
    lookups: Lookups
    settings: Mapping[str, FeedSettings]
    output: str
    run_date: date
    writer: Writer | None = None
    policy: SendPolicy = SendPolicy()
    names: NameModel | None = None

    def run(self, load: bool = True) -> DataFrame:
        """Run the pending steps, then write and return a report with one row per job.

        A job's `status` is the first match among `failed`, `blocked` (row cap exceeded), `partial`
        (some inboxes are unusable), `rows_failed` (the load has rejects), `loaded` and `published`.
        """
        feeds = sorted({FEED_OF_JOB[job] for job in self.settings})
        feed_results = run_concurrently(
            self.files.sparkSession,
            *(partial(self._run_feed, feed, load) for feed in feeds),
        )
        errors = {
            job: error for result in feed_results for job, error in result.items()
        }
        return overwrite_table(
            self._report(errors), f"{self.output}/reports/{self.run_date}"
        )

    def _run_feed(self, feed: str, load: bool) -> dict[str, str | None]:
        """Fetch the feed, run its jobs, and return each job's error, if any."""
        jobs = sorted(job for job in self.settings if FEED_OF_JOB[job] == feed)
        if error := self._attempt(f"fetch_{feed}", partial(self._fetch, feed, jobs[0])):
            return dict.fromkeys(jobs, error)
        tasks = (partial(self._run_job, job, load) for job in jobs)
        return dict(zip(jobs, run_concurrently(self.files.sparkSession, *tasks)))

    def _run_job(self, job: str, load: bool) -> str | None:
        actions = {"publish": self._publish}
        if load and self.settings[job].crm is not None:
            actions["load"] = self._load
        for part in self._parts(FEED_OF_JOB[job]):
            for name, action in actions.items():
                step = _with_part_suffix(f"{name}_{job}", part)
                if not self._is_done(step):
                    if error := self._attempt(step, partial(action, job, part)):
                        return error
                    self._journal.mark(step, self.run_date)
        return None

    def _attempt(self, step: str, action: Callable[[], object]) -> str | None:
        """Run a step and return its error message, or None on success."""
        try:
            action()
        except Exception as error:
            log.exception("%s failed for %s", step, self.run_date)
            return f"{step}: {type(error).__name__}: {error}".splitlines()[0]
        return None

    def _fetch(self, feed: str, job: str) -> None:
        """Stage the inboxes not used by previous parts, recording a new part if any is usable."""
        files = self.files.filter(in_inbox(feed))
        previous_parts = self._fetched(feed)
        for staged in previous_parts:
            files = new_records(files, staged.inboxes.filter("is_usable"), "folder")
        if previous_parts and files.isEmpty():
            return
        part = len(previous_parts) + 1
        staged = fetch_feed(
            files, feed, self._staging(feed, part), self.settings[job].file_names
        )
        inbox_count, usable_count = staged.inboxes.agg(
            F.count("*"), F.count_if("is_usable")
        ).first()
        if usable_count or not inbox_count:
            self._journal.mark(_with_part_suffix(f"fetch_{feed}", part), self.run_date)
        elif not previous_parts:
            raise UnusableFeedError("no inbox has a sound export and a sound ledger")

    def _publish(self, job: str, part: int) -> None:
        feed = FEED_OF_JOB[job]
        folder = f"{self.output}/{_with_part_suffix(job, part)}"
        staged_parts = self._fetched(feed)
        export_df = map_columns(
            staged_parts[part - 1].reconcilable,
            *EXPORTS[feed].columns,
            export_date=F.lit(self.run_date),
        )
        ledger = self._ledger(staged_parts)
        loaded_keys_df = read_loaded_keys(ledger, self._crm_root, feed)
        ledger = ledger.union(loaded_keys_df.select(F.col("req_number").cast("string")))
        prepare_job(
            job,
            export_df,
            ledger,
            self.lookups,
            self.settings[job],
            folder,
            [self.run_date],
        )

    def _load(self, job: str, part: int) -> None:
        feed = FEED_OF_JOB[job]
        folder = f"{self.output}/{_with_part_suffix(job, part)}"
        crm_lookups = self.lookups.require("crm_users", "crm_contacts")
        ledger = self._ledger(self._fetched(feed))
        crm = Crm(ledger, *crm_lookups, self._crm_root, self.names)
        reviewed = read_review_files(
            self.files.sparkSession, job, folder, self.run_date
        )
        label = _with_part_suffix(self.run_date, part)
        load_plan = plan_load(feed, reviewed, crm, self.settings[job].crm, label)
        load_plan.begin().finish(self.writer, self.policy)

    def _parts(self, feed: str) -> list[int]:
        return list(
            takewhile(
                lambda part: self._is_done(_with_part_suffix(f"fetch_{feed}", part)),
                count(1),
            )
        )

    def _fetched(self, feed: str) -> list[StagedFeed]:
        spark = self.files.sparkSession
        return [
            read_staged_feed(spark, self._staging(feed, part))
            for part in self._parts(feed)
        ]

    @staticmethod
    def _ledger(staged_parts: list[StagedFeed]) -> DataFrame:
        return union_by_name(
            staged.ledger.select(LEDGER_KEY) for staged in staged_parts
        )

    def _is_done(self, step: str) -> bool:
        return self._journal.is_done(step, self.run_date)

    @property
    def _journal(self) -> Journal:
        return Journal(self.files.sparkSession, f"{self.output}/journal")

    @property
    def _crm_root(self) -> str:
        return f"{self.output}/crm"

    def _staging(self, feed: str, part: int) -> str:
        return f"{self.output}/staging/{self.run_date}/{_with_part_suffix(feed, part)}"

    def _report(self, errors: Mapping[str, str | None]) -> DataFrame:
        metrics_df = union_by_name(
            df.withColumn("job", F.lit(job))
            for job in self.settings
            for df in (
                self._state(job, errors[job]),
                *self._inboxes(job),
                *self._figures(job),
            )
        )
        status_conditions = {
            "failed": F.count("error") > 0,
            "blocked": F.bool_or(F.col("outcome") == "blocked"),
            "partial": F.sum("unusable_files") > 0,
            "rows_failed": F.sum("failed_rows") > 0,
            "loaded": F.bool_or("is_loaded"),
        }
        return metrics_df.groupBy("job", F.lit(self.run_date).alias("run_date")).agg(
            first_matching_label(status_conditions, "published").alias("status"),
            F.max("outcome").alias("outcome"),
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
            F.max("error").alias("error"),
        )

    def _state(self, job: str, error: str | None) -> DataFrame:
        """Build a default row so that the job is reported even if none of its steps completed."""
        last_part = max(self._parts(FEED_OF_JOB[job]), default=1)
        state_df = map_columns(
            single_row_table(self.files.sparkSession),
            is_loaded=F.lit(self._is_done(_with_part_suffix(f"load_{job}", last_part))),
            **dict.fromkeys(_METRIC_COLUMNS, F.lit(0)),
        )
        return add_constants(state_df, {"error": error, "outcome": None})

    def _inboxes(self, job: str) -> Iterator[DataFrame]:
        """Yield metrics for each inbox's export and ledger, from their latest fetch attempt."""
        spark = self.files.sparkSession
        feed = FEED_OF_JOB[job]
        paths = (f"{self._staging(feed, part)}/report" for part in count(1))
        reports = [
            self._read(
                path,
                "folder string, file_role string, verdict string",
                part=F.lit(part),
            )
            for part, path in enumerate(takewhile(partial(is_complete, spark), paths))
        ]
        if reports:
            yield union_by_name(reports).groupBy("folder", "file_role").agg(
                (F.col("file_role") == "feed").cast("long").alias("inboxes"),
                (F.max_by("verdict", "part") != OK)
                .cast("long")
                .alias("unusable_files"),
            )

    def _figures(self, job: str) -> Iterator[DataFrame]:
        """Yield the metrics written by the job's completed steps, including in earlier attempts."""
        feed = FEED_OF_JOB[job]
        outcome = F.col("outcome")
        row_count = F.col("row_count")
        for part in self._parts(feed):
            if self._is_done(_with_part_suffix(f"publish_{job}", part)):
                runs_path = f"{self.output}/{_with_part_suffix(job, part)}/runs/run_date={self.run_date}"
                yield self._read(
                    runs_path, " long, ".join([*RUN_COUNTS, "outcome string"])
                )
            if self._is_done(_with_part_suffix(f"load_{job}", part)):
                report_path = load_report_path(
                    self._crm_root, feed, _with_part_suffix(self.run_date, part)
                )
                yield map_columns(
                    self._read(
                        f"{report_path}/counts", "outcome string, row_count long"
                    ),
                    loaded_rows=F.when(outcome == LOADED, row_count),
                    skipped_rows=F.when(outcome.isin(*SKIPPED_OUTCOMES), row_count),
                    failed_rows=F.when(
                        ~outcome.isin(LOADED, *SKIPPED_OUTCOMES), row_count
                    ),
                )

    def _read(self, path: str, schema: str, **extra_columns: Column) -> DataFrame:
        snapshot_df = read_snapshot(
            self.files.sparkSession, path, StructType.fromDDL(schema)
        )
        return snapshot_df.withColumns(extra_columns)
