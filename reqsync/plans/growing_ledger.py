"""Reconcile each export against the ledger as of that morning, without rescanning its history.

The ledger is the largest input, but its daily increment is small. Its keys are therefore persisted
in a key table, normalized per feed and stored with the date of their first job.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.operators.joins import intersect_keys
from reqsync.operators.reconcile import (
    explode_normalized_keys,
    ledger_keys,
    with_req_number,
)
from reqsync.operators.shape import (
    union_by_name,
    filter_days,
    list_days,
    map_columns,
    filter_not_null,
)
from reqsync.plans.fetch import KEYED_LEDGER_LAYOUT
from reqsync.sinks.journal import Journal
from reqsync.sinks.key_tables import BucketedTable
from reqsync.sinks.tables import (
    get_last_write_number,
    read_snapshot,
    overwrite_date_partitions,
)
from reqsync.sources.folder_tree import list_single_file
from reqsync.sources.scan import scan_files
from reqsync.workspace import materialize

_KEY = ["feed", "req_key"]
_KEY_SET_SCHEMA = "feed string, req_key string, since date"
_NEW_KEYS_SCHEMA = "feed string, run_date date, req_key string, row_count long"


@dataclass(frozen=True)
class IncrementalLedger:
    """Maintains the key table in `<output>/keys` and daily new keys in `<output>/new_keys`.

    Each run makes one atomic append to the key table and records its progress last, so it is safe
    to retry after a failure at any point. `buckets` is fixed by the first run: choose it so that
    one task can sort a bucket, and `repack` the table once the buckets grow too large.
    """

    spark: SparkSession
    output: str
    buckets: int | None = None

    @property
    def key_set(self) -> BucketedTable:
        schema = StructType.fromDDL(_KEY_SET_SCHEMA)
        return BucketedTable(
            self.spark, f"{self.output}/keys", _KEY, schema, self.buckets
        )

    def start_from_export(self, path: str, export_date: date) -> None:
        """Bootstrap from a ledger export of any size, taken on the morning of `export_date`.

        Later runs continue from that date. A corrupt file raises an error and adds no keys.
        """
        records = scan_files(
            list_single_file(self.spark, path), KEYED_LEDGER_LAYOUT
        ).records_or_fail
        previous_day = export_date - timedelta(days=1)
        self._add_keys(records, F.lit(previous_day))
        self._journal.mark("reconciled", previous_day)
        self._journal.mark("jobs_before", export_date)

    def run(
        self,
        feeds: Mapping[str, DataFrame],
        ledger: DataFrame,
        end_date: date | None = None,
    ) -> list[date]:
        """Reconcile the exports since the last run through `end_date`, and return their dates.

        A multi-day run produces the same result as one run per day.
        """
        if days := self.due_days(feeds, end_date):
            self.add_jobs(ledger, before=days[-1])
            self.reconcile(feeds, days)
            self._journal.mark("reconciled", days[-1])
        return days

    def due_days(
        self, feeds: Mapping[str, DataFrame], end_date: date | None = None
    ) -> list[date]:
        exports = union_by_name(feed.select("export_date") for feed in feeds.values())
        if last_reconciled := self._last("reconciled"):
            exports = exports.filter(F.col("export_date") > last_reconciled)
        return [
            day
            for day in list_days(exports, "export_date")
            if day <= (end_date or date.max)
        ]

    def add_jobs(self, ledger: DataFrame, before: date) -> None:
        """Add the keys of jobs loaded between the last watermark and `before` (exclusive).

        The ledger must be appended to in `loaded_at` order. Jobs with a null `loaded_at` are
        treated as having always existed.
        """
        loaded_at = F.col("loaded_at")
        watermark = self._last("jobs_before")
        if watermark is None:
            jobs = ledger.filter((loaded_at < before) | loaded_at.isNull())
        elif watermark < before:
            jobs = ledger.filter((loaded_at < before) & (loaded_at >= watermark))
        else:
            return
        self._add_keys(
            jobs, F.coalesce(loaded_at.cast("date"), F.date_from_unix_date(F.lit(0)))
        )
        self._journal.mark("jobs_before", before)

    def reconcile(
        self, feeds: Mapping[str, DataFrame], days: Sequence[date]
    ) -> DataFrame:
        """For each of `days`, write the exported keys that match no earlier job.

        A past day can be reprocessed, e.g. for late-arriving rows. Later jobs are ignored.
        """

        def select_feed_keys(feed: str) -> DataFrame:
            exports = with_req_number(
                filter_days(feeds[feed], "export_date", days), feed
            )
            key = F.col("req_number").cast("string")
            return map_columns(
                exports, feed=F.lit(feed), run_date="export_date", req_key=key
            )

        keys = filter_not_null(union_by_name(map(select_feed_keys, feeds)), "req_key")
        key_counts = materialize(
            keys.groupBy(*keys.columns).agg(F.count("*").alias("row_count"))
        )
        new_keys = self._not_known_before(key_counts, F.col("run_date"))
        return overwrite_date_partitions(new_keys, f"{self.output}/new_keys", days)

    def new_keys(self) -> DataFrame:
        """Return the new keys per feed and `run_date`, with their row counts in the export."""
        return read_snapshot(
            self.spark, f"{self.output}/new_keys", StructType.fromDDL(_NEW_KEYS_SCHEMA)
        )

    def repack(self, output: str, buckets: int | None = None) -> Self:
        """Compact the keys into `output` and copy the watermarks, so that runs can resume there.

        Every run adds a file to each range and bucket it touches. The copy has one file for each,
        rebucketed into `buckets`. The source is unchanged and retains the historical `new_keys`.
        An interrupted copy can be retried, but a target that is already in use is rejected.
        """
        # Read the watermarks before the keys, so a concurrent run is replayed rather than missed.
        watermarks = {step: self._last(step) for step in ("reconciled", "jobs_before")}
        target = replace(self, output=output, buckets=buckets)
        if watermarks["jobs_before"] is None:
            raise FileNotFoundError(f"there is no key set in {self.output}")
        if target._last("jobs_before") is not None:
            raise FileExistsError(f"there is a key set in {output} already")
        if not get_last_write_number(self.spark, target.key_set.path):
            target.key_set.append(self.key_set.read())
        else:
            target._store(materialize(self.key_set.read()))
        for step, day in watermarks.items():
            if day is not None:
                target._journal.mark(step, day)
        return target

    def _add_keys(self, jobs: DataFrame, load_date: Column) -> None:
        keys = filter_not_null(
            jobs.select(explode_normalized_keys("feed"), load_date.alias("since")),
            "req_key",
        )
        self._store(materialize(keys.groupBy(*_KEY).agg(F.min("since").alias("since"))))

    def _store(self, keys: DataFrame) -> None:
        self.key_set.append(self._not_known_before(keys, F.col("since") + 1))

    def _not_known_before(self, df: DataFrame, cutoff_date: Column) -> DataFrame:
        first_seen = (
            self.key_set.matching(df).groupBy(*_KEY).agg(F.min("since").alias("known"))
        )
        joined = df.join(first_seen, _KEY, "left")
        return joined.filter(
            F.isnull("known") | (F.col("known") >= cutoff_date)
        ).select(*df.columns)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.output}/journal")

    def _last(self, step: str) -> date | None:
        last_run = self._journal.last_run(step)
        return last_run and date.fromisoformat(last_run)


# A stream's source of existing CRM keys: a function that reads the full ledger, or a key table.
LedgerSource = Callable[[], DataFrame] | IncrementalLedger


def find_existing_keys(ledger: LedgerSource, feed: str, df: DataFrame) -> DataFrame:
    """Return the feed's `req_number` values in `df` that currently exist in the CRM."""
    if not isinstance(ledger, IncrementalLedger):
        return intersect_keys(ledger_keys(ledger(), feed), df, "req_number")
    if not get_last_write_number(ledger.spark, ledger.key_set.path):
        raise FileNotFoundError(f"there is no key set in {ledger.output}")
    key = F.col("req_number").cast("string")
    existing_keys = ledger.key_set.matching(
        map_columns(df, feed=F.lit(feed), req_key=key)
    )
    key_type = df.schema["req_number"].dataType
    return map_columns(existing_keys, req_number=F.col("req_key").try_cast(key_type))
