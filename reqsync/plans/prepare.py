"""Dispatch to a feed job's prepare function by job name."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from reqsync.plans.feed_a import prepare_feed_a
from reqsync.plans.feed_b import prepare_feed_b, prepare_retired_feed_b
from reqsync.plans.feed_c import prepare_feed_c
from reqsync.plans.lookups import Lookups
from reqsync.plans.publish import PublishResult
from reqsync.settings import FeedSettings

# Each job's prepare function, and the lookup tables passed after the feed and the ledger.
_JOBS = {
    "a": (prepare_feed_a, ()),
    "b": (prepare_feed_b, ("crm_users", "pay_bands_b")),
    "b0": (prepare_retired_feed_b, ("employees", "coach_map", "pay_bands_b")),
    "c": (prepare_feed_c, ("pay_bands_c",)),
}


def prepare_job(
    job: str,
    feed: DataFrame,
    ledger: DataFrame,
    lookups: Lookups,
    settings: FeedSettings,
    output: str,
    run_dates: Sequence[date] | None = None,
) -> PublishResult:
    prepare, table_names = _JOBS[job]
    return prepare(
        feed, ledger, *lookups.require(*table_names), settings, output, run_dates
    )
