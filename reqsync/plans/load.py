"""Load reviewed batches into the CRM as job records.

Loads are insert-only and idempotent. Keys that already exist in the CRM are skipped, and invalid
rows are rejected with a reason without blocking the rest. Loads of different feeds or days may
run concurrently, in one process or in several.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import NON_EXEMPT, POOL_RECORD
from reqsync.functions.dates import parse_date
from reqsync.functions.keys import KEY_RULES, key_rule_name
from reqsync.functions.numbers import to_amount, to_whole
from reqsync.functions.text import recode
from reqsync.layouts import REVIEW_CELLS
from reqsync.learning.decisions import NameModel, correct_names
from reqsync.operators.contacts import link_contacts
from reqsync.operators.joins import flag_existing_keys, lookup_join, intersect_keys
from reqsync.operators.reconcile import LEDGER_KEY, flag_in_ledger, ledger_keys
from reqsync.operators.resolve import SURNAME_TOKENIZERS, resolve_user
from reqsync.operators.shape import (
    add_constants,
    union_by_name,
    build_payload,
    fill_defaults,
    filter_days,
    map_columns,
)
from reqsync.plans.fetch import fetch_reviewed
from reqsync.settings import CrmAccount
from reqsync.sinks import loader
from reqsync.sinks.contact_book import ContactStore, ContactMatchPlan
from reqsync.sinks.delivery import (
    OutageError,
    SendPolicy,
    Writer,
    deliver,
    delivery_key,
)
from reqsync.sinks.tables import (
    is_complete,
    read_appended,
    read_snapshot,
    overwrite_table,
)
from reqsync.workspace import materialize, run_concurrently, new_scratch_path

# The hiring manager column in each feed's batches.
MANAGER_COLUMNS = {"a": "hiring_manager", "b": "hiring_manager", "c": "contact"}

# Lineage columns for lines read from a file. They are carried through to the rejects.
_SOURCE_FILE_COLUMNS = ("folder", "file_name")

_COMMON_FIELDS = (
    "req_number",
    "owner_id",
    "job_name",
    "department_number",
    "flsa",
    "contact_id",
    "account_manager_id",
    "agreement_id",
    "state_area",
    "regional_area",
    "account_id",
    "salary_high",
    "record_type_id",
    "coach_id",
    "primary_secondary",
)

# The fields of each feed's job records.
RECORD_FIELDS = {
    "a": _COMMON_FIELDS,
    "b": (
        *_COMMON_FIELDS,
        "position_number",
        "department_name",
        "fte",
        "budgeted_start_date",
        "pay_grade",
        "project",
        "salary_low",
    ),
    "c": (*_COMMON_FIELDS, "pay_grade", "job_family"),
}


@dataclass(frozen=True)
class Crm:
    """CRM snapshots, and the root directory for data loaded since they were taken.

    With a `names` model, owners and coaches are also matched by nickname or former surname.
    """

    ledger: DataFrame
    users: DataFrame
    contacts: DataFrame
    root: str
    names: NameModel | None = None

    @property
    def contact_book(self) -> ContactStore:
        return ContactStore(self.contacts, f"{self.root}/contacts")


@dataclass(frozen=True)
class Loaded:
    """Load result: the feed's full target table, plus this run's rejects and outcome counts."""

    jobs: DataFrame
    rejects: DataFrame
    counts: DataFrame

    @property
    def failed_rows(self) -> int:
        """The number of rows rejected by validation or by the writer."""
        return loader.rejected(self.counts).agg(F.sum("row_count")).first()[0] or 0


def jobs_path(crm_root: str, feed: str) -> str:
    return f"{crm_root}/jobs_{feed}"


def load_report_path(crm_root: str, feed: str, label: date | str | None) -> str:
    """Return the directory for a load's `rejects`, `counts` and any `receipts`."""
    return f"{crm_root}/loads/{feed}/{label or 'all'}"


def read_loaded_keys(ledger: DataFrame, crm_root: str, feed: str) -> DataFrame:
    """Read the `req_number` of the feed's jobs loaded since the `ledger` snapshot."""
    schema = ledger_keys(ledger, feed).schema
    return read_appended(ledger.sparkSession, jobs_path(crm_root, feed), schema)


def job_key(feed: str) -> Column:
    """Return a job's idempotency key, which is stable across edits to the job's line."""
    return delivery_key(F.lit(feed).alias("feed"), "req_number")


def manager_name() -> Column:
    """Return the hiring manager's name for reviewed rows from any feed."""
    return F.when(F.col("feed") == "c", F.col("contact")).otherwise(
        F.col("hiring_manager")
    )


def _account_fields(account: CrmAccount) -> dict[str, str]:
    return {
        "account_id": account.account_id,
        "agreement_id": account.agreement_id,
        "account_manager_id": account.account_manager_id,
        "primary_secondary": "Primary",
    }


def _is_pool() -> Column:
    return F.col("record_type").eqNullSafe(POOL_RECORD)


def build_job_records(feed: str, lines: DataFrame, account: CrmAccount) -> DataFrame:
    """Convert lines with resolved ids to the feed's job record schema."""
    if feed == "b":
        lines = fill_defaults(lines, {"flsa": NON_EXEMPT, "project": " "})
        fields = {
            **{
                column: to_whole(column)
                for column in ("position_number", "salary_low", "salary_high")
            },
            "budgeted_start_date": parse_date("budgeted_start_date"),
            "flsa": F.when(~_is_pool(), F.col("flsa")),
            "record_type_id": recode("record_type", account.record_type_ids),
        }
    else:
        parse_salary = to_whole if feed == "a" else to_amount
        fields = {
            "salary_high": parse_salary("salary_high", max_digits=None),
            "record_type_id": F.lit(account.record_type_id).cast("string"),
            "coach_id": F.lit(account.coach_id).cast("long"),
        }
    records = add_constants(lines.withColumns(fields), _account_fields(account))
    return records.select(*RECORD_FIELDS[feed])


@dataclass(frozen=True)
class StagedLines:
    """Staged lines of one or more feeds, deduplicated per file, with `copies` counts and keys."""

    rows: DataFrame
    origin: Sequence[str]

    @classmethod
    def store(cls, batches: DataFrame, feeds: Sequence[str]) -> Self:
        """Stage `batches` in one pass. Multiple feeds are partitioned by feed to allow pruning."""
        spark, feed = batches.sparkSession, F.col("feed")
        lineage_columns = [
            column for column in _SOURCE_FILE_COLUMNS if column in batches.columns
        ]
        lines = loader.deduplicate_with_counts(
            batches.filter(feed.isin(*feeds)), ["feed", *lineage_columns, *REVIEW_CELLS]
        )
        # Key types differ between feeds, so each feed gets its own key column.
        for name in feeds:
            key = F.when(feed == name, KEY_RULES[name].of_feed(LEDGER_KEY))
            lines = lines.withColumn(f"key_{name}", key)
        if len(feeds) == 1:
            return cls(materialize(lines), lineage_columns)
        path = new_scratch_path(spark, "lines")
        lines.write.partitionBy("feed").parquet(path)
        return cls(read_snapshot(spark, path, lines.schema), lineage_columns)

    def of(self, feed: str) -> DataFrame:
        feed_lines = self.rows.filter(F.col("feed") == feed)
        return map_columns(
            feed_lines, *self.origin, *REVIEW_CELLS, "copies", req_number=f"key_{feed}"
        )


@dataclass(frozen=True)
class LoadDecisions:
    """A feed's `lines` (deduplicated per file), `variants` (deduplicated across files) and `keys`.

    Conflicting lines for a key are all rejected, so each key has one `outcome` and one owner. The
    review columns are therefore stored once, and outcomes are assigned on the narrow key table.
    """

    lines: DataFrame
    variants: DataFrame
    keys: DataFrame

    @property
    def accepted(self) -> DataFrame:
        id_columns = [
            column for column in ("owner_id", "coach_id") if column in self.keys.columns
        ]
        accepted_keys = loader.accepted(self.keys).select("req_number", *id_columns)
        return lookup_join(self.variants, accepted_keys, "req_number", "inner")

    @property
    def rejected(self) -> DataFrame:
        outcomes = self.keys.select("req_number", "outcome", "message")
        with_outcomes = lookup_join(self.lines, outcomes, "req_number")
        return loader.rejected(with_outcomes.fillna(loader.NO_KEY, "outcome"))

    def with_receipts(self, receipts: DataFrame) -> Self:
        """Return a copy in which each undelivered key takes the outcome from its receipt."""
        failures = map_columns(
            receipts.filter(~F.col("delivered")),
            "req_number",
            "refusal",
            answer="outcome",
        )
        updates = {
            "outcome": F.coalesce("answer", "outcome"),
            "message": F.col("refusal"),
        }
        updated_keys = self.keys.join(failures, "req_number", "left").withColumns(
            updates
        )
        return replace(self, keys=updated_keys.select(*self.keys.columns))


def classify_load_lines(
    feed: str,
    batches: DataFrame | StagedLines,
    existing_keys: DataFrame,
    users: DataFrame,
) -> LoadDecisions:
    """Assign an outcome to each line of the feed's batches, without loading anything."""
    staged = (
        batches
        if isinstance(batches, StagedLines)
        else StagedLines.store(batches, [feed])
    )
    lines = staged.of(feed)
    lineage_columns = staged.origin
    total_copies = F.sum("copies").alias("copies")

    def deduplicate_across_files(df: DataFrame, *id_columns: str) -> DataFrame:
        return (
            df.groupBy("req_number", *REVIEW_CELLS, *id_columns).agg(total_copies)
            if lineage_columns
            else df
        )

    user_columns = {"owner_id": "record_owner"} | (
        {"coach_id": "coach"} if feed == "b" else {}
    )
    resolved = resolve_user(lines, users, SURNAME_TOKENIZERS[feed], **user_columns)
    keys = (
        deduplicate_across_files(resolved, *user_columns)
        .groupBy("req_number")
        .agg(
            total_copies,
            (F.count("*") > 1).alias("is_conflict"),
            (F.count("job_name") > 0).alias("has_name"),
            *(
                F.min(column).alias(column)
                for column in (*user_columns, MANAGER_COLUMNS[feed])
            ),
        )
    )
    matched_keys = intersect_keys(existing_keys, lines, "req_number")
    keys = flag_existing_keys(
        keys, matched_keys, "req_number", "in_ledger", are_distinct=True
    )
    checks = {"no_name": ~F.col("has_name"), "no_owner": F.isnull("owner_id")}
    outcomes = loader.assign_outcomes(
        add_constants(keys, {"message": None}), "req_number", checks
    )
    return LoadDecisions(lines, deduplicate_across_files(lines), materialize(outcomes))


def find_preflight_rejects(
    batches: DataFrame, ledger: DataFrame, users: DataFrame
) -> DataFrame:
    """Find the lines in all feeds that a load would reject, so they can be fixed beforehand."""

    def find_feed_rejects(feed: str) -> DataFrame:
        lines = classify_load_lines(
            feed, batches, ledger_keys(ledger, feed), users
        ).rejected
        return lines.select(
            F.lit(feed).alias("feed"), *REVIEW_CELLS, "copies", "reason"
        )

    rejects = run_concurrently(
        batches.sparkSession, *(partial(find_feed_rejects, feed) for feed in KEY_RULES)
    )
    return union_by_name(rejects)


@dataclass(frozen=True)
class PendingLoad:
    """A load with outcomes assigned and contacts created, whose `records` are not yet committed."""

    feed: str
    decisions: LoadDecisions
    records: DataFrame
    target: str
    report: str

    def finish(
        self, writer: Writer | None = None, policy: SendPolicy = SendPolicy()
    ) -> Loaded:
        return (self if writer is None else self.send(writer, policy)).commit()

    def send(self, writer: Writer, policy: SendPolicy = SendPolicy()) -> Self:
        """Send each job to `writer` as JSON, keyed by its `job_key`.

        A job is rejected if the writer refuses it or raises. An `OutageError` rejects nothing:
        the jobs already delivered are recorded, so the next load sends the rest.
        """
        # In feed B, only talent-pool records have no FLSA classification.
        omit_when = {"flsa": F.isnull("flsa")} if self.feed == "b" else {}
        payload = build_payload(RECORD_FIELDS[self.feed], omit_when).alias("payload")
        payloads = self.records.select("*", job_key(self.feed), payload)
        try:
            return self._with_receipts(deliver(payloads, writer, self.report, policy))
        except OutageError as outage:
            self._with_receipts(outage.receipts)._store_records()
            raise

    def commit(self) -> Loaded:
        """Record the jobs so that later loads skip them, and write the rejects and counts."""
        spark = self.records.sparkSession
        counts = loader.count_outcomes(self.decisions.keys)
        _, *report_tables = run_concurrently(
            spark,
            self._store_records,
            lambda: overwrite_table(self.decisions.rejected, f"{self.report}/rejects"),
            lambda: overwrite_table(counts, f"{self.report}/counts"),
        )
        return Loaded(
            read_appended(spark, self.target, self.records.schema), *report_tables
        )

    def _with_receipts(self, receipts: DataFrame) -> Self:
        delivered = receipts.filter("delivered").select(*self.records.columns)
        return replace(
            self, decisions=self.decisions.with_receipts(receipts), records=delivered
        )

    def _store_records(self) -> None:
        loader.load_records(self.records, self.target, ["req_number"])


@dataclass(frozen=True)
class PlannedLoad:
    """A load that has read all its inputs but has made no writes visible to other loads."""

    feed: str
    crm: Crm
    account: CrmAccount
    decisions: LoadDecisions
    contacts: ContactMatchPlan | None
    report: str

    def begin(self, matches: DataFrame | None = None) -> PendingLoad:
        """Create any contacts that are still missing, and link the jobs to their contacts.

        If the load was planned without `contacts`, pass the hiring manager `matches` instead.
        """
        if matches is None:
            matches = self.crm.contact_book.settle(self.contacts)
        linked = link_contacts(
            self.decisions.accepted, matches, MANAGER_COLUMNS[self.feed]
        )
        records = build_job_records(self.feed, linked, self.account)
        target_path = jobs_path(self.crm.root, self.feed)
        return PendingLoad(self.feed, self.decisions, records, target_path, self.report)


def prepare_load_lines(
    batches: DataFrame | StagedLines, feeds: Sequence[str], crm: Crm
) -> StagedLines:
    """Apply any learned name corrections and stage the lines. `StagedLines` are returned as is.

    The result does not depend on what has been loaded, so it can be reused when retrying a load.
    """
    if isinstance(batches, StagedLines):
        return batches
    if crm.names is not None:
        uncorrected = materialize(batches.filter(F.col("feed").isin(*feeds)))
        batches = correct_names(
            uncorrected, ["record_owner", "coach"], crm.users, crm.names
        )
    return StagedLines.store(batches, feeds)


def plan_load(
    feed: str,
    batches: DataFrame | StagedLines,
    crm: Crm,
    account: CrmAccount,
    label: date | str | None = None,
    find_contacts: bool = True,
) -> PlannedLoad:
    """Classify the feed's lines and look up their hiring managers. `label` names the report.

    To share staging and the contact lookup across feeds, pass the result of `prepare_load_lines`,
    disable `find_contacts` and run that lookup once in the caller.
    """
    existing_keys = ledger_keys(crm.ledger, feed).union(
        read_loaded_keys(crm.ledger, crm.root, feed)
    )
    decisions = classify_load_lines(
        feed, prepare_load_lines(batches, [feed], crm), existing_keys, crm.users
    )
    accepted_keys = loader.accepted(decisions.keys)
    contacts = (
        crm.contact_book.propose(accepted_keys, MANAGER_COLUMNS[feed])
        if find_contacts
        else None
    )
    report_path = load_report_path(crm.root, feed, label)
    return PlannedLoad(feed, crm, account, decisions, contacts, report_path)


def load_feed(
    feed: str,
    batches: DataFrame,
    crm: Crm,
    account: CrmAccount,
    run_date: date | None = None,
    writer: Writer | None = None,
    policy: SendPolicy = SendPolicy(),
) -> Loaded:
    """Load a feed's reviewed `batches` for `run_date`, or for all dates as a single load."""
    return load_feeds(
        {feed: account}, batches, crm, run_date and [run_date], writer, policy
    )[feed]


def load_feeds(
    accounts: Mapping[str, CrmAccount],
    batches: DataFrame | StagedLines,
    crm: Crm,
    run_dates: Sequence[date] | None = None,
    writer: Writer | None = None,
    policy: SendPolicy = SendPolicy(),
) -> dict[str, Loaded]:
    """Load the `batches` for `run_dates`, or for all dates, as one load per feed in `accounts`.

    `batches` are the latest rows saved by reviewers, from `get_latest_revisions`,
    `ReviewStore.read` or `read_review_files`. Contacts are created first, then the jobs are sent to
    the optional `writer` according to `policy`, and only then are they recorded. A load is
    therefore safe to retry after a failure at any point.

    The feeds share one pass over `batches` and one hiring manager lookup, so nothing is written
    until all are classified. Passing the result of `prepare_load_lines` skips that pass too.
    """
    if not accounts:
        return {}
    if isinstance(batches, StagedLines) and run_dates is not None:
        raise ValueError(
            "stored lines have no run date: pick the days before storing them"
        )
    lines = prepare_load_lines(
        filter_days(batches, "run_date", run_dates), list(accounts), crm
    )
    spark = lines.rows.sparkSession
    label = run_dates and "_".join(sorted({str(min(run_dates)), str(max(run_dates))}))

    def plan_feed(feed: str) -> PlannedLoad:
        return plan_load(feed, lines, crm, accounts[feed], label, find_contacts=False)

    plans = run_concurrently(spark, *(partial(plan_feed, feed) for feed in accounts))
    managers = union_by_name(
        map_columns(
            loader.accepted(plan.decisions.keys), manager=MANAGER_COLUMNS[plan.feed]
        )
        for plan in plans
    )
    matches = crm.contact_book.get_or_create(managers, "manager")

    def execute_plan(plan: PlannedLoad) -> Loaded:
        return plan.begin(matches).finish(writer, policy)

    results = run_concurrently(spark, *(partial(execute_plan, plan) for plan in plans))
    return dict(zip(accounts, results))


def load_saved_files(
    accounts: Mapping[str, CrmAccount],
    files: DataFrame,
    crm: Crm,
    run_date: date | None = None,
    writer: Writer | None = None,
    policy: SendPolicy = SendPolicy(),
) -> tuple[dict[str, Loaded], DataFrame]:
    """Load the files that reviewers saved under `review/<feed>/`, for one date or all dates.

    Returns each feed's load result and the unreadable files, which do not block the others.
    """
    scan = fetch_reviewed(files, f"{crm.root}/staging/{run_date or 'all'}", run_date)
    results = load_feeds(
        accounts, scan.records, crm, run_date and [run_date], writer, policy
    )
    return results, scan.refused


@dataclass(frozen=True)
class BulkLoad:
    """A resumable load of all feeds' reviewed `rows`, without transformation.

    Every row's outcome is persisted before the first job is written. A restart reuses those
    decisions, so it reports the same result as an uninterrupted run, even if the ledger now
    includes the jobs written before the interruption.
    """

    rows: DataFrame
    ledger: DataFrame
    output: str

    KEY = ("feed", "req_key")

    def steps(self) -> Iterator[str]:
        """Run the load, yielding each feed's name once its jobs are written."""
        decisions = self._decisions()
        for name in KEY_RULES:
            jobs = loader.accepted(decisions).filter(key_rule_name("feed") == name)
            loader.load_records(
                jobs.select(*self.KEY, *REVIEW_CELLS), self._jobs_path, self.KEY
            )
            yield name
        overwrite_table(loader.rejected(decisions), f"{self.output}/rejects")

    def run(self) -> DataFrame:
        """Run the load to completion, and return row counts per feed and outcome.

        Loaded rows are counted directly from the target table.
        """
        for _ in self.steps():
            pass
        decisions = self._decisions()
        jobs = read_appended(
            decisions.sparkSession, self._jobs_path, decisions.select("feed").schema
        )
        loaded_counts = jobs.groupBy(
            "feed", F.lit(loader.LOADED).alias("outcome")
        ).count()
        other_counts = loader.count_outcomes(decisions, ["feed"]).filter(
            F.col("outcome") != loader.LOADED
        )
        return other_counts.union(loaded_counts)

    @property
    def _jobs_path(self) -> str:
        return f"{self.output}/jobs"

    def _decisions(self) -> DataFrame:
        spark = self.rows.sparkSession
        path = f"{self.output}/decisions"
        if is_complete(spark, path):
            return spark.read.parquet(path)
        lines = materialize(
            loader.deduplicate_with_counts(self.rows, ["feed", *REVIEW_CELLS])
        )
        lines = loader.flag_conflicts(flag_in_ledger(lines, self.ledger), self.KEY)
        checks = {"no_name": F.col("job_name").isNull()}
        return overwrite_table(loader.assign_outcomes(lines, "req_key", checks), path)


def build_job_payloads(reviewed: DataFrame, account: CrmAccount) -> DataFrame:
    """Serialize feed B's reviewed rows as JSON job records. Talent-pool records omit `flsa`."""
    constants = _account_fields(account)
    fields = [
        column for column in REVIEW_CELLS if column not in ("contact", "job_family")
    ]
    return map_columns(
        add_constants(reviewed.filter(F.col("feed") == "b"), constants),
        "batch_id",
        LEDGER_KEY,
        record_variant=F.when(_is_pool(), "pool").otherwise("standard"),
        payload=build_payload([*fields, *constants], {"flsa": _is_pool()}),
    )
