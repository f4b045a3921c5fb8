"""Reconcile, clean, review and load recurring feeds of job requisitions."""

import argparse
import pkgutil
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.layouts import EXPORTS, FEED_OF_JOB
from reqsync.learning.decisions import NameModel, learn_names, read_name_model
from reqsync.operators.shape import union_by_name, filter_days, map_columns
from reqsync.plans.cycle import DailyCycle
from reqsync.plans.daily import DailyRun
from reqsync.plans.feed_a import prepare_inboxes
from reqsync.plans.fetch import fetch_feed, stage_scan
from reqsync.plans.growing_ledger import IncrementalLedger
from reqsync.plans.load import Crm, Loaded, load_feed, load_saved_files
from reqsync.plans.lookups import Lookups, fetch_sheets, read_lookups, with_sheets
from reqsync.plans.prepare import prepare_job
from reqsync.plans.publish import read_review_files
from reqsync.queries import read_feeds
from reqsync.queries.catalog import QUERIES
from reqsync.settings import FileNamePatterns, read_settings
from reqsync.sinks.delivery import SendPolicy
from reqsync.sinks.loader import LOADED, SKIPPED_OUTCOMES
from reqsync.sinks.tables import compact_appended
from reqsync.sources.folder_tree import list_files
from reqsync.sources.scan import scan_date_cells
from reqsync.sources.tables import single_row_table, read_table, read_tables
from reqsync.streaming.drops import FileDropIngestionJob, ExportFileIngestionJob

MAX_DISPLAY_ROWS = 50

# Exit codes for load commands: the first of these statuses found in the report applies, else 0.
EXIT_STATUSES = {"failed": 1, "blocked": 1, "partial": 3, "rows_failed": 4}
_LOADING_COMMANDS = ("daily", "load", "load-saved")

_OPTIONS = {
    "--store": {
        "required": True,
        "help": "root of the document store, which holds inbox/",
    },
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--settings": {
        "required": True,
        "type": read_settings,
        "help": "TOML file of feed settings",
    },
    "--output": {"required": True, "help": "folder that the job writes to"},
    "--sheets": {
        "nargs": 2,
        "metavar": ("STAGING", "FOLDER"),
        "help": "use the sheets of one folder, as the command `sheets` staged them",
    },
    "--names": {"help": "correct owners and coaches by this --output of learn-names"},
    "--writer": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:NAME",
        "help": "function that sends job records to an outside CRM",
    },
    "--passing": {
        "type": pkgutil.resolve_name,
        "nargs": "+",
        "default": SendPolicy.passing,
        "metavar": "MODULE:NAME",
        "help": "the writer's errors after which a call is made again",
    },
    "--attempts": {
        "type": int,
        "default": SendPolicy.max_attempts,
        "help": "at most, per call",
    },
    "--connections": {
        "type": int,
        "help": "tasks that send at once; default: one for each core",
    },
    "--failures-in-a-row": {
        "type": int,
        "help": "at most; more are an outage, not rejects",
    },
    "--buckets": {"type": int, "help": "of a new key set; default: one for each core"},
    "--export-names": {
        "nargs": "+",
        "default": (),
        "help": "texts that mark an export's name",
    },
    "--ledger-names": {
        "nargs": "+",
        "default": FileNamePatterns.ledger,
        "help": "likewise for ledgers",
    },
}
_FILE_NAME_OPTIONS = ("--export-names", "--ledger-names")
_SEND_OPTIONS = (
    "--writer",
    "--passing",
    "--attempts",
    "--connections",
    "--failures-in-a-row",
)


def _get_file_names(args: argparse.Namespace) -> FileNamePatterns:
    return FileNamePatterns(args.export_names, args.ledger_names)


def _load_lookups(spark: SparkSession, args: argparse.Namespace) -> Lookups:
    lookups = read_lookups(spark, args.data)
    return lookups if args.sheets is None else with_sheets(spark, lookups, *args.sheets)


def _load_name_model(spark: SparkSession, args: argparse.Namespace) -> NameModel | None:
    return None if args.names is None else read_name_model(spark, args.names)


def _build_crm(spark: SparkSession, args: argparse.Namespace) -> Crm:
    snapshots = read_tables(spark, args.data, "job_ledger", "crm_users", "crm_contacts")
    return Crm(*snapshots, args.output, _load_name_model(spark, args))


def _get_send_config(args: argparse.Namespace) -> tuple:
    return args.writer, SendPolicy(
        tuple(args.passing),
        args.attempts,
        connections=args.connections,
        max_failures_in_a_row=args.failures_in_a_row,
    )


def _build_load_report(feed: str, load_result: Loaded) -> DataFrame:
    status = F.when(
        F.col("outcome").isin(LOADED, *SKIPPED_OUTCOMES), "loaded"
    ).otherwise("rows_failed")
    return load_result.counts.select(
        F.lit(feed).alias("feed"), status.alias("status"), "*"
    )


def _fetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage the latest export and ledger from each of a feed's inboxes."""
    files = list_files(spark, args.store)
    return fetch_feed(files, args.feed, args.output, _get_file_names(args)).report


def _sheets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage each site's latest pay band, payroll and coach sheets as lookup tables."""
    return fetch_sheets(list_files(spark, args.store), args.output).report


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build dated review files from the exports in a feed table."""
    feed, ledger = read_tables(
        spark, args.data, f"feed_{FEED_OF_JOB[args.job]}", "job_ledger"
    )
    lookups = _load_lookups(spark, args)
    settings = args.settings[args.job]
    published = prepare_job(
        args.job, feed, ledger, lookups, settings, args.output, args.run_date
    )
    return published.runs.orderBy("run_date")


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a feed's review files, including manual edits, into the CRM tables."""
    account = args.settings[args.feed].crm
    if account is None:
        raise ValueError(f"the settings give feed {args.feed} no CRM account")
    reviewed_df = read_review_files(spark, args.feed, args.published, args.run_date)
    crm = _build_crm(spark, args)
    result = load_feed(
        args.feed, reviewed_df, crm, account, args.run_date, *_get_send_config(args)
    )
    return _build_load_report(args.feed, result)


def _load_saved(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the files that reviewers saved under review/ in the document store."""
    crm_settings = {
        feed: args.settings[feed].crm for feed in EXPORTS if feed in args.settings
    }
    accounts = {feed: account for feed, account in crm_settings.items() if account}
    files = list_files(spark, args.store)
    crm = _build_crm(spark, args)
    loads, rejected_df = load_saved_files(
        accounts, files, crm, args.run_date, *_get_send_config(args)
    )
    rejection_report = map_columns(
        rejected_df, "folder", "file_name", status=F.lit("partial"), outcome="verdict"
    )
    return union_by_name(
        [*(_build_load_report(*load) for load in loads.items()), rejection_report]
    )


def _learn_names(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Learn nicknames and former surnames from manually matched names."""
    decisions, users = read_tables(spark, args.data, "name_reviews", "crm_users")
    model = learn_names(decisions, users, args.output)
    return model.precisions.orderBy("variation", "edit_distance")


def _inboxes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a batch per feed A inbox, reconciled with that inbox's own ledger."""
    batches = prepare_inboxes(list_files(spark, args.store), args.output)
    return batches.groupBy("run_date").count().orderBy("run_date")


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage each feed A export that has landed since the last run exactly once."""
    job = ExportFileIngestionJob(spark, args.output, _get_file_names(args))
    job.watch(args.store)
    return job.read()


def _intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a job for each new open requisition in the incoming feed A files."""
    read_full_ledger = partial(read_table, spark, args.data, "job_ledger")
    ledger = (
        read_full_ledger
        if args.key_set is None
        else IncrementalLedger(spark, args.key_set)
    )
    job = FileDropIngestionJob(spark, args.output, ledger, _get_file_names(args))
    job.watch(args.store)
    return job.read().groupBy("folder").count()


def _dates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage all date-formatted cells in the store's workbooks and count them per header."""
    staged = stage_scan(
        scan_date_cells(list_files(spark, args.store)), args.output, "date_cells"
    )
    return staged.rows.groupBy("verdict", "header").count().orderBy("verdict", "header")


def _start_keys(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Initialize a persistent key set from a single ledger export of any size."""
    job = IncrementalLedger(spark, args.output, args.buckets)
    job.start_from_export(args.export, args.taken_on)
    return job.key_set.read().groupBy("feed").count().orderBy("feed")


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the latest jobs to the stored key set and write the new keys for each pending day."""
    job = IncrementalLedger(spark, args.output, args.buckets)
    feeds = read_feeds(spark, args.data)
    ledger = read_table(spark, args.data, "job_ledger")
    run_dates = job.run(feeds, ledger, args.through)
    new_keys_df = filter_days(job.new_keys(), "run_date", run_dates)
    return new_keys_df.groupBy("run_date", "feed").count().orderBy("run_date", "feed")


def _repack_keys(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a compacted, rebucketed copy of a key set that reconcile can resume from."""
    job = IncrementalLedger(spark, args.key_set).repack(args.output, args.buckets)
    return job.key_set.read().groupBy("feed").count().orderBy("feed")


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a compacted copy of an append-only table, such as a feed's jobs table."""
    last_write_no = compact_appended(spark, args.table)
    return single_row_table(spark).select(F.lit(last_write_no).alias("last_write_no"))


def _cycle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish and load feed A for each pending day."""
    feed, ledger, users = read_tables(
        spark, args.data, "feed_a", "job_ledger", "crm_users"
    )
    cycle = DailyCycle(ledger, users, args.output)
    cycle.run(feed, args.through)
    return cycle.jobs().groupBy("load_date").count().orderBy("load_date")


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch, prepare, publish, load and report every configured feed."""
    files = list_files(spark, args.store)
    lookups = _load_lookups(spark, args)
    load_args = (*_get_send_config(args), _load_name_model(spark, args))
    daily_run = DailyRun(
        files, lookups, args.settings, args.output, args.run_date, *load_args
    )
    return daily_run.run(args.load)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query."""
    result = QUERIES[args.name](spark, args.data)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reqsync", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    common_options = ("--data", "--settings", "--output")
    daily = add_command(
        "daily",
        _daily,
        "--store",
        *common_options,
        "--sheets",
        "--names",
        *_SEND_OPTIONS,
    )
    daily.add_argument("--run-date", required=True, **date_kwargs)
    daily.add_argument(
        "--no-load", dest="load", action="store_false", help="stop for review"
    )
    add_command(
        "fetch", _fetch, "--store", "--output", *_FILE_NAME_OPTIONS
    ).add_argument("feed", choices=EXPORTS)
    add_command("sheets", _sheets, "--store", "--output")
    prepare = add_command("prepare", _prepare, *common_options, "--sheets")
    prepare.add_argument("job", choices=FEED_OF_JOB)
    prepare.add_argument(
        "--run-date", action="append", help="repeatable; default: all", **date_kwargs
    )
    load = add_command("load", _load, *common_options, "--names", *_SEND_OPTIONS)
    load.add_argument("feed", choices=EXPORTS)
    load.add_argument("--published", required=True, help="the --output of prepare")
    load.add_argument("--run-date", help="default: all days as one load", **date_kwargs)
    add_command("learn-names", _learn_names, "--data", "--output")
    load_saved = add_command(
        "load-saved", _load_saved, "--store", *common_options, "--names", *_SEND_OPTIONS
    )
    load_saved.add_argument(
        "--run-date", help="default: all days as one load", **date_kwargs
    )
    add_command("inboxes", _inboxes, "--store", "--output")
    add_command("watch", _watch, "--store", "--output", *_FILE_NAME_OPTIONS)
    intake = add_command("intake", _intake, "--store", "--output", *_FILE_NAME_OPTIONS)
    ledger_group = intake.add_mutually_exclusive_group(required=True)
    ledger_group.add_argument(
        "--data", help="folder of Parquet tables, whose ledger is read whole"
    )
    ledger_group.add_argument("--key-set", help="the --output of reconcile")
    add_command("dates", _dates, "--store", "--output")
    start_keys = add_command("start-keys", _start_keys, "--output", "--buckets")
    start_keys.add_argument("export", help="the ledger as a CSV file or a workbook")
    start_keys.add_argument(
        "--taken-on", required=True, help="the morning it was exported", **date_kwargs
    )
    reconcile = add_command("reconcile", _reconcile, "--data", "--output", "--buckets")
    reconcile.add_argument("--through", **date_kwargs)
    repack = add_command("repack-keys", _repack_keys, "--output", "--buckets")
    repack.add_argument("key_set", help="the --output of reconcile")
    add_command("compact", _compact).add_argument("table", help="the table's folder")
    add_command("cycle", _cycle, "--data", "--output").add_argument(
        "--through", **date_kwargs
    )
    query = add_command("query", _query, "--data")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--save", help="new Parquet folder for the whole result")
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show its report and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0
    builder = SparkSession.builder.appName("reqsync").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    report = args.run(spark, args)
    report.show(MAX_DISPLAY_ROWS, truncate=60)
    if args.command not in _LOADING_COMMANDS:
        return 0
    statuses = {row.status for row in report.select("status").distinct().collect()}
    return next(
        (code for status, code in EXIT_STATUSES.items() if status in statuses), 0
    )
