"""Command-line interface: ``python -m fallow COMMAND``."""

import inspect
import logging
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fallow.catalog import JOBS, TOPICS
from fallow.functions.times import NEXT_INSTANT
from fallow.plans.collation import fold_names, normalize_table_case
from fallow.plans.ledger import promote_stored_ledger
from fallow.plans.login_log import ActivityTable
from fallow.plans.registry import StateHistory
from fallow.plans.retention import RETENTION_DAYS, RetainedLog
from fallow.plans.run import (
    LEDGER_FOLDER,
    ExpiryRun,
    StateFilesRun,
    deliver_finished_runs,
    get_ledger_changes,
    unwarned_removals,
)
from fallow.plans.state import QUARANTINE_TABLE
from fallow.policy import RECIPIENT_MODES, MailSettings, Policy
from fallow.session import build_session
from fallow.settings import Settings
from fallow.sources.folders import qualify_path
from fallow.sources.mail import PickupFolder
from fallow.sources.scratch import scratch_scope
from fallow.sources.snapshots import load_ledger
from fallow.sources.storage import publish, read_published
from fallow.sources.tables import Tables
from fallow.streaming.activity import CandidatesJob, LastActivityJob, WarnedLoginsJob
from fallow.streaming.responses import NoticeResponsesJob
from fallow.streaming.usage import DailyUsageJob, UsagePeriodsJob

STREAM_JOBS = {
    job.name: job
    for job in (
        LastActivityJob,
        CandidatesJob,
        WarnedLoginsJob,
        DailyUsageJob,
        UsagePeriodsJob,
        NoticeResponsesJob,
    )
}


def _settings_kwargs(options: Namespace, settings_cls: type) -> dict:
    """Return the CLI options that are set and match a field of the ``settings_cls`` dataclass."""
    values = {
        field.name: getattr(options, field.name, None) for field in fields(settings_cls)
    }
    return {name: value for name, value in values.items() if value is not None}


def _policy(options: Namespace) -> Policy:
    policy = Settings(options.settings).policy(
        options.as_of,
        _settings_kwargs(options, Policy),
        _settings_kwargs(options, MailSettings),
    )
    return policy.rechecked() if options.rechecked else policy


def _load_tables(spark: SparkSession, options: Namespace) -> Tables:
    source = options.source or Settings(options.settings).database()
    if source is None:
        raise ValueError("give --source, or a [database] section in the settings")
    tables = Tables(spark, source)
    if getattr(options, "ledger_from", None):
        ledger = load_ledger(
            spark,
            f"{options.ledger_from}/{LEDGER_FOLDER}",
            options.as_of + NEXT_INSTANT,
        )
        tables = tables.replacing(warning_ledger=ledger)
    if getattr(options, "activity_dir", None):
        tables = tables.replacing(
            logins=ActivityTable(spark, options.activity_dir).logins(_policy(options))
        )
    if getattr(options, "retained_log", None):
        tables = tables.replacing(
            logins=RetainedLog(spark, options.retained_log).logins()
        )
    return (
        normalize_table_case(tables, _policy(options))
        if getattr(options, "ignore_case", False)
        else tables
    )


def _job_kwargs(job: Callable, spark: SparkSession, options: Namespace) -> dict:
    """Build kwargs for whichever of ``source``, ``policy``, ``out_dir`` and ``batch_id`` the job accepts."""
    factories = {
        "source": lambda: _load_tables(spark, options),
        "policy": lambda: _policy(options),
        "out_dir": lambda: options.out_dir,
        "batch_id": lambda: options.batch_id,
    }
    return {
        name: factory()
        for name, factory in factories.items()
        if name in inspect.signature(job).parameters
    }


def _show_counts(df: DataFrame, *group_cols: str) -> None:
    df.groupBy(*group_cols).count().orderBy(*group_cols).show()


def _run(spark: SparkSession, options: Namespace) -> None:
    run_args = (
        spark,
        _load_tables(spark, options),
        _policy(options),
        options.state_dir,
    )
    run = (
        StateFilesRun(*run_args, *options.json_state)
        if options.json_state
        else ExpiryRun(*run_args)
    )
    changes = get_ledger_changes(run.execute())
    read_published(spark, run.report_dir, "stage_counts").show()
    _show_counts(changes, "transition")
    if options.json_state:
        _show_counts(read_published(spark, run.report_dir, QUARANTINE_TABLE), "problem")


def _promote(spark: SparkSession, options: Namespace) -> None:
    ledger = promote_stored_ledger(
        spark, f"{options.state_dir}/{LEDGER_FOLDER}", _policy(options)
    )
    _show_counts(ledger, "status", "promoted")


def _deliver(spark: SparkSession, options: Namespace) -> None:
    pickup = options.pickup_dir and PickupFolder(
        qualify_path(spark, options.pickup_dir)
    )
    transport = pickup or Settings(options.settings).relay()
    if transport is None:
        raise ValueError("give --pickup-dir, or an [smtp] section in the settings")
    receipts = deliver_finished_runs(
        spark, options.state_dir, transport, options.as_of, options.connections
    )
    _show_counts(receipts, "status", "detail")


def _unwarned(spark: SparkSession, options: Namespace) -> None:
    publish(
        unwarned_removals(spark, options.state_dir),
        options.state_dir,
        "unwarned_removals",
    ).show(truncate=60)


def _erase(spark: SparkSession, options: Namespace) -> None:
    retained_log = RetainedLog(spark, options.table_dir)
    retained_log.load_once(_load_tables(spark, options).logins)
    for folder in retained_log.erase(options.as_of, options.retention_days):
        print(folder)


def _job(spark: SparkSession, options: Namespace) -> None:
    job = JOBS[options.name]
    result = job(spark, **_job_kwargs(job, spark, options))
    if options.out_dir:
        result = publish(result, f"{options.out_dir}/results", options.name)
    result.show(truncate=60)


def _follow(spark: SparkSession, options: Namespace) -> None:
    job_cls = STREAM_JOBS[options.name]
    landing_dirs = {name: getattr(options, name) for name in job_cls.inputs}
    if None in landing_dirs.values():
        raise ValueError(
            f"{options.name} needs a landing folder for each of: {', '.join(job_cls.inputs)}"
        )
    job = job_cls(spark, **_job_kwargs(job_cls, spark, options))
    job.drain(
        landing_dirs,
        options.files_per_batch,
        fold_names if options.ignore_case else None,
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    tables = _load_tables(spark, options)
    if options.table == "activity":
        ActivityTable(spark, options.table_dir).merge(options.batch_id, tables.logins)
    else:
        StateHistory(spark, options.table_dir).merge(options.batch_id, tables.revisions)


def _build_as_of_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    now = datetime.now().replace(microsecond=0)
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=now,
        help="as 2024-07-01T02:00; default: now",
    )
    return parser


def _build_policy_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False, parents=[_build_as_of_parser()])
    add = parser.add_argument_group(
        "policy", "These override the settings file."
    ).add_argument
    add("--entity-type", help="LIKE pattern for the type of the entities in scope")
    add("--state", help="LIKE pattern for their workflow state")
    add(
        "--inactive-days",
        type=int,
        help="days without a login after which a service is stale",
    )
    add(
        "--grace-days",
        type=int,
        help="days after registration within which a first login is expected",
    )
    add("--notice-days", type=int, help="days between a warning and its deadline")
    add(
        "--strict-marker",
        action=BooleanOptionalAction,
        help="exempt only clients with a filled, current marker",
    )
    add(
        "--rechecked",
        action="store_true",
        help="list a service for removal only if it is still unused",
    )
    add(
        "--recipient-mode",
        choices=RECIPIENT_MODES,
        help="address notices to the desk or to each contact",
    )
    for name in ("desk-address", "desk-name", "sender-address", "sender-name"):
        add(f"--{name}")
    return parser


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    policy = _build_policy_parser()
    as_of = _build_as_of_parser()
    settings, source, state, ledger, ignore_case = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    settings.add_argument(
        "--settings",
        metavar="FILE",
        help="TOML file with policy, addresses and servers",
    )
    source.add_argument(
        "--source",
        metavar="DIR",
        help="folder with the input tables (default: the database)",
    )
    state.add_argument(
        "--state-dir",
        metavar="DIR",
        required=True,
        help="folder with the runs' ledgers and outboxes",
    )
    ledger.add_argument(
        "--ledger-from", metavar="DIR", help="take the ledger from this state folder"
    )
    ignore_case.add_argument(
        "--ignore-case",
        action="store_true",
        help="compare text regardless of case and trailing spaces",
    )
    common_parents = [settings, source, policy, ignore_case]

    parser = ArgumentParser(
        prog="fallow",
        description="Find, warn and retire unused services in a registry.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable | None, parents: list[ArgumentParser], summary: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary, allow_abbrev=False
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", None, [], "name the jobs and reports")

    run = add_command(
        "run",
        _run,
        [*common_parents, state],
        "find unused services, queue notices, save state",
    )
    run.add_argument(
        "--json-state",
        nargs=2,
        metavar=("PENDING", "REMOVABLE"),
        help="read and rewrite this JSON state",
    )
    run.add_argument(
        "--activity-dir",
        metavar="DIR",
        help="read this table of last logins instead of the log",
    )
    run.add_argument(
        "--retained-log",
        metavar="DIR",
        help="read the log that the erase command keeps here",
    )

    add_command(
        "promote",
        _promote,
        [settings, state, policy],
        "only make the entries that fall due today removable",
    )

    deliver = add_command(
        "deliver",
        _deliver,
        [settings, state, as_of],
        "send the outstanding notices of finished runs",
    )
    deliver.add_argument(
        "--pickup-dir",
        metavar="DIR",
        help="leave .eml files here instead of using the mail server",
    )
    deliver.add_argument(
        "--connections",
        type=int,
        default=8,
        help="parallel connections (default: %(default)s)",
    )

    add_command(
        "unwarned",
        _unwarned,
        [state],
        "list the removable services whose last notice never went out",
    )

    job = add_command(
        "job", _job, [*common_parents, ledger], "run one of the listed jobs or reports"
    )
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument(
        "--out-dir", metavar="DIR", help="store the job's tables and its result here"
    )
    job.add_argument(
        "--batch-id",
        help="for login_log_compaction: merge the source into the stored months, once",
    )

    follow = add_command(
        "follow",
        _follow,
        [*common_parents, ledger],
        "feed newly landed files to a stream job",
    )
    follow.add_argument("name", choices=STREAM_JOBS)
    follow.add_argument(
        "--logins", metavar="DIR", required=True, help="landing folder of the login log"
    )
    follow.add_argument(
        "--sent-notices", metavar="DIR", help="landing folder of the mail record"
    )
    follow.add_argument(
        "--out-dir",
        metavar="DIR",
        required=True,
        help="folder with the job's table and progress",
    )
    follow.add_argument(
        "--files-per-batch",
        type=int,
        help="cut a large backlog into micro-batches of this many files",
    )

    merge = add_command(
        "merge",
        _merge,
        [settings, source],
        "merge a batch of logins or revisions into a stored table",
    )
    merge.add_argument("table", choices=("activity", "history"))
    merge.add_argument(
        "--batch-id",
        required=True,
        help="a batch with an id that was applied before is skipped",
    )
    merge.add_argument("--table-dir", metavar="DIR", required=True)

    erase = add_command(
        "erase",
        _erase,
        [settings, source, as_of],
        "erase old logins, and print the folders to delete",
    )
    erase.add_argument(
        "--table-dir",
        metavar="DIR",
        required=True,
        help="folder with the stored log and its summary",
    )
    erase.add_argument(
        "--retention-days",
        type=int,
        default=RETENTION_DAYS,
        help="default: %(default)s",
    )
    return parser


def _print_catalog() -> None:
    for topic, jobs in TOPICS.items():
        print(f"\n{topic}")
        for job in jobs:
            print(
                f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0].replace('``', '')}"
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid settings or input, exit with an error message instead of a traceback."""
    options = build_parser().parse_args(argv)
    if options.action is None:
        _print_catalog()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fallow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"fallow {options.command}"
    )
    try:
        with scratch_scope(spark):
            options.action(spark, options)
    except (ValueError, FileNotFoundError) as error:
        sys.exit(f"fallow {options.command}: {error}")
