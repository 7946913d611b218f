"""End-to-end expiry job: evaluate entities, generate notices, and persist the ledger for the next run."""

import logging
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.rules import OPENED, PENDING, REMOVABLE
from fallow.functions.times import NEXT_INSTANT
from fallow.operators.keyed import deduplicate_by_key
from fallow.operators.lifecycle import (
    advance_ledger,
    next_ledger,
    removal_queue,
    with_obsolete_reason,
    with_transition,
)
from fallow.operators.notices import compose_notices
from fallow.plans.audit import count_stages, write_stage_audit
from fallow.plans.candidates import build_assessment, candidate_contacts
from fallow.plans.state import export_ledger, state_import
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.session import run_concurrently
from fallow.sources.delivery import deliver, get_receipt_table
from fallow.sources.exports import (
    export_keys,
    read_state_files,
    rewrite_state_files,
    state_documents,
)
from fallow.sources.folders import is_finished, mark_finished
from fallow.sources.mail import DEFERRED, SENT, Transport
from fallow.sources.scratch import materialize, resolve_output_folder
from fallow.sources.snapshots import (
    iter_finished_runs,
    has_full_run,
    load_ledger,
    read_outbox,
    find_previous_run,
    get_run_folder,
    save_ledger,
    write_outbox,
)
from fallow.sources.storage import is_published, publish, read_published
from fallow.sources.tables import Source, Tables

log = logging.getLogger(__name__)

LEDGER_FOLDER = "ledger"
OUTBOX_FOLDER = "outbox"
REPORTS_FOLDER = "reports"
DELIVERY_FOLDER = "delivery"
EARLIER_FILES = "earlier_state_files"

# Number of ids per JSON state document, which keeps each document under 4 MB.
IDS_PER_STATE_FILE = 100_000


class ExpiryRun:
    """A single idempotent run against a state directory, safe to interrupt and restart at any point.

    The run first persists its decisions, one row per entity, and derives every output from that table. A
    restart reuses those decisions, so the results are identical even if the sources have changed.
    Saving the ledger is the final step and commits the run, making it visible to later runs and mail delivery.

    Args:
        spark: The Spark session.
        source: The source of the registry tables and the login log.
        policy: The run time and the expiry rules.
        state_dir: The directory containing the ledgers, outboxes and reports of all runs.
    """

    def __init__(
        self, spark: SparkSession, source: Source, policy: Policy, state_dir: str
    ) -> None:
        self.spark = spark
        self.tables = Tables(spark, source)
        self.policy = policy
        self.ledger_dir = f"{state_dir}/{LEDGER_FOLDER}"
        self.outbox_dir = f"{state_dir}/{OUTBOX_FOLDER}"
        self.report_dir = get_run_folder(f"{state_dir}/{REPORTS_FOLDER}", policy.as_of)

    def earlier_ledger(self) -> DataFrame:
        """Load the ledger saved by the previous run, or by a promotion at this run's timestamp.

        The first run starts from the source's ``warning_ledger``, if any.
        """
        initial_ledger = self.tables.optional("warning_ledger")
        return load_ledger(
            self.spark,
            self.ledger_dir,
            self.policy.as_of + NEXT_INSTANT,
            initial_ledger,
        )

    @cached_property
    def premises(self) -> str:
        """The policy and the run before. Decisions and notices from other premises are not reused."""
        return f"{self.policy!r} after the run at {find_previous_run(self.spark, self.ledger_dir, self.policy.as_of)}"

    @cached_property
    def decisions(self) -> DataFrame:
        """The persisted assessment of each entity, with its ledger entry before and after the run."""
        if is_published(self.spark, self.report_dir, "decisions"):
            stored_decisions = read_published(self.spark, self.report_dir, "decisions")
            first_row = stored_decisions.select("premises").first()
            if first_row and first_row.premises != self.premises:
                raise ValueError(
                    f"this run time was already decided on other premises: {first_row.premises}"
                )
            return stored_decisions
        assessment = build_assessment(self.spark, self.tables, self.policy)
        transitions = advance_ledger(
            self.earlier_ledger(), assessment, self.policy, F.col("contactable")
        )
        return publish(
            transitions.withColumn("premises", F.lit(self.premises)),
            self.report_dir,
            "decisions",
        )

    def is_finished(self) -> bool:
        """Return whether this run has published its decisions and saved its ledger."""
        ledger_saved = has_full_run(self.spark, self.ledger_dir, self.policy.as_of)
        return ledger_saved and is_published(self.spark, self.report_dir, "decisions")

    def execute(self) -> DataFrame:
        """Start or resume the run, and return its decisions."""
        as_of = self.policy.as_of
        if self.is_finished():
            log.info("the run at %s is finished already and stays as it is", as_of)
            return self.decisions
        latest_run_at = next(iter_finished_runs(self.spark, self.ledger_dir), None)
        if latest_run_at is not None and (
            latest_run_at > as_of or has_full_run(self.spark, self.ledger_dir, as_of)
        ):
            raise ValueError(
                f"cannot run at {as_of}: the ledger already stands at {latest_run_at}"
            )
        log.info("starting the run at %s", as_of)
        self.write_outputs()
        save_ledger(next_ledger(self.decisions), self.ledger_dir, as_of)
        log.info(
            "finished the run at %s; its reports are in %s", as_of, self.report_dir
        )
        return self.decisions

    def write_outputs(self) -> None:
        """Write all outputs except the ledger: notices, candidate ids, audit, and previously pending entries."""
        decisions, policy = self.decisions, self.policy
        notices = compose_notices(with_transition(decisions, OPENED), policy)
        previously_pending = decisions.filter(F.col("earlier_status") == PENDING)
        earlier_pending = previously_pending.select(
            "entity_id", F.col("earlier_deadline").alias("deadline")
        )
        run_concurrently(
            self.spark,
            partial(
                write_outbox, notices, self.outbox_dir, policy.as_of, self.premises
            ),
            partial(
                export_keys,
                decisions.filter("candidate"),
                f"{self.report_dir}/candidate_ids",
            ),
            partial(write_stage_audit, decisions, policy, self.report_dir),
            partial(
                publish,
                count_stages(decisions, policy),
                self.report_dir,
                "stage_counts",
            ),
            partial(publish, earlier_pending, self.report_dir, "earlier_pending"),
        )


class JsonStateRun(ExpiryRun):
    """A run that loads its previous state from the source's JSON ``state_files`` instead of the state directory."""

    def earlier_ledger(self) -> DataFrame:
        """Import the valid state file entries and quarantine the rest in the run's report directory."""
        return state_import(self.spark, self.tables, self.report_dir)

    def write_outputs(self) -> None:
        """Write the standard outputs and export the updated state as JSON to the run's report directory."""
        ledger = next_ledger(self.decisions)
        export_task = partial(
            export_ledger, ledger, self.report_dir, IDS_PER_STATE_FILE, file_each=True
        )
        run_concurrently(self.spark, super().write_outputs, export_task)


class StateFilesRun(JsonStateRun):
    """A run that reads its state from JSON files at two paths and overwrites them with the updated state.

    The files are first copied to the run's report directory and are overwritten only after the run has finished.
    If the write-back is interrupted, the next run completes it before reading the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        policy: Policy,
        state_dir: str,
        pending: str,
        removable: str,
    ) -> None:
        super().__init__(spark, source, policy, state_dir)
        self._all_reports = f"{state_dir}/{REPORTS_FOLDER}"
        self._paths = {PENDING: pending, REMOVABLE: removable}

    def earlier_ledger(self) -> DataFrame:
        """Import the valid entries from both paths and quarantine the rest in the run's report directory."""
        state_files = publish(
            read_state_files(self.spark, *self._paths.values()),
            self.report_dir,
            EARLIER_FILES,
        )
        return state_import(self.spark, {"state_files": state_files}, self.report_dir)

    def execute(self) -> DataFrame:
        """Start or resume the run, update the state files, and return the run's decisions."""
        self._write_back()
        decisions = super().execute()
        self._write_back()
        return decisions

    def _write_back(self) -> None:
        """Write the latest finished run's state back to both paths, unless it has already been written."""
        latest_run_at = next(
            iter_finished_runs(self.spark, self.ledger_dir), self.policy.as_of
        )
        report_dir = get_run_folder(self._all_reports, latest_run_at)
        can_write_back = has_full_run(
            self.spark, self.ledger_dir, latest_run_at
        ) and is_published(self.spark, report_dir, EARLIER_FILES)
        if can_write_back and not is_finished(self.spark, f"{report_dir}/written_back"):
            documents = state_documents(self.spark, report_dir).read()
            for file_kind, path in self._paths.items():
                rewrite_state_files(
                    documents.filter(F.col("file_kind") == file_kind), path
                )
            mark_finished(self.spark, f"{report_dir}/written_back")


def deliver_finished_runs(
    spark: SparkSession,
    state_dir: str,
    transport: Transport,
    as_of: datetime,
    connections: int = 8,
) -> DataFrame:
    """Send the outstanding notices of the runs in a state directory, and return those runs' delivery report.

    Runs that never saved their ledger are skipped, because the next run warns the same services again. A notice
    expires if it is obsolete according to the latest ledger or the ``as_of`` time. Once a run has no deferred
    notices left, it is marked as settled and its outbox is not read again.
    """
    ledger_dir = f"{state_dir}/{LEDGER_FOLDER}"
    delivery_dir = f"{state_dir}/{DELIVERY_FOLDER}"
    marker_paths = {
        run_at: get_run_folder(f"{delivery_dir}/settled", run_at)
        for run_at in iter_finished_runs(spark, ledger_dir)
    }
    unsettled_runs = [
        run_at
        for run_at, path in marker_paths.items()
        if not is_finished(spark, path) and has_full_run(spark, ledger_dir, run_at)
    ]
    read_notices = partial(read_outbox, spark, f"{state_dir}/{OUTBOX_FOLDER}")
    outbox = with_obsolete_reason(
        read_notices(unsettled_runs),
        load_ledger(spark, ledger_dir, datetime.max),
        as_of.date(),
    )
    report = materialize(deliver(outbox, transport, delivery_dir, connections))
    for run_at in unsettled_runs:
        if (
            read_notices([run_at])
            .join(report.filter(F.col("status") == DEFERRED), "notice_id", "left_semi")
            .isEmpty()
        ):
            mark_finished(spark, marker_paths[run_at])
    return report


def unwarned_removals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return the removable entries whose latest notice was never sent, with that notice's delivery status."""
    removable = removal_queue(
        load_ledger(spark, f"{state_dir}/{LEDGER_FOLDER}", datetime.max)
    )
    notices = read_outbox(spark, f"{state_dir}/{OUTBOX_FOLDER}").join(
        removable, "entity_id", "left_semi"
    )
    latest_notices = deduplicate_by_key(
        notices.select("entity_id", "notice_id", "deadline"),
        "entity_id",
        -F.unix_date("deadline"),
    )
    receipts = get_receipt_table(spark, f"{state_dir}/{DELIVERY_FOLDER}").read()
    unsent_notices = latest_notices.join(receipts, "notice_id", "left").filter(
        ~F.col("status").eqNullSafe(SENT)
    )
    return unsent_notices.select(
        "entity_id", "notice_id", "deadline", "status", "detail"
    )


def run_cycle(
    spark: SparkSession, source: Source, ledger: DataFrame, policy: Policy
) -> tuple[DataFrame, DataFrame]:
    """Return the updated ledger and this run's notices, for callers that manage their own state."""
    transitions = materialize(
        advance_ledger(ledger, candidate_contacts(spark, source, policy), policy)
    )
    return next_ledger(transitions), compose_notices(
        with_transition(transitions, OPENED), policy
    )


def get_ledger_changes(decisions: DataFrame) -> DataFrame:
    """Return the transition of each entity in the previous or updated ledger, with the email for new warnings."""
    return decisions.filter(F.col("transition").isNotNull()).select(
        "entity_id",
        "transition",
        "status",
        "deadline",
        F.when(F.col("transition") == OPENED, F.col("email")).alias("contact_email"),
    )


def expiry_run(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the expiry job with ``out_dir`` as its state directory, and return the ledger transitions."""
    return get_ledger_changes(
        ExpiryRun(
            spark, source, policy, resolve_output_folder(spark, out_dir)
        ).execute()
    )


def expiry_run_rechecked(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the expiry job, promoting due and overdue services to removable only if they are still unused."""
    return expiry_run(spark, source, policy.rechecked(), out_dir).drop("contact_email")


def expiry_run_json_state(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the expiry job from JSON state files, and return the entries of the updated JSON state."""
    run = JsonStateRun(spark, source, policy, resolve_output_folder(spark, out_dir))
    run.execute()
    documents = state_documents(spark, run.report_dir).read()
    entries = F.explode(F.from_json("json_text", "map<string,string>")).alias(
        "entry_key", "entry_value"
    )
    return documents.select("file_kind", entries).select(
        "entry_key", "file_kind", "entry_value"
    )
