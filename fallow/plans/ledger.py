"""Ledger jobs: promote due entries, publish and purge removable ones, and audit the ledger."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.rules import PENDING, REMOVABLE, holds, is_due
from fallow.functions.text import matching_labels
from fallow.operators import lifecycle
from fallow.operators.keyed import except_by_key, flag_keys, restrict_to_keys
from fallow.plans.candidates import build_dormancy_facts
from fallow.policy import DEFAULT_POLICY, EXACT_DAY, Policy
from fallow.session import run_concurrently
from fallow.sources.schemas import REGISTRY_TABLES, TABLE_SCHEMAS
from fallow.sources.scratch import resolve_output_folder
from fallow.sources.snapshots import (
    PROMOTION_ONLY,
    iter_finished_runs,
    get_ledger_snapshot,
    load_ledger,
    save_ledger,
)
from fallow.sources.storage import AppendTable, OverwriteTable, publish
from fallow.sources.tables import Source, Tables

log = logging.getLogger(__name__)


def promote_stored_ledger(
    spark: SparkSession, ledger_dir: str, policy: Policy
) -> DataFrame:
    """Mark entries due on the run date as removable, without reading the registry or logins.

    Loads the latest completed snapshot before the run time and saves a new one, which a run at that time uses as
    its initial state. If no snapshot exists, nothing is saved, so the first run can still bootstrap from the
    source ledger. Returns the saved entries with a ``promoted`` flag.
    """
    as_of = policy.as_of
    if policy.promotion != EXACT_DAY:
        raise ValueError(
            "the rechecked rule has to see the logins before it promotes anything; start a run instead"
        )
    latest_run = next(iter_finished_runs(spark, ledger_dir), None)
    if latest_run is not None and latest_run > as_of:
        raise ValueError(
            f"cannot promote at {as_of}: the ledger already stands at {latest_run}"
        )
    previous_ledger = load_ledger(spark, ledger_dir, as_of)
    due = holds(
        (F.col("status") == PENDING) & is_due(F.col("deadline"), as_of, EXACT_DAY)
    )
    updates = {
        "status": F.when(due, REMOVABLE).otherwise(F.col("status")),
        "deadline": F.when(~due, F.col("deadline")),
    }
    if latest_run is not None and latest_run < as_of:
        save_ledger(
            previous_ledger.withColumns(updates), ledger_dir, as_of, PROMOTION_ONLY
        )
    return flag_keys(
        get_ledger_snapshot(spark, ledger_dir, as_of).read(),
        previous_ledger.filter(due),
        "promoted",
    )


def removal_queue(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the removable entries with registry details, rechecking whether each is still a candidate.

    ``advice`` is ``remove`` for a service that is still a candidate, ``gone`` for one that is no longer
    registered, and otherwise ``review``.
    """
    tables = Tables(spark, source)
    advice = (
        F.when(F.col("candidate").isNull(), "gone")
        .when(F.col("candidate"), "remove")
        .otherwise("review")
    )
    queue = (
        lifecycle.removal_queue(tables.ledger)
        .join(build_dormancy_facts(spark, tables, policy), "entity_id", "left")
        .select(
            "entity_id",
            "entity_name",
            "entity_uri",
            "state",
            "last_login_at",
            advice.alias("advice"),
        )
    )
    return publish(queue, out_dir, "removal_queue")


def ledger_audit(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per problem for entries that are stuck, unregistered, or inconsistent with sent notices."""
    tables = Tables(spark, source)
    entries = flag_keys(tables.ledger, tables.entities, "registered")
    entries = flag_keys(entries, tables.sent_notices, "notified")
    entries = flag_keys(
        entries, tables.sent_notices, "deadline_mailed", ["entity_id", "deadline"]
    )
    is_pending = F.col("status") == PENDING
    deadline = F.col("deadline")
    problems = matching_labels(
        unregistered=~F.col("registered"),
        never_notified=~F.col("notified"),
        no_deadline=is_pending & deadline.isNull(),
        overdue=is_pending & (deadline < F.lit(policy.run_date)),
        deadline_differs=is_pending
        & deadline.isNotNull()
        & F.col("notified")
        & ~F.col("deadline_mailed"),
    )
    return entries.select(
        "entity_id", F.explode(problems).alias("problem"), "status", "deadline"
    )


class PurgeableTable:
    """A stored registry table with an archive of its purged rows."""

    def __init__(self, spark: SparkSession, store_dir: str, name: str) -> None:
        self.name = name
        self.table = OverwriteTable(
            spark, f"{store_dir}/registry/{name}", TABLE_SCHEMAS[name]
        )
        self.archive = AppendTable(
            spark, f"{store_dir}/archive/{name}", TABLE_SCHEMAS[name]
        )

    def load_once(self, tables: Tables) -> None:
        """Copy the source table if no stored copy exists, filling missing columns with null."""
        if not self.table.exists():
            self.table.replace(
                self.table.read().unionByName(
                    tables[self.name], allowMissingColumns=True
                )
            )

    def purge(self, removable_entities: DataFrame) -> None:
        """Move the rows belonging to ``removable_entities`` to the archive.

        Each archive batch is keyed by the table version it came from, and the next version is that version minus
        the batch. A failure between the two steps therefore cannot lose or duplicate rows.
        """
        self._drop_archived()
        rows_to_archive = restrict_to_keys(self.table.read(), removable_entities)
        if not rows_to_archive.isEmpty():
            self.archive.append(self.table.versions.newest().number, rows_to_archive)
            self._drop_archived()

    def _drop_archived(self) -> None:
        version = self.table.versions.newest().number
        if self.archive.has(version):
            self.table.replace(
                except_by_key(self.table.read(), self.archive.read(version))
            )

    def sizes(self) -> DataFrame:
        """Return one row counting the retained rows, archived rows and distinct archived entity IDs in storage."""
        table_counts = self.table.read().selectExpr("count(*) AS rows_kept")
        archive_counts = self.archive.read().selectExpr(
            "count(*) AS rows_archived", "count(DISTINCT entity_id) AS ids_archived"
        )
        counts = table_counts.unionByName(archive_counts, allowMissingColumns=True)
        return counts.agg(
            F.lit(self.name).alias("table_name"),
            *(F.max(name).alias(name) for name in counts.columns),
        )


def registry_purge(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Delete the removable services from a stored copy of the registry, archiving every deleted row.

    The copy in ``out_dir`` is created on first use; the source is never modified. Call again to resume an
    interrupted purge. Superseded versions are deleted if this call wrote them, and logged otherwise.
    Returns the row counts of each table and its archive.
    """
    tables = Tables(spark, source)
    out_dir = resolve_output_folder(spark, out_dir)
    removable_entities = lifecycle.removal_queue(tables.ledger)

    def purge_table(name: str) -> DataFrame:
        purgeable = PurgeableTable(spark, out_dir, name)
        purgeable.load_once(tables)
        purgeable.purge(removable_entities)
        for folder in purgeable.table.retire():
            log.warning(
                "%s is superseded and still holds purged rows; it can be deleted",
                folder,
            )
        return purgeable.sizes()

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(purge_table, name) for name in REGISTRY_TABLES)
        ),
    )
