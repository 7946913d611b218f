"""Queue warning notices in an outbox, build digests, record warnings, and deliver them by email."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.rules import NEVER_USED, STALE, holds
from fallow.functions.text import comma_list, normalize_email
from fallow.functions.times import moment
from fallow.operators.contacts import technical_contacts
from fallow.operators.lifecycle import (
    open_pending,
    exclude_already_warned,
    with_obsolete_reason,
)
from fallow.operators.notices import compose_notices
from fallow.operators.ordered import number_block
from fallow.plans.candidates import candidate_contacts, expiry_candidates
from fallow.policy import CONTACT, DEFAULT_POLICY, DESK, Policy
from fallow.sources.delivery import deliver
from fallow.sources.folders import qualify_path
from fallow.sources.mail import PickupFolder, Transport
from fallow.sources.scratch import resolve_output_folder
from fallow.sources.snapshots import write_outbox
from fallow.sources.storage import UpsertTable, publish
from fallow.sources.tables import Source, Tables

WARNING_KEY = ["entity_id", "deadline"]
WARNING_RECORD_SCHEMA = {
    "entity_id": "bigint",
    "deadline": "date",
    "message_count": "bigint",
    "first_sent_at": "timestamp_ntz",
    "last_run_at": "timestamp_ntz",
}


def new_warnings(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return contactable candidates that are not yet in the ledger, with their contact and deadline."""
    tables = Tables(spark, source)
    return open_pending(
        tables.ledger, candidate_contacts(spark, tables, policy), policy
    )


def queue_notices(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one notice per new warning to the run's outbox, using the policy's recipient mode."""
    notices = compose_notices(new_warnings(spark, source, policy), policy)
    return write_outbox(
        notices,
        f"{resolve_output_folder(spark, out_dir)}/outbox",
        policy.as_of,
        repr(policy),
    )


def _with_recipient_mode(recipient_mode: str, policy: Policy) -> Policy:
    return replace(policy, mail=replace(policy.mail, recipient_mode=recipient_mode))


def desk_notices(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write this run's warnings to the outbox, all addressed to the service desk."""
    return queue_notices(spark, source, _with_recipient_mode(DESK, policy), out_dir)


def contact_notices(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write this run's warnings to the outbox, each addressed to the service's own technical contact."""
    return queue_notices(spark, source, _with_recipient_mode(CONTACT, policy), out_dir)


def notice_delivery(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
    transport: Transport | None = None,
    today: date | None = None,
) -> DataFrame:
    """Queue this run's notices, send each once, and return their delivery statuses.

    A rerun with the same ``out_dir`` sends only outstanding notices. A notice expires if its service has become
    removable or its deadline is on or before ``today``, which defaults to the run date. Without a ``transport``,
    messages are written to ``out_dir/pickup`` and no email is sent.
    """
    tables = Tables(spark, source)
    out_dir = resolve_output_folder(spark, out_dir)
    transport = transport or PickupFolder(qualify_path(spark, f"{out_dir}/pickup"))
    outbox = queue_notices(spark, tables, policy, out_dir)
    ledger = tables.ledger.unionByName(
        open_pending(tables.ledger, outbox.select("entity_id"), policy)
    )
    return deliver(
        with_obsolete_reason(outbox, ledger, today or policy.run_date),
        transport,
        f"{out_dir}/delivery",
    )


def contact_digest(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate this run's warnings into one digest per email address to avoid flooding shared mailboxes.

    Each address's entity IDs are bucketed by range, then sorted and concatenated in parallel. The final
    aggregation only concatenates the partial lists.
    """
    tables = Tables(spark, source)
    contacts = technical_contacts(
        expiry_candidates(spark, tables, policy),
        tables.attributes,
        policy,
        carry=["reason"],
    )
    counts = {
        "entity_count": F.count("*"),
        "stale_count": F.count_if(F.col("reason") == STALE),
        "never_used_count": F.count_if(F.col("reason") == NEVER_USED),
    }
    digests = (
        exclude_already_warned(contacts, tables.ledger)
        .groupBy(
            normalize_email("email").alias("to_address"),
            number_block("entity_id").alias("id_range"),
        )
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            comma_list("entity_id", "entity_id").alias("ids"),
        )
        .groupBy("to_address")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            comma_list("ids", "id_range").alias("entity_ids"),
        )
    )
    return publish(digests, out_dir, "digest_outbox")


def upsert_warnings(table: UpsertTable, updates: DataFrame) -> None:
    """Upsert warning updates into the table, writing only new or changed rows.

    The merge is idempotent because every non-key column is aggregated with min or max.
    """
    existing = table.read()
    merged = (
        existing.unionByName(updates, allowMissingColumns=True)
        .groupBy(*WARNING_KEY)
        .agg(
            F.coalesce(F.max("message_count"), F.lit(0)).alias("message_count"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_run_at").alias("last_run_at"),
        )
    )
    table.upsert(table.versions.upcoming().number, merged.subtract(existing))


def outbox_merge(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge this run's warnings with the sent notice history, so retrying an aborted run creates no duplicates.

    Warnings are keyed by entity and deadline. Each is ``queued`` until a sent message is recorded, then ``sent``.
    """
    tables = Tables(spark, source)
    target = UpsertTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/warning_record",
        WARNING_RECORD_SCHEMA,
        WARNING_KEY,
    )
    sent_warnings = tables.sent_notices.groupBy(*WARNING_KEY).agg(
        F.count_distinct("message_id").alias("message_count"),
        F.min("sent_at").alias("first_sent_at"),
    )
    upsert_warnings(target, sent_warnings)
    run_at = moment(policy.as_of)
    upsert_warnings(
        target,
        new_warnings(spark, tables, policy).select(
            *WARNING_KEY, run_at.alias("last_run_at")
        ),
    )
    return target.read().select(
        *WARNING_KEY,
        F.when(F.col("message_count") > 0, "sent")
        .otherwise("queued")
        .alias("delivery"),
        "message_count",
        "first_sent_at",
        holds(F.col("last_run_at") == run_at).alias("in_this_run"),
    )
