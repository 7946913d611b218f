"""Contact reports: contact slots, the contact directory, and unreachable candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.rules import holds
from fallow.functions.text import ascii_lower
from fallow.operators import contacts
from fallow.operators.attributes import current_attributes
from fallow.operators.ordered import with_row_numbers
from fallow.plans.candidates import expiry_candidates
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.storage import publish
from fallow.sources.tables import Source, Tables


def contact_slots(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each entity's current contacts, with ``usable`` flagging those eligible to receive warnings."""
    tables = Tables(spark, source)
    is_usable = holds(
        F.col("slot").isin(*policy.contact_slots)
        & contacts.is_usable(policy.contact_type)
    )
    slots = contacts.contact_slots(
        current_attributes(tables.entities, tables.attributes)
    )
    return slots.select(
        "entity_id", "slot", *contacts.CONTACT_FIELDS, is_usable.alias("usable")
    )


def sorted_contacts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the technical contact of each entity that has one, sorted by type, state and display name."""
    tables = Tables(spark, source)
    technical_contacts = contacts.technical_contacts(
        tables.entities, tables.attributes, policy
    )
    joined = technical_contacts.join(tables.revisions, ["entity_id", "revision"])
    return contacts.sort_contacts(
        joined.select(
            "entity_id", "entity_type", "state", "display_name", "slot", "email"
        )
    )


def contact_directory(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the registry-wide directory of technical contacts, numbered and sorted by ``list_position``."""
    entries = sorted_contacts(spark, source, policy)
    numbered = with_row_numbers(entries, "list_position").select(
        "entity_id", "list_position", *entries.columns[1:]
    )
    return publish(numbered.orderBy("list_position"), out_dir, "contact_directory")


def unreachable_candidates(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return candidates that have no usable contact to warn, with the cause and a fallback email address."""
    tables = Tables(spark, source)
    required_type = policy.contact_type
    cause = (
        F.when(F.bool_or(contacts.is_usable(required_type)), "slot_too_high")
        .when(F.bool_or(F.col("contact_type") == required_type), "missing_email")
        .when(
            F.bool_or(ascii_lower("contact_type").contains(required_type.lower())),
            "garbled_type",
        )
        .otherwise("no_technical")
    )
    reachability = (
        contact_slots(spark, tables, policy)
        .groupBy("entity_id")
        .agg(
            F.bool_or("usable").alias("reachable"),
            cause.alias("cause"),
            F.min_by(
                "email", F.when(F.col("email").contains("@"), F.col("slot"))
            ).alias("other_email"),
        )
    )
    return (
        expiry_candidates(spark, tables, policy)
        .join(reachability, "entity_id", "left")
        .filter(~holds(F.col("reachable")))
        .select(
            "entity_id",
            "reason",
            F.coalesce("cause", F.lit("no_contacts")).alias("cause"),
            "other_email",
        )
    )
