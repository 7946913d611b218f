"""Identify unused services and build the intermediate datasets of a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.rules import holds, in_scope, is_never_used, unused_reason
from fallow.operators.activity import (
    attach_activity,
    inactive_since,
    last_activity,
    logins_in_scope,
)
from fallow.operators.attributes import exemptions
from fallow.operators.contacts import CONTACT_FIELDS, technical_contacts
from fallow.operators.registry import current_revisions, filter_scope, filter_older_than
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.scratch import materialize
from fallow.sources.tables import Source, Tables

ENTITY_COLUMNS = ("entity_id", "current_revision", "entity_name")
CONTACT_COLUMNS = (
    "entity_id",
    "revision",
    "state",
    "entity_type",
    "entity_uri",
    "last_updated",
    "display_name",
    "slot",
    *CONTACT_FIELDS,
)


def scoped_entities(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return entities joined to their current revision, filtered to the policy's type and state."""
    tables = Tables(spark, source)
    return filter_scope(
        current_revisions(tables.entities, tables.revisions),
        policy.entity_type,
        policy.state,
    )


def _get_idle_entities(tables: Tables, policy: Policy, days: int) -> DataFrame:
    idle_names = inactive_since(
        logins_in_scope(tables.logins, policy), policy.as_of, days
    )
    return attach_activity(
        scoped_entities(tables.spark, tables, policy), idle_names
    ).select(*ENTITY_COLUMNS, "last_login_at")


def with_last_login(entities: DataFrame, tables: Tables, policy: Policy) -> DataFrame:
    """Add ``last_login_at`` from the logins in the policy's scope; it is null if there are none."""
    return attach_activity(
        entities, last_activity(logins_in_scope(tables.logins, policy)), "left"
    )


def stale_entities(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return in-scope services whose last login is before the inactivity cutoff, regardless of age or exemption."""
    return _get_idle_entities(Tables(spark, source), policy, policy.inactive_days)


def seen_entities(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return in-scope services whose last login is before the run time."""
    return _get_idle_entities(Tables(spark, source), policy, 0)


def aged_entities(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return in-scope services that are past their grace period."""
    aged_df = filter_older_than(
        scoped_entities(spark, source, policy),
        "created_at",
        policy.as_of,
        policy.grace_days,
    )
    return aged_df.select(*ENTITY_COLUMNS, "created_at")


def exempt_entities(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return OAuth clients of any type or state, with their blank endpoint attribute. These are never warned."""
    tables = Tables(spark, source)
    return exemptions(tables.entities, tables.attributes, policy).select(
        "entity_id",
        "current_revision",
        F.lit(policy.endpoint_key).alias("attr_key"),
        F.lit("").alias("attr_value"),
    )


def never_used_entities(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return in-scope services that are past their grace period and were never used, including exempt ones."""
    tables = Tables(spark, source)
    scoped_df = with_last_login(scoped_entities(spark, tables, policy), tables, policy)
    return scoped_df.filter(is_never_used(policy.as_of, policy.grace_days)).select(
        *ENTITY_COLUMNS, "created_at"
    )


def warnable_entities(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return in-scope, non-exempt services, which become candidates if they go unused."""
    tables = Tables(spark, source)
    exempt_df = exemptions(tables.entities, tables.attributes, policy)
    return scoped_entities(spark, tables, policy).join(
        exempt_df, "entity_id", "left_anti"
    )


def _get_candidates_with_revision(tables: Tables, policy: Policy) -> DataFrame:
    services = with_last_login(
        warnable_entities(tables.spark, tables, policy), tables, policy
    )
    return services.withColumn("reason", unused_reason(policy)).filter(
        F.col("reason").isNotNull()
    )


def expiry_candidates(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return in-scope, non-exempt services that are stale or were never used.

    ``reason`` identifies which case applies. The login and attribute tables are each scanned once.
    """
    candidates = _get_candidates_with_revision(Tables(spark, source), policy)
    return candidates.select(*ENTITY_COLUMNS, "created_at", "last_login_at", "reason")


def candidate_contacts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the technical contact to warn for each candidate. Candidates without one are excluded."""
    tables = Tables(spark, source)
    candidates = _get_candidates_with_revision(tables, policy)
    revision_cols = ["state", "entity_type", "entity_uri"]
    return technical_contacts(
        candidates, tables.attributes, policy, carry=revision_cols
    ).select(*CONTACT_COLUMNS)


def build_dormancy_facts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each registered entity with its current revision, last login and dormancy classification.

    Adds ``reason`` (evaluated regardless of scope) and the flags ``scoped``, ``exempt`` and ``candidate``.
    """
    tables = Tables(spark, source)
    exempt_df = exemptions(tables.entities, tables.attributes, policy).selectExpr(
        "entity_id", "true AS exempt"
    )
    entities = current_revisions(tables.entities, tables.revisions, "left").join(
        exempt_df, "entity_id", "left"
    )
    return (
        with_last_login(entities.fillna({"exempt": False}), tables, policy)
        .withColumns(
            {
                "scoped": holds(in_scope(policy.entity_type, policy.state)),
                "reason": unused_reason(policy),
            }
        )
        .withColumn("candidate", F.expr("scoped AND reason IS NOT NULL AND NOT exempt"))
    )


def build_assessment(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Enrich the output of :func:`build_dormancy_facts` with each candidate's contact and a ``contactable`` flag."""
    tables = Tables(spark, source)
    facts = materialize(build_dormancy_facts(spark, tables, policy))
    contacts = technical_contacts(
        facts.filter("candidate"), tables.attributes, policy
    ).drop("revision")
    return facts.join(contacts, "entity_id", "left").withColumn(
        "contactable", F.col("email").isNotNull()
    )
