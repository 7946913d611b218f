"""Scenarios that apply the expiry rules to other settings, points in time and entity types."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.rules import (
    NEVER_USED,
    STALE,
    is_never_used,
    is_stale,
    unused_reason_for_limits,
    unused_reason,
)
from fallow.functions.times import deadline, moment, plus_days, within
from fallow.operators.activity import attach_activity, logins_before
from fallow.operators.attributes import exemptions
from fallow.operators.contacts import technical_contacts
from fallow.operators.keyed import except_by_key, flag_keys
from fallow.operators.registry import filter_accepted_by_type, current_revisions
from fallow.plans.candidates import (
    expiry_candidates,
    warnable_entities,
    with_last_login,
)
from fallow.policy import DEFAULT_POLICY, PROVIDER_TYPE, Policy
from fallow.sources.scratch import materialize
from fallow.sources.tables import Source, Tables

IDLE_LIMITS = (30, 60, 90, 180, 270, 365)
GRACE_LIMITS = (0, 30, 60, 90, 180)

EARLIER_POLICY = DEFAULT_POLICY.at(datetime(2024, 3, 1))


def _matches_like_pattern(value_col: str, pattern_col: str) -> Column:
    """Match a column against a LIKE pattern column. Spark compiles these per row, so use equality if no wildcards."""
    has_wildcard = F.col(pattern_col).contains("%") | F.col(pattern_col).contains("_")
    return F.when(has_wildcard, F.like(value_col, pattern_col)).otherwise(
        F.col(value_col) == F.col(pattern_col)
    )


def policy_candidates(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the candidates for each row of ``run_policies``, e.g. test and production with separate thresholds.

    The table holds configuration and does not grow with the data, so it is collected into one array in a scalar
    subquery. The login log is aggregated once for all policies. ``policy`` supplies the run time and exemptions.
    """
    tables = Tables(spark, source)
    entities = current_revisions(tables.entities, tables.revisions)
    entities = except_by_key(
        entities, exemptions(tables.entities, tables.attributes, policy)
    )
    settings = tables["run_policies"].agg(F.collect_list(F.struct("*"))).scalar()
    reason = unused_reason_for_limits(
        policy.as_of, F.col("inactive_days"), F.col("grace_days")
    )
    due_date = deadline(policy.as_of, F.col("notice_days"))
    return (
        with_last_login(entities, tables, policy)
        .withColumn("settings", settings)
        .select("*", F.inline("settings"))
        .filter(
            reason.isNotNull()
            & _matches_like_pattern("entity_type", "type_pattern")
            & _matches_like_pattern("state", "state_pattern")
        )
        .select(
            "policy_id",
            "entity_id",
            reason.alias("reason"),
            "last_login_at",
            due_date.alias("deadline"),
        )
    )


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    idle_limits: Sequence[int] = IDLE_LIMITS,
    grace_limits: Sequence[int] = GRACE_LIMITS,
) -> DataFrame:
    """Count the candidates for each combination of idle and grace thresholds in a single pass over the tables."""
    tables = Tables(spark, source)
    entities = with_last_login(warnable_entities(spark, tables, policy), tables, policy)
    entities = flag_keys(
        entities,
        technical_contacts(tables.entities, tables.attributes, policy),
        "reachable",
    )

    def count_candidates(days: int, is_candidate: Column) -> Column:
        return F.struct(
            F.lit(days).alias("days"),
            F.count_if(is_candidate).alias("flagged"),
            F.count_if(is_candidate & F.col("reachable")).alias("reachable"),
        )

    # Stale and never used are mutually exclusive, so the two thresholds can be counted separately and summed.
    counts = entities.agg(
        F.array(
            *(
                count_candidates(days, is_stale(policy.as_of, days))
                for days in idle_limits
            )
        ).alias("stale"),
        F.array(
            *(
                count_candidates(days, is_never_used(policy.as_of, days))
                for days in grace_limits
            )
        ).alias("never_used"),
    )
    grid = counts.withColumn("stale", F.explode("stale")).withColumn(
        "never_used", F.explode("never_used")
    )
    return grid.selectExpr(
        "stale.days AS inactive_days",
        "never_used.days AS grace_days",
        "stale.flagged AS stale_count",
        "never_used.flagged AS never_used_count",
        "stale.reachable + never_used.reachable AS contactable_count",
    )


def get_tables_as_of(tables: Tables, as_of: datetime) -> Tables:
    """Return a point-in-time view of the rows written before ``as_of``, excluding rows with null timestamps.

    Each entity's ``current_revision`` is set to its highest revision at that time.
    """

    def is_before_cutoff(timestamp_col: str) -> Column:
        return F.col(timestamp_col) < moment(as_of)

    revisions = tables.revisions.filter(is_before_cutoff("revised_at"))
    latest_revisions = revisions.groupBy("entity_id").agg(
        F.max("revision").alias("current_revision")
    )
    return tables.replacing(
        entities=tables.entities.filter(is_before_cutoff("created_at"))
        .drop("current_revision")
        .join(latest_revisions, "entity_id"),
        entity_attributes=tables.attributes.filter(is_before_cutoff("created_at")),
        logins=tables.logins.filter(
            is_before_cutoff("login_at") & is_before_cutoff("received_at")
        ),
    )


def candidates_at_past_time(
    spark: SparkSession, source: Source, policy: Policy = EARLIER_POLICY
) -> DataFrame:
    """Return the candidates using only the data available at the policy's run time, for resolving disputes."""
    candidates = expiry_candidates(
        spark, get_tables_as_of(Tables(spark, source), policy.as_of), policy
    )
    return candidates.select(
        "entity_id",
        F.col("current_revision").alias("revision"),
        "last_login_at",
        "reason",
    )


def upcoming_expiries(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    horizon_days: int = 30,
) -> DataFrame:
    """Return services that become candidates within ``horizon_days`` unless someone logs in, with contact emails."""
    tables = Tables(spark, source)
    due_at = F.coalesce(
        plus_days("last_login_at", policy.inactive_days),
        plus_days("created_at", policy.grace_days),
    )
    reason = F.when(F.col("last_login_at").isNotNull(), STALE).otherwise(NEVER_USED)
    upcoming = materialize(
        with_last_login(
            warnable_entities(spark, tables, policy),
            tables,
            replace(policy, cut_log=True),
        )
        .select(
            "entity_id",
            "current_revision",
            reason.alias("reason"),
            due_at.alias("due_at"),
        )
        .filter(within("due_at", policy.as_of, plus_days(policy.as_of, horizon_days)))
    )
    emails = technical_contacts(upcoming, tables.attributes, policy).select(
        "entity_id", "email"
    )
    return upcoming.drop("current_revision").join(emails, "entity_id", "left")


def dormant_identity_providers(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return stale or never-used identity providers, with the number of distinct services each has served."""
    tables = Tables(spark, source)
    usage = (
        logins_before(tables.logins, policy.as_of)
        .groupBy("idp_name")
        .agg(
            F.max("login_at").alias("last_login_at"),
            F.count_distinct("entity_name").alias("service_count"),
        )
        .withColumnRenamed("idp_name", "entity_name")
    )
    providers = filter_accepted_by_type(
        current_revisions(tables.entities, tables.revisions), PROVIDER_TYPE
    )
    return (
        attach_activity(providers, usage, "left")
        .select(
            "entity_id",
            "state",
            unused_reason(policy).alias("reason"),
            "last_login_at",
            "service_count",
        )
        .filter(F.col("reason").isNotNull())
        .fillna({"service_count": 0})
    )
