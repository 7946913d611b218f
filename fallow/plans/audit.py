"""Audit reports for a run: intermediate stages, stage counts and per-entity verdicts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.rules import (
    NEVER_USED,
    STALE,
    is_past_grace_period,
    has_login_before,
    unused_reason,
)
from fallow.operators import audit
from fallow.operators.attributes import CURRENT_MARKER, exemptions
from fallow.operators.audit import Stage
from fallow.plans.candidates import (
    CONTACT_COLUMNS,
    build_assessment,
    build_dormancy_facts,
    scoped_entities,
    with_last_login,
)
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.storage import publish
from fallow.sources.tables import Source, Tables


def build_stage_conditions(policy: Policy) -> dict[str, Stage]:
    """Define the eight intermediate stages of a run as filter conditions on its assessment."""
    is_scoped = F.col("scoped")
    reason = F.col("reason")
    login_cols = ("current_revision", "last_login_at")
    age_cols = ("current_revision", "created_at")
    dormancy_cols = ("current_revision", "created_at", "last_login_at", "reason")
    endpoint_cols = (
        F.lit(policy.endpoint_key).alias("attr_key"),
        F.lit("").alias("attr_value"),
    )
    return {
        "stale": Stage(is_scoped & (reason == STALE), login_cols),
        "seen": Stage(is_scoped & has_login_before(policy.as_of), login_cols),
        "aged": Stage(
            is_scoped & is_past_grace_period(policy.as_of, policy.grace_days), age_cols
        ),
        "exempt": Stage(F.col("exempt"), ("current_revision", *endpoint_cols)),
        "never_used": Stage(is_scoped & (reason == NEVER_USED), age_cols),
        "flagged": Stage(is_scoped & reason.isNotNull(), dormancy_cols),
        "candidates": Stage(F.col("candidate"), dormancy_cols),
        "contactable": Stage(F.col("contactable"), CONTACT_COLUMNS[1:]),
    }


def write_stage_audit(
    assessed: DataFrame, policy: Policy, out_dir: str | None
) -> DataFrame:
    """Write an assessment's intermediate stages to ``out_dir/stage_audit``, partitioned by stage."""
    return publish(
        audit.stage_audit(assessed, build_stage_conditions(policy)),
        out_dir,
        "stage_audit",
        partition_by=["stage"],
    )


def count_stages(assessed: DataFrame, policy: Policy) -> DataFrame:
    """Count the entities in scope and in each intermediate stage of an assessment."""
    return audit.stage_counts(
        assessed,
        {"scoped": Stage(F.col("scoped"), ()), **build_stage_conditions(policy)},
    )


def stage_audit(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the run's intermediate stages to one table, so that any decision can be traced."""
    return write_stage_audit(build_assessment(spark, source, policy), policy, out_dir)


def stage_counts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the entities at each stage of a run, from in-scope services to contactable candidates."""
    return count_stages(build_assessment(spark, source, policy), policy)


def entity_verdicts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Label each registered entity with the first reason this run does not warn it, or ``to_warn``."""
    tables = Tables(spark, source)
    is_unflagged = F.col("reason").isNull()
    verdict = (
        F.when(F.col("revision").isNull(), "no_current_revision")
        .when(~F.col("scoped"), "out_of_scope")
        .when(is_unflagged & has_login_before(policy.as_of), "active")
        .when(is_unflagged, "in_grace")
        .when(F.col("exempt"), "exempt")
        .when(~F.col("contactable"), "unreachable")
        .when(F.col("status").isNotNull(), "already_listed")
        .otherwise("to_warn")
    )
    assessment_with_status = build_assessment(spark, tables, policy).join(
        tables.ledger, "entity_id", "left"
    )
    return assessment_with_status.select(
        "entity_id", "last_login_at", verdict.alias("verdict")
    )


def exemption_review(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the basis for each exemption and whether it masks an unused service.

    ``lost_if_strict`` marks the services that would become candidates under ``strict_marker``.
    """
    tables = Tables(spark, source)
    reasons = with_last_login(
        scoped_entities(spark, tables, policy), tables, policy
    ).select("entity_id", unused_reason(policy).alias("hidden_reason"))
    is_candidate_if_strict = F.col("hidden_reason").isNotNull() & (
        F.col("basis") != CURRENT_MARKER
    )
    return (
        exemptions(
            tables.entities, tables.attributes, replace(policy, strict_marker=False)
        )
        .join(reasons, "entity_id", "left")
        .select(
            "entity_id",
            "basis",
            "marker_revision",
            "hidden_reason",
            is_candidate_if_strict.alias("lost_if_strict"),
        )
    )


def dormancy_rollup(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate dormancy counts for the whole registry by type and state, with subtotals and a grand total."""
    counts = {
        "entity_count": F.count("*"),
        "stale_count": F.count_if(F.col("reason") == STALE),
        "never_used_count": F.count_if(F.col("reason") == NEVER_USED),
        "exempt_count": F.count_if("exempt"),
        "candidate_count": F.count_if(F.col("reason").isNotNull() & ~F.col("exempt")),
    }
    group_level = F.lit(["type_state", "type", "state", "total"])[
        F.grouping_id().cast("int")
    ]
    cube = (
        build_dormancy_facts(spark, source, policy)
        .filter(F.col("revision").isNotNull())
        .cube("entity_type", "state")
        .agg(
            group_level.alias("group_level"),
            *(count.alias(name) for name, count in counts.items())
        )
    )
    # A cube over empty input has no grand total row, so union in an all-zero one.
    zero_total = spark.range(1).select(
        F.lit("total").alias("group_level"), *(F.lit(0).alias(name) for name in counts)
    )
    return (
        cube.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("group_level", "entity_type", "state")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
