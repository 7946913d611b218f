"""Reports on warning outcomes, false-positive warnings, and the impact of removing services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.times import cutoff, just_after, start_of_day
from fallow.operators.activity import logins_within, count_entities_by_name
from fallow.operators.keyed import lookup
from fallow.operators.notices import past_warnings
from fallow.operators.timeline import with_logins_between, with_trailing_totals
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.scratch import materialize
from fallow.sources.tables import Source, Tables


def notice_outcomes(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the first subsequent login and the outcome for each sent warning.

    The outcome is ``in_time``, ``late``, ``ignored``, ``open`` if the deadline is in the future, or
    ``unregistered`` if the entity is no longer in the registry.
    """
    tables = Tables(spark, source)
    entity_names = tables.entities.select(
        "entity_id", "entity_name", F.lit(True).alias("registered")
    )
    warnings = lookup(
        past_warnings(tables.sent_notices), entity_names, "entity_id", "left"
    )
    outcome = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("first_login_at") < start_of_day("deadline"), "in_time")
        .when(F.col("first_login_at").isNotNull(), "late")
        .when(F.col("deadline") > F.lit(policy.run_date), "open")
        .otherwise("ignored")
    )
    warning_logins = with_logins_between(
        warnings, tables.logins, just_after("warned_at"), policy.as_of
    )
    return warning_logins.select(
        "entity_id", "deadline", "warned_at", "first_login_at", outcome.alias("outcome")
    )


def mistaken_notices(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return warnings sent to services used within the inactivity window, and whether their logins arrived late."""
    tables = Tables(spark, source)
    entity_names = tables.entities.select("entity_id", "entity_name")
    warnings = lookup(past_warnings(tables.sent_notices), entity_names, "entity_id")
    measures = ["login_count", "last_login_at", "first_received_at"]
    cause = (
        F.when(F.col("first_received_at") > F.col("warned_at"), "late_arrival")
        .when(F.col("first_received_at").isNull(), "unknown")
        .otherwise("already_logged")
    )
    return (
        with_trailing_totals(
            warnings, tables.logins, "warned_at", policy.inactive_days, measures
        )
        .filter("login_count > 0")
        .select("entity_id", "deadline", "warned_at", *measures, cause.alias("cause"))
    )


def removal_impact(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    lookback_days: int = 365,
) -> DataFrame:
    """Per identity provider and ledger status: the listed services its users used, those users, and their logins."""
    tables = Tables(spark, source)
    ledger_services = materialize(
        count_entities_by_name(
            tables.ledger.join(tables.entities, "entity_id"), "status"
        )
    )
    logins = logins_within(
        tables.logins, cutoff(policy.as_of, lookback_days), policy.as_of
    )
    group_cols = ["idp_name", "status"]
    name_cols = [*group_cols, "name_id", "holders"]
    user_cols = [*group_cols, "user_id"]
    # Aggregate by service name and by user in one pass. Columns outside a row's grouping set are null.
    return (
        lookup(logins.filter("idp_name IS NOT NULL"), ledger_services, "entity_name")
        .groupingSets([name_cols, user_cols], *name_cols, "user_id")
        .agg(F.count("*").alias("logins"))
        .groupBy(*group_cols)
        .agg(
            F.sum("holders").alias("service_count"),
            F.count("user_id").alias("user_count"),
            F.sum(F.when(F.col("name_id").isNotNull(), F.col("logins"))).alias(
                "login_count"
            ),
        )
    )
