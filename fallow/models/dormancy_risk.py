"""Predict which active services will become dormant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.times import days_between, just_before, moment, seconds_between
from fallow.models.classifier import train_and_score
from fallow.operators.activity import attach_activity, valid_logins, logins_before
from fallow.plans.candidates import scoped_entities
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.scratch import resolve_output_folder
from fallow.sources.tables import Source, Tables

# Time is bucketed backwards from the run time in steps of one sixth of the inactivity window. A snapshot is
# identified by how many steps it precedes the run, and its label is computed from the six steps that follow it.
STEPS_PER_LIMIT = 6
TEST_SNAPSHOT = STEPS_PER_LIMIT
TRAINING_SNAPSHOTS = (12, 14, 16, 18)


def usage_snapshots(
    logins: DataFrame, policy: Policy, snapshots: list[int]
) -> DataFrame:
    """Return point-in-time usage and the ``went_idle`` label for each entity name active at each snapshot."""
    step_seconds = policy.inactive_days * 86_400 // STEPS_PER_LIMIT
    step = F.floor(
        seconds_between("login_at", just_before(policy.as_of)) / step_seconds
    )
    usage_by_step = (
        valid_logins(logins_before(logins, policy.as_of))
        .groupBy("entity_name", step.alias("step"))
        .agg(
            F.count("*").alias("logins"),
            F.min("login_at").alias("first_at"),
            F.max("login_at").alias("last_at"),
        )
    )
    age = F.col("step") - F.col("snapshot")

    def count_recent_logins(step_count: int) -> Column:
        return F.sum(
            F.when(age.between(0, step_count - 1), F.col("logins")).otherwise(0)
        )

    return (
        usage_by_step.withColumn("snapshot", F.explode(F.lit(snapshots)))
        .groupBy("entity_name", "snapshot")
        .agg(
            F.min(F.when(age >= 0, F.col("first_at"))).alias("first_login_at"),
            F.max(F.when(age >= 0, F.col("last_at"))).alias("last_login_at"),
            count_recent_logins(1).alias("logins_last_step"),
            count_recent_logins(STEPS_PER_LIMIT // 2).alias("logins_half_limit"),
            count_recent_logins(STEPS_PER_LIMIT).alias("logins_in_limit"),
            F.count_if(age.between(0, STEPS_PER_LIMIT - 1)).alias("recent_steps_used"),
            F.count_if(age >= STEPS_PER_LIMIT).alias("older_steps_used"),
            (F.count_if(age.between(-STEPS_PER_LIMIT, -1)) == 0).alias("went_idle"),
        )
        .filter("logins_in_limit > 0")
        .withColumn(
            "taken_at",
            moment(policy.as_of)
            - F.make_dt_interval(secs=F.col("snapshot") * step_seconds),
        )
    )


def risk_features() -> dict[str, Column]:
    """Return the recency, frequency, regularity and tenure features for rows of :func:`usage_snapshots`."""
    idle_days = days_between("last_login_at", "taken_at")
    return {
        "idle_days": idle_days,
        "log_idle_days": F.log1p(idle_days),
        "log_logins_last_step": F.log1p("logins_last_step"),
        "log_logins_half_limit": F.log1p("logins_half_limit"),
        "log_logins_in_limit": F.log1p("logins_in_limit"),
        "recent_steps_used": F.col("recent_steps_used"),
        "log_older_steps_used": F.log1p("older_steps_used"),
        "log_days_in_use": F.log1p(days_between("first_login_at", "last_login_at")),
    }


def dormancy_risk_model(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a model to predict which active services go idle for a full inactivity window; backtest on the latest one.

    Returns one row per service that was active one window before the run, with the ``risk`` predicted from data
    available at that time and the ``went_idle`` label. Training uses only labels that were complete by then.
    """
    tables = Tables(spark, source)
    snapshots = usage_snapshots(
        tables.logins, policy, [TEST_SNAPSHOT, *TRAINING_SNAPSHOTS]
    )
    services = scoped_entities(spark, tables, policy).select("entity_id", "entity_name")
    is_test = F.col("snapshot") == TEST_SNAPSHOT
    scored_df = train_and_score(
        attach_activity(services, snapshots).drop("entity_name"),
        risk_features(),
        outcome="went_idle",
        held_out=is_test,
        probability="risk",
        folder=f"{resolve_output_folder(spark, out_dir)}/dormancy_risk",
        shrinkage=0.003,
    )
    return scored_df.filter(is_test).select(
        "entity_id", "last_login_at", "went_idle", "risk"
    )
