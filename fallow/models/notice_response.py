"""Predict which warnings will be followed by a login before their deadline."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.times import days_between, just_after, start_of_day, moment
from fallow.models.classifier import train_and_score
from fallow.operators.keyed import lookup, deduplicate_by_key
from fallow.operators.timeline import with_logins_between
from fallow.policy import DEFAULT_POLICY, RECIPIENT_MODES, Policy
from fallow.sources.scratch import resolve_output_folder
from fallow.sources.tables import Source, Tables


def closed_warnings(tables: Tables, policy: Policy) -> DataFrame:
    """Return registered entities' past-deadline warnings, with prior login activity and the ``answered`` label."""
    notices = tables.sent_notices.filter(
        F.col("deadline") <= F.lit(policy.run_date)
    ).drop("to_address")
    first_notices = deduplicate_by_key(
        notices, ["entity_id", "deadline"], F.struct("sent_at", "message_id")
    )
    warnings = lookup(
        first_notices, tables.entities.drop("current_revision"), "entity_id"
    )
    # Evaluate two intervals per warning in one pass over the log: all prior history and the notice period.
    intervals = F.array(
        F.struct(F.lit(True), moment(datetime.min), "sent_at"),
        F.struct(
            F.lit(False),
            just_after("sent_at"),
            start_of_day("deadline").alias("sent_at"),
        ),
    )
    warning_intervals = warnings.select(
        "*", F.inline(intervals).alias("is_past", "start", "end")
    )
    is_past = F.col("is_past")
    return (
        with_logins_between(warning_intervals, tables.logins, "start", "end")
        .groupBy("entity_id", "deadline", "sent_at", "recipient_mode", "created_at")
        .agg(
            F.max(F.when(is_past, F.col("login_count"))).alias("earlier_logins"),
            F.max(F.when(is_past, F.col("last_login_at"))).alias("last_login_at"),
            F.bool_or(~is_past & (F.col("login_count") > 0)).alias("answered"),
        )
    )


def response_features(policy: Policy) -> dict[str, Column]:
    """Return the features known when a warning was sent: recipient mode, login volume and login recency."""
    idle_days = days_between("last_login_at", "sent_at")
    return {
        **{
            f"to_{mode}": F.col("recipient_mode").eqNullSafe(mode)
            for mode in RECIPIENT_MODES
        },
        "ever_used": F.col("earlier_logins") > 0,
        "log_earlier_logins": F.log1p("earlier_logins"),
        "recency": F.coalesce(F.exp(-idle_days / policy.inactive_days), F.lit(0)),
    }


def notice_response_model(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict which warnings get a login before their deadline, so the service desk can follow up on the rest.

    Warnings due in the month before the run form the ``test`` split; the model is trained only on earlier ones.
    """
    is_test = F.col("deadline") >= F.add_months(F.lit(policy.run_date), -1)
    scored = train_and_score(
        closed_warnings(Tables(spark, source), policy),
        response_features(policy),
        outcome="answered",
        held_out=is_test,
        probability="answer_chance",
        folder=f"{resolve_output_folder(spark, out_dir)}/notice_response",
        shrinkage=0.03,
    )
    split = F.when(is_test, "test").otherwise("train")
    return scored.select(
        "entity_id", "deadline", split.alias("split"), "answered", "answer_chance"
    )
