"""Aggregate the login log by service name.

The log is by far the largest table and is heavily skewed: one name may account for a third of it. It is
aggregated before being joined to the registry, so partial aggregation reduces hot keys within each task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fallow.functions.times import TimestampLike, day_bucket, moment, plus_days, within
from fallow.operators.keyed import lookup
from fallow.operators.registry import filter_older_than
from fallow.policy import Policy


def valid_logins(logins: DataFrame) -> DataFrame:
    """Return the logins with a non-null service name and timestamp."""
    return logins.filter("entity_name IS NOT NULL AND login_at IS NOT NULL")


def logins_before(logins: DataFrame, end: TimestampLike) -> DataFrame:
    """Return the logins with ``login_at`` strictly before ``end``."""
    return logins.filter(F.col("login_at") < moment(end))


def logins_within(
    logins: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return the logins with ``start <= login_at < end``."""
    return logins.filter(within("login_at", start, end))


def recent_logins(logins: DataFrame, policy: Policy) -> DataFrame:
    """Return the logins from the last ``inactive_days`` before the run."""
    return logins_within(logins, policy.active_since, policy.as_of)


def logins_in_scope(logins: DataFrame, policy: Policy) -> DataFrame:
    """Return the logins before ``policy.as_of`` if ``policy.cut_log`` is set, otherwise all logins."""
    return logins_before(logins, policy.as_of) if policy.cut_log else logins


def last_activity(logins: DataFrame) -> DataFrame:
    """Return ``entity_name, last_login_at`` for each name with a valid login. Supports streaming DataFrames."""
    return (
        valid_logins(logins)
        .groupBy("entity_name")
        .agg(F.max("login_at").alias("last_login_at"))
    )


def activity_summary(logins: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``entity_name, first_login_at, last_login_at, login_count`` and any ``extra_aggs`` for each name."""
    return logins.groupBy("entity_name").agg(
        F.min("login_at").alias("first_login_at"),
        F.max("login_at").alias("last_login_at"),
        F.count("*").alias("login_count"),
        *extra_aggs,
    )


def activity_to_logins(activity: DataFrame) -> DataFrame:
    """Convert a table of last logins to the login log schema. The expiry rules give the same result on either."""
    return activity.select("entity_name", F.col("last_login_at").alias("login_at"))


def inactive_since(logins: DataFrame, as_of: TimestampLike, days: int) -> DataFrame:
    """Return the rows of :func:`last_activity` that are more than ``days`` days old."""
    return filter_older_than(last_activity(logins), "last_login_at", as_of, days)


def attach_activity(
    entities: DataFrame, activity: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join activity to entities by name. Entities with the same name get the same activity; nulls never match."""
    return lookup(entities, activity, "entity_name", how)


def usage_spans(logins: DataFrame, idle_days: int) -> DataFrame:
    """Return ``entity_name, period_start, period_end, login_count`` per time bucket of ``idle_days`` days.

    No gap within a bucket can exceed ``idle_days``, so :func:`merge_spans` needs only the bucket's first
    and last login. This avoids sorting the log.
    """
    return (
        valid_logins(logins)
        .groupBy("entity_name", day_bucket("login_at", idle_days).alias("_block"))
        .agg(
            F.min("login_at").alias("period_start"),
            F.max("login_at").alias("period_end"),
            F.count("*").alias("login_count"),
        )
        .drop("_block")
    )


def merge_spans(spans: DataFrame, idle_days: int) -> DataFrame:
    """Merge each name's spans that overlap or are at most ``idle_days`` apart.

    Window partitions stay small: even a hot key has only one or two spans per ``idle_days`` of history.
    """
    window = Window.partitionBy("entity_name").orderBy("period_start")
    previous_max_end = F.max("period_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_silence",
            F.col("period_start") > plus_days(previous_max_end, idle_days),
        )
        .withColumn("_period", F.count_if("_after_silence").over(window))
        .groupBy("entity_name", "_period")
        .agg(
            F.min("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
            F.sum("login_count").alias("login_count"),
        )
        .drop("_period")
    )


def usage_periods(logins: DataFrame, idle_days: int) -> DataFrame:
    """Sessionise each name's logins into usage periods, splitting on gaps longer than ``idle_days``."""
    return merge_spans(usage_spans(logins, idle_days), idle_days)


def period_lists(logins: DataFrame, idle_days: int) -> DataFrame:
    """Collect :func:`usage_periods` into ``entity_name, periods``, at most one period per ``idle_days`` of history."""
    period = F.struct("period_start", "period_end")
    return (
        usage_periods(logins, idle_days)
        .groupBy("entity_name")
        .agg(F.collect_list(period).alias("periods"))
    )


def count_entities_by_name(entities: DataFrame, *group_cols: str) -> DataFrame:
    """Return the entity count (``holders``) and a compact ``name_id`` per name and ``group_cols``.

    Entities that share a name have the same logins, so these can be processed once and weighted by the count.
    """
    return entities.groupBy("entity_name", *group_cols).agg(
        F.count("*").alias("holders"), F.min("entity_id").alias("name_id")
    )
