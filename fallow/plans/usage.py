"""Service usage reports: trends, cohorts, rankings and logins by revision."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallow.functions.rules import (
    NEVER_USED,
    STALE,
    reason_from_periods,
    has_period_before,
)
from fallow.functions.times import (
    cutoff,
    day_of,
    hour_bucket,
    start_of_day,
    moment,
    month_number,
    month_of,
    seconds_between,
    within,
)
from fallow.operators.activity import (
    attach_activity,
    logins_before,
    logins_within,
    period_lists,
)
from fallow.operators.keyed import lookup, deduplicate_by_key
from fallow.operators.ordered import exact_quantiles, with_neighbours
from fallow.operators.registry import filter_older_than
from fallow.operators.timeline import with_logins_between
from fallow.plans.candidates import scoped_entities
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.scratch import materialize
from fallow.sources.tables import Source, Tables

ACTIVE = "active"
IN_GRACE = "in_grace"

# An entity's revision intervals do not overlap, so a login matches at most one, however many it is compared with.
MAX_JOINED_REVISIONS = 500


def dormancy_trend(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    months: int = 31,
) -> DataFrame:
    """Count the current services that were active, stale, never used or in grace at the start of each month.

    The series ends with the month of the run. A service is revived if it is active and was stale a month earlier.
    """
    tables = Tables(spark, source)
    run_month = month_of(policy.as_of)
    month_starts = F.array(
        *(F.add_months(run_month, -offset) for offset in range(months))
    )
    periods_df = period_lists(
        logins_before(tables.logins, start_of_day(run_month)), policy.inactive_days
    )
    month_start = start_of_day("month_start")
    prev_month_start = start_of_day(F.add_months("month_start", -1))
    status = F.coalesce(
        reason_from_periods(month_start, policy),
        F.when(has_period_before(month_start), ACTIVE).otherwise(IN_GRACE),
    )
    was_stale = (F.col("created_at") < prev_month_start) & (
        reason_from_periods(prev_month_start, policy) == STALE
    )
    services_df = (
        attach_activity(scoped_entities(spark, tables, policy), periods_df, "left")
        .withColumn("month_start", F.explode(month_starts))
        .filter(F.col("created_at") < month_start)
        .select("month_start", status.alias("standing"), was_stale.alias("was_stale"))
    )
    calendar_df = spark.range(1).select(F.explode(month_starts).alias("month_start"))
    statuses = (ACTIVE, STALE, NEVER_USED, IN_GRACE)
    return (
        services_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            *(
                F.count_if(F.col("standing") == name).alias(f"{name}_count")
                for name in statuses
            ),
            F.count_if((F.col("standing") == ACTIVE) & F.col("was_stale")).alias(
                "revived_count"
            ),
        )
    )


def registration_cohorts(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    months: int = 36,
) -> DataFrame:
    """Compute the monthly share of active services per registration cohort, over the last ``months`` full months."""
    tables = Tables(spark, source)
    start = start_of_day(F.add_months(month_of(policy.as_of), -months))
    end = start_of_day(month_of(policy.as_of))
    members_df = (
        scoped_entities(spark, tables, policy)
        .filter(within("created_at", start, end))
        .withColumn("cohort_month", month_of("created_at"))
    )
    login_months_df = logins_within(tables.logins, start, end).select(
        "entity_name", month_of("login_at").alias("month")
    )
    active_counts_df = (
        members_df.groupBy("entity_name", "cohort_month")
        .count()
        .join(login_months_df.distinct(), "entity_name")
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "month_offset"
            ),
        )
        .agg(F.sum("count").alias("active_count"))
    )
    offsets = F.sequence(F.lit(0), month_number(end) - month_number("cohort_month") - 1)
    return (
        members_df.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("month_offset", F.explode(offsets))
        .join(active_counts_df, ["cohort_month", "month_offset"], "left")
        .fillna({"active_count": 0})
        .withColumn("active_share", F.col("active_count") / F.col("cohort_size"))
    )


def time_to_first_login(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize the time from registration to first login by quarter and compare it with the grace period."""
    tables = Tables(spark, source)
    services_df = filter_older_than(
        scoped_entities(spark, tables, policy), "created_at", policy.as_of, 0
    )
    histogram_df = materialize(
        with_logins_between(
            services_df.select("entity_name", "created_at"),
            tables.logins,
            "created_at",
            policy.as_of,
        )
        .groupBy(
            F.trunc(day_of("created_at"), "quarter").alias("quarter_start"),
            seconds_between("created_at", "first_login_at").alias("wait"),
        )
        .count()
    )

    def count_services_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    wait_seconds = F.col("wait")
    counts_df = histogram_df.groupBy("quarter_start").agg(
        F.sum("count").alias("entity_count"),
        count_services_if(wait_seconds.isNotNull()).alias("used_count"),
        count_services_if(wait_seconds <= policy.grace_days * 86_400).alias(
            "within_grace_count"
        ),
    )
    probabilities = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    quantiles_df = exact_quantiles(
        histogram_df.filter(wait_seconds.isNotNull()),
        ["quarter_start"],
        "wait",
        "count",
        probabilities,
    )
    return counts_df.join(quantiles_df.drop("total"), "quarter_start", "left")


def busiest_test_services(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    places: int = 10,
) -> DataFrame:
    """Return each month's top in-scope services by distinct users; these probably belong in production."""
    tables = Tables(spark, source)
    logins_df = logins_before(tables.logins, policy.as_of).withColumn(
        "month_start", month_of("login_at")
    )
    agg_exprs = (
        F.count_distinct("user_id").alias("user_count"),
        F.count("*").alias("login_count"),
    )
    monthly_df = materialize(
        logins_df.groupBy("entity_name", "month_start").agg(*agg_exprs)
    )
    totals_df = monthly_df.groupBy("month_start").agg(
        F.sum("login_count").alias("all_logins")
    )
    # Spark pushes the rank limit down into each task, which avoids a full sort of each month.
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("user_count"), F.desc("login_count"), "entity_id"
    )
    return (
        attach_activity(scoped_entities(spark, tables, policy), monthly_df)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(totals_df, "month_start")
        .withColumn("login_share", F.col("login_count") / F.col("all_logins"))
        .select(
            "month_start",
            "place",
            "entity_id",
            "user_count",
            "login_count",
            "login_share",
        )
    )


def usage_trend_fit(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    weeks: int = 26,
) -> DataFrame:
    """Fit a least-squares line to each service's weekly login counts to detect declining usage.

    All series cover the same ``weeks`` weeks, so the fit needs only two sums and no rows for weeks without logins.
    """
    tables = Tables(spark, source)
    start = cutoff(policy.as_of, 7 * weeks)
    week_index = F.floor(seconds_between(start, "login_at") / (7 * 86_400))
    sums_df = (
        logins_within(tables.logins, start, policy.as_of)
        .groupBy("entity_name")
        .agg(F.count("*").alias("login_count"), F.sum(week_index).alias("week_sum"))
    )
    login_count = F.col("login_count")
    week_sum = F.col("week_sum")
    slope = (week_sum * 12 - login_count * (6 * (weeks - 1))) / (weeks * (weeks**2 - 1))
    intercept = (login_count * (4 * weeks - 2) - week_sum * 6) / (weeks * (weeks + 1))
    return (
        attach_activity(scoped_entities(spark, tables, policy), sums_df)
        .select(
            "entity_id",
            "login_count",
            F.round(slope, 6).alias("slope"),
            F.round(intercept, 6).alias("intercept"),
        )
        .withColumn("fading", F.col("slope") < 0)
    )


def logins_by_revision(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each entity's logins by the revision in effect at login time, to separate test and production use.

    A revision is valid from its ``revised_at`` until the entity's next revision. Timestamp ties are broken by
    keeping the highest revision number.
    """
    tables = Tables(spark, source)
    revisions_df = tables.revisions.filter("revised_at IS NOT NULL").select(
        "entity_id", "revised_at", "revision", "state"
    )
    deduped_df = deduplicate_by_key(
        revisions_df, ["entity_id", "revised_at"], -F.col("revision")
    )
    with_next_df = with_neighbours(
        deduped_df,
        ["entity_id"],
        "revised_at",
        hour_bucket("revised_at"),
        ["revised_at"],
    )
    intervals_df = lookup(with_next_df, tables.entities, "entity_id").select(
        *deduped_df.columns,
        "entity_name",
        F.coalesce("following.revised_at", moment(datetime.max)).alias("until"),
    )
    return (
        with_logins_between(
            intervals_df, tables.logins, "revised_at", "until", MAX_JOINED_REVISIONS
        )
        .filter("login_count > 0")
        .select(
            "entity_id",
            "revision",
            "state",
            "login_count",
            "first_login_at",
            "last_login_at",
        )
    )
