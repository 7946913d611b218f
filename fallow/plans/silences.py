"""Reports on the gaps between logins, used to evaluate the idle threshold."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallow.functions.times import day_of, days_between
from fallow.operators.activity import (
    activity_summary,
    attach_activity,
    logins_before,
    count_entities_by_name,
    recent_logins,
    usage_periods,
)
from fallow.operators.gaps import login_gaps
from fallow.operators.ordered import exact_quantiles
from fallow.operators.registry import filter_accepted_by_type, current_revisions
from fallow.plans.candidates import scoped_entities
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.scratch import materialize
from fallow.sources.tables import Source, Tables

# Logins are considered scheduled when there are enough visits and enough gaps within tolerance of the median gap.
TIMER_MIN_VISITS = 8
TIMER_MIN_REGULAR_RATIO = Fraction(4, 5)
TIMER_TOLERANCE_SECONDS = 60


def idle_gaps(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return gaps over the idle threshold, where the rule would have flagged a service that was later used again."""
    tables = Tables(spark, source)
    period_window = Window.partitionBy("entity_name").orderBy("period_start")
    gaps = (
        usage_periods(logins_before(tables.logins, policy.as_of), policy.inactive_days)
        .withColumns(
            {
                "idle_from": F.col("period_end"),
                "back_at": F.lead("period_start").over(period_window),
            }
        )
        .filter("back_at IS NOT NULL")
    )
    return attach_activity(scoped_entities(spark, tables, policy), gaps).select(
        "entity_id",
        "idle_from",
        "back_at",
        days_between("idle_from", "back_at").cast("int").alias("idle_days"),
    )


def keep_alive_services(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return services that count as active only because a single account logs in at regular intervals."""
    tables = Tables(spark, source)
    logins = recent_logins(tables.logins, policy)
    activity = activity_summary(
        logins,
        F.min("user_id").alias("sole_user"),
        F.max("user_id").alias("highest_user"),
    )
    single_user_activity = activity.filter(
        f"sole_user = highest_user AND login_count >= {TIMER_MIN_VISITS}"
    )
    group_keys = ["entity_name", "sole_user"]
    gap, count = F.col("gap_seconds"), F.col("count")
    histogram = (
        login_gaps(logins, single_user_activity, group_keys)
        .groupBy(*group_keys, gap)
        .count()
    )

    # An entity name's gaps sum to at most the idle threshold, so each partition has only a few thousand gap lengths.
    name_window = Window.partitionBy("entity_name")
    is_at_or_above_median = F.sum(count).over(name_window.orderBy(gap)) * 2 >= F.sum(
        count
    ).over(name_window)
    is_regular = F.abs(gap - F.col("median_gap_seconds")) <= TIMER_TOLERANCE_SECONDS
    visit_count = F.col("visit_count")
    min_ratio = TIMER_MIN_REGULAR_RATIO
    scheduled_activity = (
        histogram.withColumn("upper_half", F.when(is_at_or_above_median, gap))
        .withColumn("median_gap_seconds", F.min("upper_half").over(name_window))
        .groupBy(*group_keys, "median_gap_seconds")
        .agg(
            (F.sum(count) + 1).alias("visit_count"),
            F.sum(F.when(is_regular, count)).alias("regular_gaps"),
        )
        .filter(visit_count >= TIMER_MIN_VISITS)
        .filter(
            F.col("regular_gaps") * min_ratio.denominator
            >= (visit_count - 1) * min_ratio.numerator
        )
    )
    return attach_activity(
        scoped_entities(spark, tables, policy), scheduled_activity
    ).selectExpr(
        "entity_id",
        "sole_user AS user_id",
        "visit_count",
        "median_gap_seconds",
        "regular_gaps",
    )


def approx_login_gap_quantiles(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    per_mille: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute login gap quantiles per state, for test and production services.

    Gaps are aggregated into a histogram with one-second buckets. Its size depends on the log's time span rather
    than its row count, so the only approximation is the rounding to whole seconds.
    """
    tables = Tables(spark, source)
    services = filter_accepted_by_type(
        current_revisions(tables.entities, tables.revisions), policy.entity_type
    )
    logins = logins_before(tables.logins, policy.as_of)
    activity = count_entities_by_name(services, "state").join(
        activity_summary(logins), "entity_name"
    )
    histogram = materialize(
        login_gaps(logins, activity, ["name_id", "state", "holders"])
        .groupBy("state", "gap_seconds")
        .agg(F.sum("holders").alias("gaps"))
    )
    probabilities = {str(level): Fraction(level, 1000) for level in per_mille}
    return (
        exact_quantiles(histogram, ["state"], "gap_seconds", "gaps", probabilities)
        .unpivot(["state", "total"], list(probabilities), "level", "gap_seconds")
        .selectExpr(
            "state",
            "CAST(level AS INT) AS per_mille",
            "total AS gap_count",
            "gap_seconds",
        )
    )


def return_survival_curve(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the probability that a service is still idle after a number of days.

    Every active day starts an idle interval. Intervals still open on the run date are right-censored: they count
    as at risk for their observed duration, but not as a return event.
    """
    tables = Tables(spark, source)
    # collect_set holds at most one entry per calendar day for each entity name, regardless of login volume.
    idle_intervals = (
        logins_before(tables.logins, policy.as_of)
        .groupBy("entity_name")
        .agg(F.sort_array(F.collect_set(day_of("login_at"))).alias("days"))
        .join(
            count_entities_by_name(scoped_entities(spark, tables, policy)),
            "entity_name",
        )
        .select("holders", "days", F.posexplode("days").alias("place", "day"))
        .withColumn("back_on", F.get("days", F.col("place") + 1))
    )
    histogram = idle_intervals.groupBy(
        F.datediff(F.coalesce("back_on", F.lit(policy.run_date)), "day").alias(
            "idle_days"
        )
    ).agg(
        F.sum("holders").alias("spells"),
        F.sum(F.when(F.col("back_on").isNotNull(), F.col("holders"))).alias(
            "return_count"
        ),
    )
    # Unpartitioned windows are safe here: there is one row per duration, so at most one per day the log covers.
    return (
        histogram.withColumn(
            "at_risk", F.sum("spells").over(Window.orderBy(F.desc("idle_days")))
        )
        .filter("return_count > 0")
        .withColumn(
            "still_idle",
            F.product(F.expr("1 - return_count / at_risk")).over(
                Window.orderBy("idle_days")
            ),
        )
        .select("idle_days", "at_risk", "return_count", "still_idle")
    )
