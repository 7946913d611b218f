"""Login log maintenance: compaction, daily health checks, and an aggregated activity table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.times import day_of, just_before, start_of_day, moment, plus_days
from fallow.operators.activity import (
    activity_summary,
    activity_to_logins,
    valid_logins,
    logins_within,
)
from fallow.operators.partitions import repartition_by_range
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.schemas import TABLE_SCHEMAS
from fallow.sources.scratch import resolve_output_folder
from fallow.sources.storage import PartitionedTable, AggregateTable
from fallow.sources.tables import Source, scan_table

# Rows that match on these columns are duplicate deliveries of the same login.
LOGIN_DEDUP_KEY = ["entity_name", "login_at", "idp_name", "user_id"]

CLEAN = "clean"
QUARANTINE = "quarantine"
COMPACTED_LOG_SCHEMA = {
    **TABLE_SCHEMAS["logins"],
    "deliveries": "bigint",
    "reject_reason": "string",
    "login_month": "string",
    "shelf": "string",
}

ACTIVITY_SCHEMA = {
    "entity_name": "string",
    "first_login_at": "timestamp_ntz",
    "last_login_at": "timestamp_ntz",
    "login_count": "bigint",
}

THREE_YEARS_IN_DAYS = 1096
BASELINE_WEEKS = 4
LOW_VOLUME_RATIO = 0.25


class ActivityTable:
    """Stores the first login, last login and login count per entity name, so runs can avoid a full log scan."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        aggregations = {
            "first_login_at": F.min,
            "last_login_at": F.max,
            "login_count": F.sum,
        }
        self._table = AggregateTable(spark, path, ACTIVITY_SCHEMA, aggregations)

    def merge(self, batch_id: int | str, logins: DataFrame) -> None:
        """Aggregate and upsert a batch of logins. Idempotent per ``batch_id``; batches may arrive in any order."""
        self._table.upsert(batch_id, activity_summary(valid_logins(logins)))

    def read(self) -> DataFrame:
        """Return one row per entity name."""
        return self._table.read()

    def logins(self, policy: Policy) -> DataFrame:
        """Return each name's last login as a log row, for a run under this policy.

        With ``policy.cut_log``, a run needs the last login before the run time, which is lost once a later login
        is merged. Such timestamps are capped to just before the run time, so the service is never warned.
        """
        last_logins = activity_to_logins(self.read())
        if policy.cut_log:
            return last_logins.withColumn(
                "login_at", F.least("login_at", just_before(policy.as_of))
            )
        return last_logins


def compacted_log(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the :func:`login_log_compaction` output table, partitioned by month and clean/quarantine status."""
    return PartitionedTable(
        spark,
        f"{out_dir}/compacted_log",
        COMPACTED_LOG_SCHEMA,
        ["login_month", "shelf"],
    )


def _reject_reason(policy: Policy) -> Column:
    return (
        F.when(F.expr("entity_name IS NULL OR entity_name = ''"), "no_name")
        .when(F.col("login_at").isNull(), "no_time")
        .when(F.col("login_at") >= moment(policy.as_of), "future_time")
    )


def _deduplicate_and_partition(logins: DataFrame) -> DataFrame:
    """Assign logins to the clean or quarantine partition and deduplicate the clean rows.

    The input must include ``reject_reason`` and ``deliveries``. A single shuffle both co-locates duplicates and
    range-partitions the rows by ``login_month`` and ``shelf``.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    range_keys = ["login_month", "shelf", *LOGIN_DEDUP_KEY]
    delivery_aggs = (
        F.min("received_at").alias("received_at"),
        F.sum("deliveries").alias("deliveries"),
    )
    return (
        repartition_by_range(
            logins.withColumn(
                "shelf", F.when(is_rejected, QUARANTINE).otherwise(CLEAN)
            ),
            range_keys,
            logins.count(),
        )
        .withColumn("_kept_apart", F.when(is_rejected, F.monotonically_increasing_id()))
        .groupBy(*range_keys, "reject_reason", "_kept_apart")
        .agg(*delivery_aggs)
        .drop("_kept_apart")
    )


def login_log_compaction(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Write the deduplicated log by month, quarantine invalid rows, and return monthly reconciliation counts.

    By default, only the months present in the input are overwritten, including both clean and quarantine
    partitions. With a ``batch_id``, the input is merged idempotently into those months for incremental loads.
    """
    month = F.coalesce(
        F.substring(day_of("login_at").cast("string"), 1, 7), F.lit("none")
    )
    derived_cols = {
        "reject_reason": _reject_reason(policy),
        "deliveries": F.lit(1).cast("bigint"),
        "login_month": month,
    }
    logins = scan_table(spark, source, "logins").withColumns(derived_cols)
    table = compacted_log(spark, resolve_output_folder(spark, out_dir))
    if batch_id is None:
        table.replace_partitions(_deduplicate_and_partition(logins), laid_out=True)
    elif not table.has(batch_id):
        affected_months = [
            row.login_month for row in logins.select("login_month").distinct().collect()
        ]
        existing = (
            table.read()
            .filter(F.col("login_month").isin(affected_months))
            .drop("shelf")
        )
        table.replace_partitions(
            _deduplicate_and_partition(logins.unionByName(existing)),
            batch_id,
            laid_out=True,
        )

    is_clean = F.col("shelf") == CLEAN
    by_month = table.read().groupBy("login_month")
    return by_month.agg(
        F.count_if(is_clean).alias("kept_rows"),
        F.sum(F.when(is_clean, F.col("deliveries") - 1).otherwise(0)).alias(
            "duplicate_rows"
        ),
        F.count_if(~is_clean).alias("rejected_rows"),
        F.count_distinct(F.when(is_clean, F.col("entity_name"))).alias("name_count"),
    )


def login_log_health(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    history_days: int = THREE_YEARS_IN_DAYS,
) -> DataFrame:
    """Report daily log volume and late arrivals before the run, since an outage makes active services look idle.

    A day is ``suspect`` if its row count is below 25% of the mean for the same weekday over the previous four
    weeks. A row is late if it was received more than 24 hours after the login.
    """
    first_day = policy.run_date - timedelta(days=history_days)
    start = F.lit(first_day - timedelta(weeks=BASELINE_WEEKS))
    end = F.lit(policy.run_date)
    logins = logins_within(
        scan_table(spark, source, "logins"), start_of_day(start), start_of_day(end)
    )
    daily_counts = logins.groupBy(day_of("login_at").alias("day")).agg(
        F.count("*").alias("login_count"),
        F.count_distinct("entity_name").alias("name_count"),
        F.count_if(F.col("received_at") > plus_days("login_at", 1)).alias("late_count"),
    )
    # Explode so each day's counts also feed the baseline for the same weekday in the following weeks.
    exploded = daily_counts.withColumn(
        "weeks_on", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
    )
    exploded = exploded.withColumn("log_date", F.date_add("day", F.col("weeks_on") * 7))
    calendar = spark.range(history_days).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("log_date")
    )

    def sum_if(column: str, condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col(column)).otherwise(0))

    return (
        calendar.unionByName(exploded, allowMissingColumns=True)
        .filter((F.col("log_date") >= F.lit(first_day)) & (F.col("log_date") < end))
        .groupBy("log_date")
        .agg(
            *(
                sum_if(name, "weeks_on = 0").alias(name)
                for name in ("login_count", "name_count", "late_count")
            ),
            (sum_if("login_count", "weeks_on > 0") / BASELINE_WEEKS).alias(
                "usual_count"
            ),
        )
        .withColumn(
            "suspect", F.col("login_count") < F.col("usual_count") * LOW_VOLUME_RATIO
        )
    )
