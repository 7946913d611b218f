"""Streaming jobs that maintain daily login counts and usage periods."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fallow.functions.rules import holds
from fallow.functions.times import day_of, moment, plus_days
from fallow.operators.activity import logins_before, merge_spans, usage_spans
from fallow.plans.login_log import LOGIN_DEDUP_KEY
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.schemas import TABLE_SCHEMAS
from fallow.sources.scratch import materialize
from fallow.sources.storage import (
    AppendTable,
    MonthlyTable,
    AggregateTable,
    UpsertTable,
)
from fallow.sources.tables import Source, Tables
from fallow.streaming.job import StreamJob, build_foreach_batch_sink

DAILY_USAGE_SCHEMA = {
    "entity_name": "string",
    "login_date": "date",
    "login_count": "bigint",
    "last_login_at": "timestamp_ntz",
}
USAGE_PERIODS_SCHEMA = {
    "entity_name": "string",
    "period_start": "timestamp_ntz",
    "period_end": "timestamp_ntz",
    "login_count": "bigint",
    "went_idle": "boolean",
}


class DailyUsageJob(StreamJob):
    """Count deduplicated logins per entity name and day. Rows may arrive out of order.

    A row is valid if it has an entity name and was received within ``max_delay_days`` of its login; other rows
    are quarantined. Deduplication uses a table partitioned by month rather than streaming state, so a micro-batch
    of any size can spill to disk, reads only the affected partitions, and needs no watermark that could drop rows.
    """

    name = "daily_usage"
    inputs = {"logins": (*LOGIN_DEDUP_KEY, "received_at")}

    def __init__(
        self, spark: SparkSession, out_dir: str | None, max_delay_days: int = 7
    ) -> None:
        super().__init__(spark, out_dir)
        dedup_key_schema = {
            name: TABLE_SCHEMAS["logins"][name] for name in LOGIN_DEDUP_KEY
        }
        aggregations = {"login_count": F.sum, "last_login_at": F.max}
        self._max_delay_days = max_delay_days
        self._counted = MonthlyTable(
            spark, f"{self.folder}/counted", dedup_key_schema, "login_at"
        )
        self._set_aside = AppendTable(
            spark, f"{self.folder}/set_aside", TABLE_SCHEMAS["logins"]
        )
        self._table = AggregateTable(
            spark, f"{self.folder}/table", DAILY_USAGE_SCHEMA, aggregations
        )

    def writers(self, logins: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return a sink that adds each micro-batch's new logins to the daily totals and quarantines invalid rows."""
        return {"table": build_foreach_batch_sink(logins, self._table, self._store)}

    def _store(self, batch_id: int, logins: DataFrame) -> None:
        is_on_time = F.col("received_at").between(
            F.col("login_at"), plus_days("login_at", self._max_delay_days)
        )
        is_valid = holds(F.col("entity_name").isNotNull() & is_on_time)
        self._set_aside.append(batch_id, logins.filter(~is_valid))
        self._counted.append_new(
            batch_id, logins.filter(is_valid), LOGIN_DEDUP_KEY, one_each=True
        )
        logins_by_day = self._counted.read(batch_id).groupBy(
            "entity_name", day_of("login_at").alias("login_date")
        )
        totals = logins_by_day.agg(
            F.count("*").alias("login_count"), F.max("login_at").alias("last_login_at")
        )
        # Sort for compression, so each entity name is stored once per file rather than once per day.
        self._table.upsert(
            batch_id, totals.sortWithinPartitions("entity_name", "login_date")
        )

    def result(self) -> DataFrame:
        """Return ``entity_name, login_date, login_count, last_login_at``."""
        return self._table.read_by_day("login_date")

    def set_aside(self) -> DataFrame:
        """Return the quarantined login rows."""
        return self._set_aside.read()


class UsagePeriodsJob(StreamJob):
    """Sessionize logins into usage periods per entity name.

    A late-arriving login can extend a period or merge two periods, however late it is.
    """

    name = "usage_periods"

    def __init__(
        self, spark: SparkSession, policy: Policy, out_dir: str | None
    ) -> None:
        super().__init__(spark, out_dir, policy.as_of)
        self._policy = policy
        self._table = UpsertTable(
            spark,
            f"{self.folder}/table",
            USAGE_PERIODS_SCHEMA,
            ["entity_name", "period_start"],
        )

    def writers(self, logins: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return a sink that replaces the usage periods of the entity names in each micro-batch."""
        logins_before_run = logins_before(logins, self._policy.as_of).select(
            "entity_name", "login_at"
        )
        return {
            "table": build_foreach_batch_sink(
                logins_before_run, self._table, self._store
            )
        }

    def _store(self, batch_id: int, logins: DataFrame) -> None:
        new_periods = materialize(usage_spans(logins, self._policy.inactive_days))
        existing_periods = self._table.read(new_periods.select("entity_name")).drop(
            "went_idle"
        )
        merged_periods = merge_spans(
            existing_periods.unionByName(new_periods), self._policy.inactive_days
        )
        went_idle = F.col("period_end") < moment(self._policy.active_since)
        self._table.upsert(
            batch_id,
            merged_periods.withColumn("went_idle", went_idle),
            delete=existing_periods,
        )

    def result(self) -> DataFrame:
        """Return ``entity_name, period_start, period_end, login_count, went_idle``."""
        return self._table.read()


def stream_daily_usage(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Stream the login log into daily counts per entity name, quarantining rows that exceed the allowed delay."""
    return DailyUsageJob(spark, out_dir).backfill(Tables(spark, source))


def stream_usage_periods(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the login log into usage periods per entity name, flagging those followed by a gap over the idle limit."""
    return UsagePeriodsJob(spark, policy, out_dir).backfill(Tables(spark, source))
