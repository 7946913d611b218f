"""Streaming jobs that maintain last logins, expiry candidates and login alerts for warned services."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fallow.functions.rules import REMOVABLE, unused_reason
from fallow.functions.times import day_of
from fallow.operators.activity import (
    attach_activity,
    last_activity,
    logins_within,
    logins_in_scope,
)
from fallow.plans.candidates import warnable_entities
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.scratch import materialize
from fallow.sources.storage import MonthlyTable, OverwriteTable, UpsertTable
from fallow.sources.tables import Source, Tables
from fallow.streaming.job import StreamJob, build_foreach_batch_sink

LAST_LOGINS_SCHEMA = {"entity_name": "string", "last_login_at": "timestamp_ntz"}
MONITORED_ENTITIES_SCHEMA = {
    "entity_id": "bigint",
    "entity_name": "string",
    "created_at": "timestamp_ntz",
}
CANDIDATES_SCHEMA = {
    "entity_id": "bigint",
    "last_login_at": "timestamp_ntz",
    "reason": "string",
}
ALERTS_SCHEMA = {
    "entity_id": "bigint",
    "login_date": "date",
    "status": "string",
    "advice": "string",
}


class LastActivityJob(StreamJob):
    """Track the last login per entity name. There is no watermark, so late rows are kept and state never expires."""

    name = "last_activity"

    def __init__(self, spark: SparkSession, out_dir: str | None) -> None:
        super().__init__(spark, out_dir)
        self._table = UpsertTable(
            spark, f"{self.folder}/table", LAST_LOGINS_SCHEMA, ["entity_name"]
        )

    def writers(self, logins: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return a sink that upserts the last login of each entity name in a micro-batch."""
        return {
            "table": build_foreach_batch_sink(
                last_activity(logins), self._table, self._table.upsert
            )
        }

    def result(self) -> DataFrame:
        """Return ``entity_name, last_login_at``."""
        return self._table.read()


class CandidatesJob(StreamJob):
    """Maintain the expiry candidates for a fixed run time, based on the logins processed so far.

    The registry is snapshotted when the job is first initialized and, like the run time, stays fixed afterwards.
    """

    name = "expiry_candidates"

    def __init__(
        self, spark: SparkSession, source: Source, policy: Policy, out_dir: str | None
    ) -> None:
        super().__init__(spark, out_dir, policy.as_of)
        self._policy = policy
        self._table = UpsertTable(
            spark, f"{self.folder}/table", CANDIDATES_SCHEMA, ["entity_id"]
        )
        monitored_table = OverwriteTable(
            spark, f"{self.folder}/watched", MONITORED_ENTITIES_SCHEMA
        )
        if not monitored_table.exists():
            monitored_table.replace(warnable_entities(spark, source, policy))
        self._watched = monitored_table.read()
        self._assess(
            "opening",
            self._watched.withColumn(
                "last_login_at", F.lit(None).cast("timestamp_ntz")
            ),
        )

    def writers(self, logins: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return a sink that re-evaluates the services whose entity names appear in each micro-batch."""
        return {
            "table": build_foreach_batch_sink(
                last_activity(logins_in_scope(logins, self._policy)),
                self._table,
                self._store,
            )
        }

    def _store(self, batch_id: int, updated_activity: DataFrame) -> None:
        self._assess(batch_id, attach_activity(self._watched, updated_activity))

    def _assess(self, batch_id: int | str, services: DataFrame) -> None:
        classified_services = services.withColumn("reason", unused_reason(self._policy))
        self._table.upsert(batch_id, classified_services, keep="reason IS NOT NULL")

    def result(self) -> DataFrame:
        """Return ``entity_id, last_login_at, reason``."""
        return self._table.read()


class WarnedLoginsJob(StreamJob):
    """Emit one alert per ledger entry for each day on which its service had a login.

    Logins are included from ``policy.active_since`` up to ``until`` (exclusive, unbounded by default).
    The ledger is read once, when the job is initialized.
    """

    name = "warned_logins"

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        policy: Policy,
        out_dir: str | None,
        until: datetime = datetime.max,
    ) -> None:
        super().__init__(spark, out_dir)
        tables = Tables(spark, source)
        advice = (
            F.when(F.col("status") == REMOVABLE, "stop_removal")
            .otherwise("release")
            .alias("advice")
        )
        warned_entities = tables.ledger.join(tables.entities, "entity_id")
        self._span = (policy.active_since, until)
        self._listed = materialize(
            warned_entities.select("entity_id", "entity_name", "status", advice)
        )
        self._alerts = MonthlyTable(
            spark, f"{self.folder}/table", ALERTS_SCHEMA, "login_date"
        )

    def writers(self, logins: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return a sink that appends alerts that are not already stored."""
        login_dates = logins_within(logins, *self._span).select(
            "entity_name", day_of("login_at").alias("login_date")
        )
        return {
            "table": build_foreach_batch_sink(login_dates, self._alerts, self._store)
        }

    def _store(self, batch_id: int, login_dates: DataFrame) -> None:
        alerts = materialize(attach_activity(self._listed, login_dates.distinct()))
        self._alerts.append_new(batch_id, alerts, ["entity_id", "login_date"])

    def result(self) -> DataFrame:
        """Return ``entity_id, login_date, status, advice``."""
        return self._alerts.read()


def stream_last_activity(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Stream the login log into a stored table of the last login per entity name."""
    return LastActivityJob(spark, out_dir).backfill(Tables(spark, source))


def stream_expiry_candidates(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the login log into a stored table of expiry candidates, removing services found to be active."""
    tables = Tables(spark, source)
    return CandidatesJob(spark, tables, policy, out_dir).backfill(tables)


def stream_warned_logins(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the login log into alerts for pending or removable services that are still in use."""
    tables = Tables(spark, source)
    return WarnedLoginsJob(spark, tables, policy, out_dir, until=policy.as_of).backfill(
        tables
    )
