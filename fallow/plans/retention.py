"""Purge expired personal data from a stored login log without changing any service's classification."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.rules import holds
from fallow.functions.times import cutoff, moment
from fallow.operators.activity import activity_to_logins, logins_before
from fallow.sources.schemas import TABLE_SCHEMAS
from fallow.sources.storage import AppendTable, OverwriteTable

RETENTION_DAYS = 365
ERASED_SUMMARY_SCHEMA = {
    "entity_name": "string",
    "rows_erased": "bigint",
    "last_login_at": "timestamp_ntz",
}


class RetainedLog:
    """A stored copy of the login log that replaces expired rows with a row count and last login per entity name.

    Each summary batch is keyed by its source log version, and the next log version excludes the summarized
    rows. A failure between the two writes therefore neither loses nor double-counts rows.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._log = OverwriteTable(spark, f"{store_dir}/log", TABLE_SCHEMAS["logins"])
        self._summary = AppendTable(
            spark, f"{store_dir}/summary", ERASED_SUMMARY_SCHEMA
        )

    def load_once(self, logins: DataFrame) -> None:
        """Store a copy of the log if none exists, filling missing columns with nulls."""
        if not self._log.exists():
            self._log.replace(
                self._log.read().unionByName(logins, allowMissingColumns=True)
            )

    def sum_up(self, as_of: datetime, retention_days: int = RETENTION_DAYS) -> None:
        """Aggregate rows past the retention period at ``as_of`` into the summary. :meth:`erase` calls this first."""
        self._drop_summed_up()
        expired = logins_before(self._log.read(), cutoff(as_of, retention_days))
        if not expired.isEmpty():
            aggregates = (
                F.count("*").alias("rows_erased"),
                F.max("login_at").alias("last_login_at"),
            )
            self._summary.append(
                self._log.versions.newest().number,
                expired.groupBy("entity_name").agg(*aggregates),
            )

    def erase(self, as_of: datetime, retention_days: int = RETENTION_DAYS) -> list[str]:
        """Erase rows past the retention period at ``as_of``, keeping those with a null ``login_at``.

        Returns the directories from earlier runs that still contain erased rows. The caller must delete them to
        complete the erasure.
        """
        self.sum_up(as_of, retention_days)
        self._drop_summed_up()
        return self._log.retire()

    def _drop_summed_up(self) -> None:
        version = self._log.versions.newest()
        if version and self._summary.has(version.number):
            [high_watermark] = (
                self._summary.read(version.number).agg(F.max("last_login_at")).first()
            )
            self._log.replace(
                self._log.read().filter(
                    ~holds(F.col("login_at") <= moment(high_watermark))
                )
            )

    def logins(self) -> DataFrame:
        """Return retained rows plus each name's last erased login, yielding the same run decisions as the full log."""
        if not self._log.exists():
            raise FileNotFoundError(
                f"{self._log.versions.path} holds no log, so every service would look unused"
            )
        return self._log.read().unionByName(
            activity_to_logins(self._summary.read()), allowMissingColumns=True
        )

    def sizes(self) -> DataFrame:
        """Return ``rows_kept``, ``rows_erased``, and ``last_login_at`` per ``entity_name`` from the stored tables."""
        retained = self._log.read().selectExpr(
            "entity_name", "1 AS rows_kept", "login_at AS last_login_at"
        )
        counts = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("rows_kept", "rows_erased")
        )
        combined = retained.unionByName(self._summary.read(), allowMissingColumns=True)
        return combined.groupBy("entity_name").agg(
            *counts, F.max("last_login_at").alias("last_login_at")
        )
