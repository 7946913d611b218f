"""Read the input tables from a relational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The column used to range-partition each table for parallel reads.
JDBC_PARTITION_COLUMNS = {
    "entities": "entity_id",
    "revisions": "entity_id",
    "entity_attributes": "entity_id",
    "logins": "login_at",
    "warning_ledger": "entity_id",
    "state_files": "file_id",
    "sent_notices": "message_id",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and name mappings for the input tables.

    Attributes:
        url: JDBC URL. The matching driver JAR must be on Spark's classpath.
        user: Username, if the database requires authentication.
        password: Password for ``user``.
        tables: Mapping of logical to source table names, such as ``{"logins": "audit.login_log"}``. Tables
            may be in different schemas. Unmapped tables keep their names.
        columns: Per-table mapping of logical to source column names, where they differ.
        connections: Number of partitions read in parallel per table. Index the :data:`JDBC_PARTITION_COLUMNS`
            to avoid a full table scan for each partition.
        options: Additional options for Spark's JDBC reader.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table and rename its columns to this library's logical names.

        Column pruning and predicates on IDs and timestamps are pushed down. String columns are wrapped in a no-op
        concat to prevent predicate pushdown, because the database may ignore case or trailing spaces.
        """
        table = self.tables.get(name, name)
        predicates = self._slices(spark, name)
        df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )
        df = df.withColumns(
            {
                column: F.concat(column, F.lit(""))
                for column, dtype in df.dtypes
                if dtype == "string"
            }
        )
        return df.withColumnsRenamed(
            {source: target for target, source in self.columns.get(name, {}).items()}
        )

    def _properties(self) -> dict[str, str]:
        credentials = {
            key: value
            for key, value in (("user", self.user), ("password", self.password))
            if value is not None
        }
        return {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **credentials,
            **self.options,
        }

    def _slices(self, spark: SparkSession, name: str) -> list[str] | None:
        """Build range predicates for a parallel scan, or return None for a single-partition read.

        The min and max are queried from the database and only determine the partition boundaries. The outer
        partitions are unbounded and the first includes nulls, so no rows are dropped. Spark's built-in JDBC
        partitioning does not support TIMESTAMP_NTZ columns.
        """
        if name not in JDBC_PARTITION_COLUMNS or self.connections < 2:
            return None
        column = self.columns.get(name, {}).get(
            JDBC_PARTITION_COLUMNS[name], JDBC_PARTITION_COLUMNS[name]
        )
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.tables.get(name, name)}) bounds"
        min_value, max_value = spark.read.jdbc(
            self.url, bounds_query, properties=self._properties()
        ).first()
        if min_value is None:
            return None
        values = (
            min_value + (max_value - min_value) * i // self.connections
            for i in range(1, self.connections)
        )
        boundaries = [
            f"'{value}'" if isinstance(value, date) else str(value) for value in values
        ]
        inner_predicates = (
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        )
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]
