"""Crash-safe versioned tables.

Every write goes to a new ``version=NUMBER[-LABEL]`` folder and is committed only once Spark writes its
``_SUCCESS`` marker. Versions are immutable, so readers never see partial writes, and a job can read a table
while writing its next version. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallow.functions.times import month_of
from fallow.operators.keyed import restrict_to_keys
from fallow.operators.partitions import repartition_by_range
from fallow.sources.folders import OwnedFolder, is_finished, list_names
from fallow.sources.schemas import Columns, to_ddl, create_empty_df
from fallow.sources.scratch import resolve_output_folder

VERSION_PREFIX = "version="
STORED_MONTH = "stored_month"


class Version(NamedTuple):
    """A table version, created by a single write."""

    number: int
    label: str
    folder: str


class VersionFolders:
    """The numbered version folders under a table's path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def started(self) -> list[Version]:
        """Return all versions, including uncommitted ones, oldest first."""
        versions = []
        for name in list_names(self.spark, self.path, VERSION_PREFIX):
            number, _, label = name.removeprefix(VERSION_PREFIX).partition("-")
            versions.append(Version(int(number), label, f"{self.path}/{name}"))
        return sorted(versions)

    def finished(self, since: int = 0) -> list[Version]:
        """Return the committed versions numbered ``since`` or higher, oldest first."""
        candidates = (version for version in self.started() if version.number >= since)
        return [
            version for version in candidates if is_finished(self.spark, version.folder)
        ]

    def newest(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by ``label``."""
        candidates = (
            version
            for version in reversed(self.started())
            if label in (None, version.label)
        )
        return next(
            (
                version
                for version in candidates
                if is_finished(self.spark, version.folder)
            ),
            None,
        )

    def upcoming(self, label: str = "") -> Version:
        """Return the next version to write, numbered after all existing versions, committed or not."""
        number = max((version.number for version in self.started()), default=0) + 1
        suffix = f"-{label}" if label else ""
        return Version(
            number, label, f"{self.path}/{VERSION_PREFIX}{number:06d}{suffix}"
        )


class _StoredTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.columns = dict(columns)
        self.file_format = file_format
        self.versions = VersionFolders(spark, path)
        self._written: dict[str, OwnedFolder] = {}

    def _write(
        self,
        rows: DataFrame,
        version: Version,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        self._written[version.folder] = OwnedFolder(self.spark, version.folder)
        writer = rows.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            version.folder,
            self.file_format,
            "errorifexists",
            list(partition_by) or None,
        )

    def _scan(self, folders: Sequence[str], columns: Columns) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, columns)
        df = self.spark.read.load(
            list(folders),
            self.file_format,
            to_ddl(columns),
            basePath=self.versions.path,
        )
        return df.select(*columns)


class OverwriteTable(_StoredTable):
    """A table that is fully replaced by each write. Reads return the latest committed version."""

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.newest() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        latest = self.versions.newest()
        return self._scan([latest.folder] if latest else [], self.columns)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        label: str = "",
        **options: str,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back."""
        version = self.versions.upcoming(label)
        self._write(rows.select(*self.columns), version, partition_by, **options)
        return self._scan([version.folder], self.columns)

    def retire(self) -> list[str]:
        """Delete the superseded versions written by this instance and return the remaining superseded folders.

        The returned folders belong to earlier runs. No job reads them again, but cleanup is left to their owner.
        """
        latest = self.versions.newest()
        superseded = [
            version.folder
            for version in self.versions.started()
            if latest and version < latest
        ]
        for folder in superseded:
            if folder in self._written:
                self._written[folder].remove()
        return [folder for folder in superseded if folder not in self._written]


def publish(
    rows: DataFrame, out_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a job's result to the table ``out_dir/name``, replacing its contents, and read it back."""
    spark = rows.sparkSession
    table = OverwriteTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/{name}", dict(rows.dtypes)
    )
    return table.replace(rows, partition_by)


def is_published(spark: SparkSession, out_dir: str, name: str) -> bool:
    """Return whether :func:`publish` has committed a table under this name."""
    return VersionFolders(spark, f"{out_dir}/{name}").newest() is not None


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read the latest table version that :func:`publish` committed under this name."""
    latest = VersionFolders(spark, f"{out_dir}/{name}").newest()
    if latest is None:
        raise FileNotFoundError(f"{out_dir}/{name} holds no finished table")
    return spark.read.parquet(latest.folder)


class BatchedTable(_StoredTable):
    """A table written in batches. The batch ID is in the folder name, so it commits atomically with the data."""

    def has(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return self.versions.newest(self._label(batch_id)) is not None

    @staticmethod
    def _label(batch_id: int | str) -> str:
        if not str(batch_id).replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a batch id may hold only letters, digits, '-' and '_', not {batch_id!r}"
            )
        return f"batch-{batch_id}"


class PartitionedTable(BatchedTable):
    """A table with dynamic partition overwrite on its first partition column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_by: Sequence[str],
    ) -> None:
        super().__init__(spark, path, columns)
        self.partition_by = list(partition_by)

    def replace_partitions(
        self, rows: DataFrame, batch_id: int | str | None = None, laid_out: bool = False
    ) -> None:
        """Replace the partitions in ``rows``, splitting large ones across tasks to produce evenly sized files.

        Set ``laid_out`` to skip the shuffle if ``rows`` is already evenly range-partitioned by the partition columns.
        """
        rows = rows.select(*self.columns)
        balanced_df = rows if laid_out else rows.hint("rebalance", *self.partition_by)
        label = "" if batch_id is None else self._label(batch_id)
        self._write(balanced_df, self.versions.upcoming(label), self.partition_by)

    def read(self) -> DataFrame:
        """Read the latest committed version of each partition."""
        latest_partition_paths = {
            name: f"{version.folder}/{name}"
            for version in self.versions.finished()
            for name in list_names(
                self.spark, version.folder, f"{self.partition_by[0]}="
            )
        }
        return self._scan(list(latest_partition_paths.values()), self.columns)


class AppendTable(BatchedTable):
    """An append-only table with idempotent batch writes."""

    def append(self, batch_id: int | str, rows: DataFrame) -> None:
        """Append ``rows`` unless the batch is already committed."""
        if not self.has(batch_id):
            self._write(
                rows.select(*self.columns),
                self.versions.upcoming(self._label(batch_id)),
            )

    def read(self, batch_id: int | str | None = None) -> DataFrame:
        """Read all rows, or only those of the given batch."""
        versions = self.versions.finished()
        if batch_id is not None:
            versions = [
                version
                for version in versions
                if version.label == self._label(batch_id)
            ]
        return self._scan([version.folder for version in versions], self.columns)


def get_distinct_months(rows: DataFrame, column: str) -> list[date]:
    """Return the first day of each distinct month in a time column, ignoring nulls."""
    return [
        month
        for (month,) in rows.filter(F.isnotnull(column))
        .select(month_of(column))
        .distinct()
        .collect()
    ]


class MonthlyTable(AppendTable):
    """An append-only table partitioned by the month of a time column, to allow partition pruning."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns, time_column: str
    ) -> None:
        super().__init__(spark, path, columns)
        self.time_column = time_column

    def append(self, batch_id: int | str, rows: DataFrame) -> None:
        """Append ``rows`` unless the batch is already committed."""
        if not self.has(batch_id):
            with_month_df = rows.select(
                *self.columns, month_of(self.time_column).alias(STORED_MONTH)
            )
            version = self.versions.upcoming(self._label(batch_id))
            self._write(
                with_month_df.hint("rebalance", STORED_MONTH), version, [STORED_MONTH]
            )

    def read_months(self, predicate: Callable[[Column], Column]) -> DataFrame:
        """Read the month partitions whose first day satisfies ``predicate``."""
        folders = [version.folder for version in self.versions.finished()]
        df = self._scan(folders, {**self.columns, STORED_MONTH: "date"})
        return df.filter(predicate(F.col(STORED_MONTH))).drop(STORED_MONTH)

    def append_new(
        self,
        batch_id: int | str,
        rows: DataFrame,
        key: Sequence[str],
        one_each: bool = False,
    ) -> None:
        """Append the rows whose key is not yet in the table, deduplicating them by key if ``one_each`` is set.

        The key must include the time column and is compared null-safely. A single shuffle excludes existing keys,
        deduplicates and partitions by month. ``rows`` is read three times, so materialize it first if it is expensive.
        """
        if self.has(batch_id):
            return
        month = month_of(self.time_column)
        month_counts = dict(rows.groupBy(month).count().collect())
        existing_df = self.read_months(
            lambda month_col: month_col.isin([*filter(None, month_counts)])
        ).select(*key)
        incoming_df = rows.select(*self.columns, F.lit(True).alias("_offered"))
        combined_df = incoming_df.unionByName(
            existing_df, allowMissingColumns=True
        ).withColumn(STORED_MONTH, month)
        existing_first_window = Window.partitionBy(STORED_MONTH, *key).orderBy(
            F.asc_nulls_first("_offered")
        )
        new_df = (
            repartition_by_range(
                combined_df,
                [STORED_MONTH, *key],
                sum(month_counts.values()) + existing_df.count(),
            )
            .withColumn(
                "_place",
                (F.row_number() if one_each else F.rank()).over(existing_first_window),
            )
            .filter("_offered AND _place = 1")
            .select(*self.columns, STORED_MONTH)
        )
        self._write(
            new_df, self.versions.upcoming(self._label(batch_id)), [STORED_MONTH]
        )


class UpsertTable(BatchedTable):
    """A keyed, merge-on-read table in which each batch writes only its changed rows.

    Reads take the latest change for each key. After ``compact_every`` batches, the table is compacted
    into a full snapshot, which bounds the number of versions a read has to scan.
    """

    _FULL = "full"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        super().__init__(spark, path, columns)
        self.key = list(key)
        self.compact_every = compact_every

    def upsert(
        self,
        batch_id: int | str,
        rows: DataFrame,
        delete: DataFrame | None = None,
        keep: str = "true",
    ) -> None:
        """Delete the keys in ``delete``, then upsert ``rows``, unless the batch is already committed.

        ``rows`` must be unique by key. A row that fails the SQL predicate ``keep`` deletes its key instead.
        """
        if self.has(batch_id):
            return
        changes_df = rows.select(
            *self.columns, F.expr(f"({keep}) IS TRUE").alias("_live")
        )
        if delete is not None:
            tombstones_df = delete.select(*self.key, F.lit(False).alias("_live"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write_changes(changes_df, self._label(batch_id))
        if len(self._since_full()) > self.compact_every:
            self._write_changes(
                self.read().withColumn("_live", F.lit(True)), self._FULL
            )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows that match ``keys_df`` on a subset of the key columns."""
        changes_df = self._changes()
        if keys_df is not None:
            changes_df = restrict_to_keys(changes_df, keys_df, keys_df.columns)
        return self._merged(changes_df)

    def _changes(self) -> DataFrame:
        folders = [version.folder for version in self._since_full()]
        return self._scan(
            folders, {**self.columns, "_live": "boolean", "_order": "bigint"}
        )

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in (*self.columns, "_live") if name not in self.key
        ]
        merged_df = changes_df.groupBy(*self.key).agg(
            *(self._current(name).alias(name) for name in value_columns)
        )
        return merged_df.filter("_live").select(*self.columns)

    def _current(self, column: str) -> Column:
        return F.max_by(column, "_order")

    def _write_changes(self, changes_df: DataFrame, label: str) -> None:
        version = self.versions.upcoming(label)
        # Within a batch, a delete is ordered before an insert of the same key.
        self._write(
            changes_df.selectExpr(
                "*", f"{2 * version.number}L + CAST(_live AS INT) AS _order"
            ),
            version,
        )

    def _since_full(self) -> list[Version]:
        latest_snapshot = self.versions.newest(self._FULL)
        return self.versions.finished(
            since=latest_snapshot.number if latest_snapshot else 0
        )


class AggregateTable(UpsertTable):
    """A keyed table that merges each batch with the stored values using aggregates such as sum or min.

    Aggregation happens on read or during compaction, so writing a batch does not otherwise read existing data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        aggregations: Mapping[str, Callable[[str], Column]],
    ) -> None:
        super().__init__(
            spark, path, columns, [name for name in columns if name not in aggregations]
        )
        self._combine = aggregations

    def read_by_day(self, date_col: str) -> DataFrame:
        """Read the table, shuffling only dates that are null or span multiple writes. ``date_col`` is a key column."""
        df = self._changes().filter("_live")
        dates_df = (
            df.groupBy(date_col)
            .agg((F.min("_order") < F.max("_order")).alias("_shared"))
            .filter("_shared")
        )
        needs_merge = F.col(date_col).isNull() | F.col(date_col).isin(
            [row[date_col] for row in dates_df.dropna().collect()]
        )
        return (
            df.filter(~needs_merge)
            .select(*self.columns)
            .unionByName(self._merged(df.filter(needs_merge)))
        )

    def _current(self, column: str) -> Column:
        return self._combine.get(column, super()._current)(column)
