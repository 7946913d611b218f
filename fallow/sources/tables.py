"""Uniform access to a job's input tables across source types."""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from fallow.sources.database import Database
from fallow.sources.folders import exists
from fallow.sources.schemas import SchemaError, conform_to_schema
from fallow.sources.storage import VersionFolders


def get_parquet_path(folder: str, name: str) -> str:
    """Return the Parquet path of a table in a source folder."""
    return f"{folder}/{name}.parquet"


class Tables:
    """The input tables of one source. Each is loaded and validated once, on first access.

    A source is a folder containing ``NAME.parquet``, a folder of snapshots (the latest completed one is
    used), a :class:`Database`, a mapping of table names to DataFrames, or another :class:`Tables` instance.
    """

    def __init__(self, spark: SparkSession, source: "Source") -> None:
        if isinstance(source, str | PathLike):
            snapshot = VersionFolders(spark, source).newest()
            source = snapshot.folder if snapshot else str(source)
        self.spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        if name in self._opened:
            return True
        if isinstance(self._source, Database):
            return name in self._source.tables
        if isinstance(self._source, str):
            return exists(self.spark, get_parquet_path(self._source, name))
        return name in self._source

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        source = self._source
        if isinstance(source, Tables):
            return source[name]
        if isinstance(source, Database):
            return conform_to_schema(source.read(self.spark, name), name)
        if name not in self:
            raise SchemaError(f"the source has no table {name}")
        if isinstance(source, str):
            return conform_to_schema(
                self.spark.read.parquet(get_parquet_path(source, name)), name
            )
        return conform_to_schema(source[name], name)

    def optional(self, name: str) -> DataFrame | None:
        """Return the table, or None if it is missing. A database only exposes the tables listed in its settings."""
        return self[name] if name in self else None

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        tables = Tables(self.spark, self)
        tables._opened = {
            name: conform_to_schema(df, name) for name, df in overrides.items()
        }
        return tables

    @property
    def entities(self) -> DataFrame:
        """One row per registered service or identity provider."""
        return self["entities"]

    @property
    def revisions(self) -> DataFrame:
        """One row per entity and revision."""
        return self["revisions"]

    @property
    def attributes(self) -> DataFrame:
        """Key/value attribute rows, with a full set for each revision."""
        return self["entity_attributes"]

    @property
    def logins(self) -> DataFrame:
        """The login log, which references services by ``entity_name``."""
        return self["logins"]

    @property
    def ledger(self) -> DataFrame:
        """The pending and removable entries recorded by previous runs."""
        return self["warning_ledger"]

    @property
    def sent_notices(self) -> DataFrame:
        """The log of emails sent by previous runs."""
        return self["sent_notices"]


Source = str | PathLike | Database | Mapping[str, DataFrame] | Tables


def scan_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema, raising an error if the table or a column is missing."""
    return Tables(spark, source)[name]
