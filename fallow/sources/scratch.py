"""Intermediate tables stored in the cluster's shared checkpoint folder, so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fallow.sources.folders import own_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(prefix="fallow-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in this application's scratch space."""
    parent = (
        _scope.get()
        or f"{get_checkpoint_root(spark)}/fallow-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block on exit.

    DataFrames created in the block must be written or consumed before it exits. Outside a scope, intermediate
    tables are retained, like Spark's own checkpoints, because DataFrames returned by jobs may still read them.
    """
    with own_folder(spark, get_checkpoint_root(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch folder for a dry run."""
    return str(out_dir) if out_dir else new_scratch_folder(spark, "output")


def _materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, so that it is computed only once.

    This truncates the lineage and gives downstream plans accurate size statistics and column pruning.
    """
    return _materialize_to_parquet(df, new_scratch_folder(df.sparkSession, "table"))


class ScratchSeries:
    """Intermediate tables with the same schema, written by a loop and readable in a single scan."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_folder(spark, "series")
        self._written = 0

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next table and read it back, like :func:`materialize`."""
        self._written += 1
        return _materialize_to_parquet(df, f"{self._folder}/{self._written}")

    def read(self) -> DataFrame:
        """Return the union of all tables written so far."""
        return self._spark.read.parquet(self._folder, recursiveFileLookup=True)
