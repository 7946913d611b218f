"""Shared infrastructure for streaming jobs: landing folders, checkpoints and backfills from stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import zip_longest
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fallow.operators.batches import split_by_time
from fallow.session import run_concurrently
from fallow.sources.folders import list_names, mark_finished, commit_path
from fallow.sources.schemas import TABLE_SCHEMAS, to_ddl
from fallow.sources.scratch import resolve_output_folder, scratch_scope
from fallow.sources.snapshots import get_run_folder
from fallow.sources.storage import BatchedTable, VersionFolders
from fallow.sources.tables import Tables

# The timestamp column that defines the arrival order of each table's rows.
ARRIVAL_COLUMNS = {"logins": "received_at", "sent_notices": "sent_at"}

BACKFILL_INCREMENTS = 3


class StreamJob(ABC):
    """Base class for jobs that maintain a stored table from one or more streams.

    Checkpoints are saved under ``out_dir``. A job restarted with the same folder resumes from its checkpoint,
    and writes are idempotent, so a replayed micro-batch is stored only once. Output that is specific to a
    run time ``as_of`` is stored in a separate folder for that run time.
    """

    name: ClassVar[str]
    # Maps each streamed table to the columns that the job reads from it.
    inputs: ClassVar[Mapping[str, Sequence[str]]] = {
        "logins": ("entity_name", "login_at")
    }

    def __init__(
        self, spark: SparkSession, out_dir: str | None, as_of: datetime | None = None
    ) -> None:
        folder = f"{resolve_output_folder(spark, out_dir)}/{self.name}"
        self.spark = spark
        self.folder = get_run_folder(folder, as_of) if as_of else folder

    @abstractmethod
    def writers(self, **streams: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's sinks by name, given a streaming DataFrame for each of its ``inputs``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, streams: Mapping[str, DataFrame], **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start one query per sink on streams from any source.

        ``trigger`` is passed to ``DataStreamWriter.trigger``, for example ``processingTime="1 minute"``.
        """
        return [
            writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(**streams).items()
        ]

    def drain(
        self,
        landing_folders: Mapping[str, str],
        files_per_batch: int | None = None,
        prepare_logins: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Process the Parquet files available in each input's landing folder, then stop.

        Files are read in a single micro-batch unless ``files_per_batch`` splits them into several, oldest first.
        """
        streams = {
            name: read_landing_stream(
                self.spark, landing_folders[name], name, files_per_batch
            )
            for name in self.inputs
        }
        if prepare_logins:
            streams["logins"] = prepare_logins(streams["logins"])
        queries = self.start(streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def backfill(
        self, tables: Tables, num_increments: int = BACKFILL_INCREMENTS
    ) -> DataFrame:
        """Replay stored tables through the job in arrival order and return its result.

        The history is staged in ``num_increments`` partitions, all or nothing: none is exposed to the stream until
        all are written. The job stops after each increment and resumes from its checkpoint.
        """
        landing_folders = {
            name: self._land(tables[name], name, num_increments) for name in self.inputs
        }
        pending_parts = [
            [(folder, part) for part in list_names(self.spark, folder, "part=")]
            for folder in landing_folders.values()
        ]
        for increment in list(zip_longest(*pending_parts)) or [()]:
            for folder, part in filter(None, increment):
                commit_path(
                    self.spark,
                    f"{folder}/{part}",
                    f"{folder}/{part.replace('part=', 'arrived-')}",
                )
            self.drain(
                {
                    name: f"{folder}/arrived-*"
                    for name, folder in landing_folders.items()
                }
            )
        return self.result()

    def _land(self, df: DataFrame, table_name: str, num_increments: int) -> str:
        """Stage the job's input columns with one subfolder per increment, and return the landing folder.

        An existing completed copy is reused. Each increment covers a time range and is written separately,
        because a single partitioned write would sort all rows.
        """
        versions = VersionFolders(self.spark, f"{self.folder}/landing/{table_name}")
        if latest_version := versions.newest():
            return latest_version.folder
        folder = versions.upcoming().folder

        def write_increment(index: int, increment: DataFrame) -> None:
            increment.select(*self.inputs[table_name]).write.parquet(
                f"{folder}/part={index}", compression="zstd"
            )

        increments = split_by_time(df, ARRIVAL_COLUMNS[table_name], num_increments)
        run_concurrently(
            self.spark,
            *(
                partial(write_increment, index, increment)
                for index, increment in enumerate(increments)
            ),
        )
        mark_finished(self.spark, folder)
        return folder


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing folder as a Parquet file stream with the table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
        .options(**options)
        .parquet(str(folder))
    )


def build_foreach_batch_sink(
    stream_df: DataFrame,
    table: BatchedTable,
    write_batch: Callable[[int, DataFrame], None],
) -> DataStreamWriter:
    """Build a sink that calls ``write_batch`` with each micro-batch's ID and its new or updated rows.

    ``write_batch`` must consume all rows and write to ``table`` last. A batch already committed to the table
    is still consumed with a no-op write, because Spark saves a query's state as its rows are read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(table.spark):
            write_batch(batch_id, batch_df)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
