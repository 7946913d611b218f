"""File and folder operations for any file system that Spark can write to."""

import re
import struct
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from itertools import batched
from pathlib import Path
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

FINISHED_MARKER = "_SUCCESS"

_CALLS_AT_ONCE = 16
_CALLS_QUEUED = 10_000
_BYTES_PER_CHECKSUM = 512


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if the folder is missing."""
    fs, glob_pattern = _get_fs_and_path(spark, f"{folder}/{prefix}*")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(glob_pattern)
    )
    # Fetch the paths as one string, "{a,b}", so that a folder with thousands of entries needs a single Py4J call.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(re.findall(rf"/({re.escape(prefix)}[^/,]*)(?:,|\}}$)", listing))


def list_input_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a ``file_path`` DataFrame of the input files and their count, avoiding a Py4J call per path."""
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    rdd = spark._jsc.sc().parallelize(
        path_seq, spark.sparkContext.defaultParallelism, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(rdd, encoder).toDF(), spark
    ).toDF("file_path"), len(paths)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{FINISHED_MARKER}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker for writers that do not create one themselves."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{FINISHED_MARKER}")
    fs.createNewFile(marker_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that does not depend on Spark's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_file(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Write ``chunks`` to a file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        for chunk in chunks:
            stream.write(chunk)


def for_each_concurrently[T](
    items: Iterable[T], operation: Callable[[T], None]
) -> None:
    """Apply an I/O-bound file operation to each item using a thread pool."""
    with ThreadPoolExecutor(_CALLS_AT_ONCE) as pool:
        for batch in batched(items, _CALLS_QUEUED):
            list(pool.map(operation, batch))


def overwrite_files(
    files_df: DataFrame, content: bytes, spared: Collection[str] = ()
) -> None:
    """Overwrite the file at each ``file_path`` URI with ``content``, unless its decoded URI is in ``spared``.

    Executors write files on mounted file systems and update any existing checksum sidecar files. Python workers
    cannot access other Hadoop file systems, so the driver writes those files.
    """
    block_crcs = (
        zlib.crc32(bytes(block)).to_bytes(4)
        for block in batched(content, _BYTES_PER_CHECKSUM)
    )
    crc_content = struct.pack(">4sI", b"crc", _BYTES_PER_CHECKSUM) + b"".join(
        block_crcs
    )

    def iter_target_paths(rows: Iterable[Row]) -> Iterator[str]:
        return (path for row in rows if (path := unquote(row.file_path)) not in spared)

    def write_mounted_files(rows: Iterable[Row]) -> None:
        for path in iter_target_paths(rows):
            local_path = Path(path.removeprefix("file:"))
            local_path.write_bytes(content)
            if (crc_path := local_path.with_name(f".{local_path.name}.crc")).exists():
                crc_path.write_bytes(crc_content)

    is_mounted = files_df["file_path"].startswith("file:")
    files_df.filter(is_mounted).foreachPartition(write_mounted_files)
    remote_paths = iter_target_paths(files_df.filter(~is_mounted).toLocalIterator())
    for_each_concurrently(
        remote_paths, lambda path: write_file(files_df.sparkSession, path, [content])
    )


def commit_path(spark: SparkSession, made: str, path: str) -> None:
    """Rename the staged file or folder ``made`` to ``path``, atomically if the file system supports it."""
    fs, source_path = _get_fs_and_path(spark, made)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(source_path, _get_fs_and_path(spark, path)[1], options)


class OwnedFolder:
    """A folder owned by this run. The path must not exist yet, so cleanup never deletes pre-existing data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._files, self._location = _get_fs_and_path(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(f"{path} is taken")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)


@contextmanager
def own_folder(
    spark: SparkSession, parent: str, prefix: str = "fallow-"
) -> Iterator[str]:
    """Yield a unique temporary folder path under ``parent`` and delete only that folder on exit."""
    temp_folder = OwnedFolder(spark, f"{parent}/{prefix}{uuid4().hex}")
    try:
        yield temp_folder.path
    finally:
        temp_folder.remove()
