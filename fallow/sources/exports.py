"""Text exports for tools outside Spark: ID lists and JSON state documents."""

import logging
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.rules import PENDING, REMOVABLE
from fallow.functions.text import comma_list, id_shard
from fallow.sources.folders import (
    exists,
    for_each_concurrently,
    list_input_files,
    is_folder,
    overwrite_files,
    own_folder,
    commit_path,
    qualify_path,
    write_file,
)
from fallow.sources.schemas import TABLE_SCHEMAS, create_empty_df
from fallow.sources.scratch import materialize
from fallow.sources.storage import OverwriteTable

log = logging.getLogger(__name__)

IDS_PER_SHARD = 1000
STATE_FILES_SCHEMA = {**TABLE_SCHEMAS["state_files"], "file_path": "string"}

_EMPTY_JSON_OBJECT = "{}"
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
# Without coalescing, Spark would launch one task per 32 files, however small they are.
_FILES_PER_TASK = 5000
# Bypass Hadoop's local checksum files, which would flag manually edited state files as corrupt.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def export_keys(
    candidates: DataFrame, path: str, shard_size: int = IDS_PER_SHARD
) -> DataFrame:
    """Write entity IDs to ``path/listing``, one per line, and to ``path/joined`` as comma-separated lines.

    Each joined line covers a range of ``shard_size`` IDs, so no single task builds the full list. Lines
    and IDs are sorted in ascending order. Returns the persisted joined lines in the ``id_list`` column.
    """
    spark = candidates.sparkSession
    listing_table = OverwriteTable(
        spark, f"{path}/listing", {"entity_id": "string"}, "text"
    )
    ids_df = listing_table.replace(candidates.select(F.col("entity_id").cast("string")))
    id_lists_df = (
        ids_df.select(F.col("entity_id").cast("bigint"))
        .groupBy(id_shard("entity_id", shard_size).alias("shard"))
        .agg(comma_list("entity_id", order_by="entity_id").alias("id_list"))
        .orderBy("shard")
    )
    return OverwriteTable(
        spark, f"{path}/joined", {"id_list": "string"}, "text"
    ).replace(id_lists_df)


def state_documents(spark: SparkSession, out_dir: str) -> OverwriteTable:
    """Return the table of JSON state documents under ``out_dir``."""
    return OverwriteTable(
        spark,
        f"{out_dir}/state_documents",
        {"json_text": "string", "file_kind": "string"},
        "text",
    )


def write_state_documents(
    documents: DataFrame, out_dir: str, file_each: bool
) -> DataFrame:
    """Write one ``json_text`` per line, or per file if ``file_each`` is set, partitioned by ``file_kind``."""
    table = state_documents(documents.sparkSession, out_dir)
    return table.replace(
        documents,
        partition_by=["file_kind"],
        maxRecordsPerFile="1" if file_each else "0",
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at ``path`` as a ``file_path, json_text`` row, including the empty files Spark's scan skips."""
    binary_df = spark.read.options(**_NO_CHECKSUM_OPTIONS).load(str(path), "binaryFile")
    paths_df, file_count = list_input_files(binary_df)
    # Only the text reader decompresses files, but it is several times slower to open each one.
    if paths_df.filter(F.col("file_path").rlike(_COMPRESSED_FILE_PATTERN)).count():
        text_df = spark.read.options(**_NO_CHECKSUM_OPTIONS).text(
            str(path), wholetext=True
        )
    else:
        text_df = binary_df.withColumn("value", F.col("content").cast("string"))
    normalized_path = F.regexp_replace("file_path", ":///", ":/").alias("file_path")
    json_df = text_df.select("_metadata.file_path", "value").select(
        normalized_path, F.col("value").alias("json_text")
    )
    json_df = json_df.coalesce(
        max(spark.sparkContext.defaultParallelism, file_count // _FILES_PER_TASK)
    )
    return (
        paths_df.select(normalized_path)
        .join(json_df, "file_path", "full_outer")
        .fillna({"json_text": ""})
    )


def read_state_files(
    spark: SparkSession, pending_path: str, removable_path: str
) -> DataFrame:
    """Read JSON state files into the ``state_files`` schema, adding each file's URI as ``file_path``.

    Each path is a file or a folder of files. A missing path is treated as having no entries. An empty file
    produces a row with empty text, so that a file truncated by a crash is reported as unreadable.
    """

    def read_documents(file_kind: str, path: str) -> DataFrame:
        if not exists(spark, path):
            log.warning(
                "there is no %s state at %s, so it counts as empty", file_kind, path
            )
            return create_empty_df(spark, STATE_FILES_SCHEMA)
        df = _read_whole_files(spark, path)
        return df.select(
            F.xxhash64("file_path"), F.lit(file_kind), "json_text", "file_path"
        ).toDF(*STATE_FILES_SCHEMA)

    return read_documents(PENDING, pending_path).unionByName(
        read_documents(REMOVABLE, removable_path)
    )


def _paths(files_df: DataFrame) -> list[str]:
    return sorted(
        unquote(row.file_path) for row in files_df.select("file_path").collect()
    )


def _merge_json_documents(documents: DataFrame) -> Iterator[bytes]:
    first_id = F.get(F.json_object_keys("json_text"), 0).cast("bigint")
    yield b"{"
    for index, row in enumerate(documents.orderBy(first_id).toLocalIterator()):
        yield (b"," if index else b"") + row.json_text[1:-1].encode()
    yield b"}"


def rewrite_state_files(documents: DataFrame, path: str) -> None:
    """Overwrite the file or folder at ``path`` with the ``json_text`` documents of a single file kind.

    For a file, the driver merges them into one document, so use a folder for large state. For a folder, the
    executors write one file per document, and all other files are reset to ``{}``. No existing path is deleted.
    """
    spark, path = documents.sparkSession, unquote(
        qualify_path(documents.sparkSession, path)
    ).replace(":///", ":/")
    if not is_folder(spark, path):
        with own_folder(spark, path.rpartition("/")[0], prefix="_next-") as staging_dir:
            write_file(
                spark, f"{staging_dir}/state.json", _merge_json_documents(documents)
            )
            commit_path(spark, f"{staging_dir}/state.json", path)
        return
    stale_df = materialize(
        _read_whole_files(spark, path)
        .filter(F.col("json_text") != _EMPTY_JSON_OBJECT)
        .select("file_path")
    )
    with own_folder(spark, path, prefix="_next-") as staging_dir:
        documents.select("json_text").write.option("maxRecordsPerFile", "1").text(
            f"{staging_dir}/documents"
        )
        staged_df = _read_whole_files(spark, f"{staging_dir}/documents").filter(
            "json_text <> ''"
        )
        staged_paths = {
            f"{path}/shard-{index:06d}.json": source
            for index, source in enumerate(_paths(staged_df))
        }
        for_each_concurrently(
            staged_paths,
            lambda shard_path: commit_path(spark, staged_paths[shard_path], shard_path),
        )
    overwrite_files(stale_df, _EMPTY_JSON_OBJECT.encode(), spared=set(staged_paths))
