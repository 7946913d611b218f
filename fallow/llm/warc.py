"""Read plain or gzip-compressed web archives (WARC 1.0 and 1.1, ISO 28500) into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "profile": pa.string(),
        "refers_to_uri": pa.string(),
        "truncated": pa.string(),
        "http_status": pa.int32(),
        "http_headers": pa.list_(
            pa.struct({"name": pa.string(), "value": pa.string()})
        ),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b"
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_BATCH_BYTES, _BATCH_RECORDS = 8 << 20, 10_000


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read header fields up to the next blank line. An indented line continues the previous field."""
    fields = []
    for line in takewhile(bytes.strip, stream):
        text = line.decode(errors="replace")
        name, colon, value = text.partition(":")
        if text[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {text.strip()}".strip())
        elif colon:
            fields.append((name.strip(), value.strip()))
    return fields


def _parse_timestamp(value: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_record(stream: BinaryIO) -> dict:
    """Read one record from a stream positioned just after the record's version line."""
    fields = {name.lower(): value for name, value in _read_fields(stream)}
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri", "").strip("<>") or None,
        "captured_at": _parse_timestamp(fields.get("warc-date", "")),
        "profile": fields.get("warc-profile", "").strip("<>") or None,
        "refers_to_uri": fields.get("warc-refers-to-target-uri", "").strip("<>")
        or None,
        "truncated": fields.get("warc-truncated"),
    }
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,9}", length):
        return record | {"problem": "no usable Content-Length"}
    block = stream.read(int(length))
    if len(block) < int(length):
        record["problem"] = "the archive ends inside the record"
    content = io.BytesIO(block)
    if record["record_type"] in ("response", "revisit") and (
        status := _STATUS_LINE.match(block)
    ):
        content.readline()
        record |= {"http_status": int(status[1]), "http_headers": _read_fields(content)}
    return record | {"payload": content.read()}


def _iter_records(archive: bytes) -> Iterator[dict]:
    stream = (
        gzip.open(io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    skipping = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                record = _read_record(stream)
                skipping = "problem" in record
                yield record
            elif line.strip() and not skipping:
                skipping = True
                yield {"problem": "bytes outside any record"}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"problem": "damaged gzip data"}


def parse_warc(
    archives: DataFrame, content_col: str = "content", name_col: str = "path"
) -> DataFrame:
    """Parse a binary column of archives into ``RECORD_SCHEMA`` rows, taking ``archive`` from ``name_col``.

    ``payload`` is the record's raw content block without any HTTP status line and headers. Missing fields and invalid
    dates are null. Corrupt data produces a row with ``problem`` set, and parsing resumes at the next record unless
    the gzip stream is corrupt. Null or empty archives produce no records, and duplicate archives produce duplicate
    records. Other columns are ignored.
    """

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for archive, data in zip(batch["archive"].to_pylist(), batch["content"]):
                for record in _iter_records(data.as_py() or b""):
                    buffer.append(record | {"archive": archive})
                    buffered_bytes += len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    df = archives.select(
        F.col(name_col).cast("string").alias("archive"),
        F.col(content_col).cast("binary").alias("content"),
    )
    return df.mapInArrow(read_records, from_arrow_schema(RECORD_SCHEMA))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from a path or glob. Each file is loaded whole into memory and decompressed as a stream."""
    return parse_warc(spark.read.format("binaryFile").load(str(path)))
