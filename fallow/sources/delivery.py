"""Send outbox notices from the executors, recording delivery receipts so that retries are safe."""

from collections.abc import Iterator
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.sources import mail
from fallow.sources.folders import OwnedFolder, list_names, qualify_path
from fallow.sources.mail import DEFERRED, EXPIRED, SENT, Transport, send_notices
from fallow.sources.schemas import to_ddl
from fallow.sources.storage import UpsertTable

RECEIPT_SCHEMA = {"notice_id": "string", "status": "string", "detail": "string"}

_ATTEMPT_PREFIX = "attempt-"

# Serialize the mail module with the task closure so executors do not need this package installed.
cloudpickle.register_pickle_by_value(mail)


def get_receipt_table(spark: SparkSession, delivery_dir: str) -> UpsertTable:
    """Return the table that tracks the delivery status of every attempted notice."""
    return UpsertTable(spark, f"{delivery_dir}/receipts", RECEIPT_SCHEMA, ["notice_id"])


def _recover_receipts_from_markers(
    receipt_table: UpsertTable, markers_dir: str
) -> None:
    """Upsert missing receipts from the marker files left by interrupted attempts."""
    for attempt_id in list_names(receipt_table.spark, markers_dir, _ATTEMPT_PREFIX):
        if not receipt_table.has(attempt_id):
            markers_df = receipt_table.spark.read.text(
                f"{markers_dir}/{attempt_id}", recursiveFileLookup=True
            )
            receipt_table.upsert(
                attempt_id,
                markers_df.select(
                    "value", F.lit(SENT), F.lit(None).cast("string")
                ).toDF(*RECEIPT_SCHEMA),
            )


def deliver(
    outbox_df: DataFrame, transport: Transport, delivery_dir: str, connections: int = 8
) -> DataFrame:
    """Send pending notices to the mail server over ``connections`` parallel connections.

    A notice is pending until it is ``sent``, ``refused`` or ``expired``; ``deferred`` notices are retried on the
    next call. A notice expires without being sent if the optional ``obsolete`` column holds a non-null reason.

    A marker is written for each accepted message and kept until the receipts are committed. SMTP is not
    transactional, so a crash between acceptance and the marker write causes that one message to be resent with
    the same ``Message-ID``.

    Returns ``entity_id, notice_id, deadline, to_address, status, detail`` for the whole outbox.
    """
    spark = outbox_df.sparkSession
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise RuntimeError(
            "turn spark.speculation off for delivery: two copies of a task would both send"
        )
    receipt_table = get_receipt_table(spark, delivery_dir)
    attempt_id = f"{_ATTEMPT_PREFIX}{uuid4().hex}"
    _recover_receipts_from_markers(receipt_table, f"{delivery_dir}/marks")
    markers_folder = OwnedFolder(spark, f"{delivery_dir}/marks/{attempt_id}")
    markers_uri = qualify_path(spark, markers_folder.path)
    receipt_schema = pa.schema([(name, pa.string()) for name in RECEIPT_SCHEMA])

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = (notice for batch in batches for notice in batch.to_pylist())
        for results in batched(send_notices(notices, transport, markers_uri), 1000):
            yield pa.RecordBatch.from_pylist(list(results), receipt_schema)

    final_receipts_df = receipt_table.read().filter(F.col("status") != DEFERRED)
    pending_df = outbox_df.join(final_receipts_df, "notice_id", "left_anti")
    expiry_reason = (
        F.col("obsolete")
        if "obsolete" in outbox_df.columns
        else F.lit(None).cast("string")
    )
    to_send_df = pending_df.filter(expiry_reason.isNull()).repartition(
        connections, "notice_id"
    )
    expired_df = pending_df.filter(expiry_reason.isNotNull()).select(
        "notice_id", F.lit(EXPIRED), expiry_reason
    )
    receipt_table.upsert(
        attempt_id,
        to_send_df.mapInArrow(send_partition, to_ddl(RECEIPT_SCHEMA)).union(expired_df),
    )
    markers_folder.remove()
    report_df = outbox_df.join(receipt_table.read(), "notice_id")
    return report_df.select(
        "entity_id", "notice_id", "deadline", "to_address", "status", "detail"
    )
