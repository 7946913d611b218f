"""State import and export for external tools: the ledger as JSON id maps, and the candidates as id lists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.text import id_shard
from fallow.operators.state_json import (
    validate_state_files,
    ledger_from_entries,
    ledger_to_json,
    get_rejected_entries,
    get_unexportable_entries,
)
from fallow.plans.candidates import expiry_candidates
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.session import run_concurrently
from fallow.sources.exports import IDS_PER_SHARD, export_keys, write_state_documents
from fallow.sources.scratch import materialize, resolve_output_folder
from fallow.sources.storage import publish
from fallow.sources.tables import Source, scan_table

QUARANTINE_TABLE = "state_quarantine"


def state_file_rejects(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Quarantine unreadable state files and invalid entries, since losing them would cause duplicate warnings."""
    return publish(
        get_rejected_entries(
            validate_state_files(scan_table(spark, source, "state_files"))
        ),
        out_dir,
        QUARANTINE_TABLE,
    )


def state_import(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Import the JSON state files into a persisted ledger, and quarantine rejected files and entries."""
    out_dir = resolve_output_folder(spark, out_dir)
    validated_entries = materialize(
        validate_state_files(scan_table(spark, source, "state_files"))
    )
    ledger, _ = run_concurrently(
        spark,
        partial(
            publish, ledger_from_entries(validated_entries), out_dir, "imported_ledger"
        ),
        partial(
            publish, get_rejected_entries(validated_entries), out_dir, QUARANTINE_TABLE
        ),
    )
    return ledger


def export_ledger(
    ledger: DataFrame, out_dir: str, shard_size: int, file_each: bool = False
) -> DataFrame:
    """Write a ledger as JSON documents, report unexportable entries, and read the documents back."""
    documents, _ = run_concurrently(
        ledger.sparkSession,
        partial(
            write_state_documents,
            ledger_to_json(ledger, shard_size),
            out_dir,
            file_each,
        ),
        partial(
            publish,
            get_unexportable_entries(ledger),
            out_dir,
            "pending_without_deadline",
        ),
    )
    return documents


def state_export(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    shard_size: int = IDS_PER_SHARD,
) -> DataFrame:
    """Export the ledger as JSON id maps for service removal tools, and return one row per line written."""
    ledger = scan_table(spark, source, "warning_ledger")
    return (
        export_ledger(ledger, resolve_output_folder(spark, out_dir), shard_size)
        .withColumn("ids", F.json_object_keys("json_text"))
        .withColumn("first_id", F.coalesce(F.get("ids", 0).cast("bigint"), F.lit(0)))
        .select(
            "file_kind",
            id_shard("first_id", shard_size).alias("shard"),
            F.size("ids").cast("bigint").alias("entry_count"),
            "json_text",
        )
    )


def candidate_id_export(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Export candidate ids as a listing and as comma-separated text, and return one row per comma-separated line."""
    lines = export_keys(
        expiry_candidates(spark, source, policy),
        f"{resolve_output_folder(spark, out_dir)}/candidate_ids",
    )
    ids = F.split("id_list", ",")
    return lines.withColumn("first_id", ids[0].cast("bigint")).select(
        id_shard("first_id", IDS_PER_SHARD).alias("shard"),
        F.size(ids).cast("bigint").alias("id_count"),
        "id_list",
    )
