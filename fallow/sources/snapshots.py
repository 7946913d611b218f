"""State persisted between runs: one ledger snapshot and one outbox per run timestamp."""

from collections.abc import Iterator
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from fallow.sources.folders import list_names
from fallow.sources.schemas import LEDGER_SCHEMA, Columns, to_ddl, create_empty_df
from fallow.sources.storage import OverwriteTable, VersionFolders

OUTBOX_SCHEMA: Columns = {
    "entity_id": "bigint",
    "notice_id": "string",
    "deadline": "date",
    "to_address": "string",
    "to_name": "string",
    "from_address": "string",
    "from_name": "string",
    "subject": "string",
    "body": "string",
}

RUN_PREFIX = "run="
# Label for a ledger snapshot saved after promoting due entries, before a full run has completed.
PROMOTION_ONLY = "promoted"


def format_run_timestamp(as_of: datetime) -> str:
    """Format a run timestamp for use in folder names, such as ``20240701T000000``."""
    return as_of.isoformat().replace("-", "").replace(":", "").replace(".", "_")


def get_run_folder(path: str, as_of: datetime) -> str:
    """Return the folder under ``path`` for the run at ``as_of``."""
    return f"{path}/{RUN_PREFIX}{format_run_timestamp(as_of)}"


def iter_finished_runs(spark: SparkSession, path: str) -> Iterator[datetime]:
    """Yield the timestamps of runs with a committed table under ``path``, newest first."""
    for name in reversed(list_names(spark, path, RUN_PREFIX)):
        if VersionFolders(spark, f"{path}/{name}").newest():
            yield datetime.fromisoformat(
                name.removeprefix(RUN_PREFIX).replace("_", ".")
            )


def find_previous_run(
    spark: SparkSession, path: str, as_of: datetime
) -> datetime | None:
    """Return the timestamp of the latest finished run before ``as_of``, if any."""
    return next(
        (run_at for run_at in iter_finished_runs(spark, path) if run_at < as_of), None
    )


def get_ledger_snapshot(
    spark: SparkSession, path: str, as_of: datetime
) -> OverwriteTable:
    """Return the ledger snapshot table for the run at ``as_of``."""
    return OverwriteTable(spark, get_run_folder(path, as_of), LEDGER_SCHEMA)


def has_full_run(spark: SparkSession, path: str, as_of: datetime) -> bool:
    """Return whether a full run, not just a promotion, has saved the ledger for ``as_of``."""
    return get_ledger_snapshot(spark, path, as_of).versions.newest(label="") is not None


def load_ledger(
    spark: SparkSession, path: str, as_of: datetime, initial_df: DataFrame | None = None
) -> DataFrame:
    """Load the ledger of the latest finished run before ``as_of``, ignoring uncommitted snapshots.

    If there is no such run, fall back to ``initial_df``, or to an empty ledger if none is given.
    """
    previous_run_at = find_previous_run(spark, path, as_of)
    if previous_run_at is not None:
        return get_ledger_snapshot(spark, path, previous_run_at).read()
    return (
        create_empty_df(spark, LEDGER_SCHEMA)
        if initial_df is None
        else initial_df.select(*LEDGER_SCHEMA)
    )


def save_ledger(
    ledger_df: DataFrame, path: str, as_of: datetime, label: str = ""
) -> DataFrame:
    """Save the ledger snapshot for the run at ``as_of``, retaining the snapshots of earlier runs."""
    return get_ledger_snapshot(ledger_df.sparkSession, path, as_of).replace(
        ledger_df, label=label
    )


def write_outbox(
    notices: DataFrame, path: str, as_of: datetime, premises: str = ""
) -> DataFrame:
    """Write a run's notices to its outbox and read them back.

    A committed outbox may already have been sent, so a rerun leaves it unchanged. Raises ``ValueError`` if the
    run configuration in ``premises``, such as the policy, has changed and the notices differ from the stored ones.
    """
    outbox = OverwriteTable(
        notices.sparkSession, get_run_folder(path, as_of), OUTBOX_SCHEMA
    )
    latest = outbox.versions.newest()
    config_hash = sha256(premises.encode()).hexdigest()[:16]
    if latest is None:
        return outbox.replace(notices, label=config_hash)
    stored_df = outbox.read()
    new_df = notices.select(*OUTBOX_SCHEMA)
    if (
        latest.label != config_hash
        and not stored_df.exceptAll(new_df).union(new_df.exceptAll(stored_df)).isEmpty()
    ):
        raise ValueError(
            f"{outbox.versions.path} holds notices written on other premises; use another folder"
        )
    return stored_df


def read_outbox(
    spark: SparkSession, path: str, runs: list[datetime] | None = None
) -> DataFrame:
    """Read the stored notices for the given runs, or for all runs by default."""
    run_times = iter_finished_runs(spark, path) if runs is None else runs
    versions = (
        VersionFolders(spark, get_run_folder(path, run_at)).newest()
        for run_at in run_times
    )
    return spark.read.schema(to_ddl(OUTBOX_SCHEMA)).parquet(
        *(version.folder for version in versions if version)
    )
