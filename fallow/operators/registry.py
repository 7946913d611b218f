"""Joins and filters for registry entities and their revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallow.functions.rules import in_scope
from fallow.functions.times import TimestampLike, cutoff
from fallow.policy import PRODUCTION_STATE, TEST_STATE


def current_revisions(
    entities: DataFrame, revisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``revision``, ``entity_uri``, ``entity_type`` and ``state`` from each entity's current revision.

    The current revision is not necessarily the highest. Unmatched entities are dropped unless ``how`` is ``left``.
    """
    revision_lookup = revisions.select(
        "entity_id",
        F.col("revision").alias("current_revision"),
        "revision",
        "entity_uri",
        "entity_type",
        "state",
    )
    return entities.join(revision_lookup, ["entity_id", "current_revision"], how)


def filter_scope(df: DataFrame, entity_type: str, state: str) -> DataFrame:
    """Keep rows whose type and state match the given LIKE patterns."""
    return df.filter(in_scope(entity_type, state))


def filter_accepted_by_type(df: DataFrame, entity_type: str) -> DataFrame:
    """Keep rows that match the ``entity_type`` LIKE pattern and are accepted for test or production."""
    return df.filter(
        F.col("entity_type").like(entity_type)
        & F.col("state").isin(TEST_STATE, PRODUCTION_STATE)
    )


def filter_older_than(
    df: DataFrame, column: str, as_of: TimestampLike, days: int
) -> DataFrame:
    """Keep rows where ``column`` is more than ``days`` days before ``as_of``. Nulls are excluded."""
    return df.filter(F.col(column) < cutoff(as_of, days))


def get_all_entity_names(entities: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return ``entity_id, entity_name`` for each distinct current or historical name and URI of a registered entity."""
    uris = revisions.select("entity_id", F.col("entity_uri").alias("entity_name"))
    registered_uris = uris.join(entities, "entity_id", "left_semi")
    names = entities.select("entity_id", "entity_name").unionByName(registered_uris)
    return names.filter(F.col("entity_name") != "").distinct()
