"""Reports on logins that fail to join to their service because the logged and registered names differ."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallow.functions.text import normalize_name
from fallow.functions.times import within
from fallow.operators.activity import (
    activity_summary,
    activity_to_logins,
    valid_logins,
    logins_in_scope,
)
from fallow.operators.keyed import except_by_key, flag_keys, lookup
from fallow.plans.candidates import expiry_candidates
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.scratch import materialize
from fallow.sources.tables import Source, Tables


def _get_candidates_and_recent_names(
    tables: Tables, policy: Policy
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates and recent activity (``entity_name, login_count, last_login_at``) from one log scan."""
    recent_login_at = F.when(
        within("login_at", policy.active_since, policy.as_of), F.col("login_at")
    )
    activity = materialize(
        valid_logins(logins_in_scope(tables.logins, policy))
        .groupBy("entity_name")
        .agg(
            F.max("login_at").alias("last_login_at"),
            F.count(recent_login_at).alias("login_count"),
            F.max(recent_login_at).alias("recent_at"),
        )
    )
    candidates = expiry_candidates(
        tables.spark, tables.replacing(logins=activity_to_logins(activity)), policy
    )
    recent = activity.filter("login_count > 0").selectExpr(
        "entity_name", "login_count", "recent_at AS last_login_at"
    )
    return candidates.select("entity_id", "entity_name", "reason"), recent


def misspelled_name_activity(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return candidates with recent logins under names differing only in case, surrounding spaces or trailing slashes.

    Aggregates once per normalized name and subtracts the candidate's own spelling, avoiding a many-to-many join
    between candidates and variants. The latest login under another spelling always comes from one of the two most
    recently used variants.
    """
    candidates, recent = _get_candidates_and_recent_names(Tables(spark, source), policy)
    variants = recent.withColumn("fold", normalize_name("entity_name")).filter(
        "fold <> ''"
    )
    totals = variants.groupBy("fold").agg(
        F.count("*").alias("spellings"), F.sum("login_count").alias("logins")
    )
    top_two_logins = (
        variants.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("fold").orderBy(F.desc("last_login_at"))
            ),
        )
        .filter("place <= 2")
        .groupBy("fold")
        .agg(
            F.max("last_login_at").alias("latest"),
            F.min("last_login_at").alias("runner_up"),
        )
    )
    candidate_activity = lookup(candidates, recent, "entity_name", "left").withColumn(
        "fold", normalize_name("entity_name")
    )
    variant_activity = lookup(
        candidate_activity, totals.join(top_two_logins, "fold"), "fold"
    ).selectExpr(
        "entity_id",
        "reason",
        "spellings - IF(login_count IS NULL, 0, 1) AS spelling_count",
        "logins - coalesce(login_count, 0) AS login_count",
        "IF(last_login_at = latest, runner_up, latest) AS last_login_at",
    )
    return variant_activity.filter("spelling_count > 0")


def other_uri_activity(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return candidates with recent logins under another of their URIs, for example after a rename.

    ``name_taken`` flags URIs that are an entity's registered name, since the logins may belong to that entity.
    """
    tables = Tables(spark, source)
    candidates, recent = _get_candidates_and_recent_names(tables, policy)
    other_uris = (
        lookup(tables.revisions, candidates, "entity_id")
        .filter("entity_uri <> '' AND entity_uri IS DISTINCT FROM entity_name")
        .selectExpr("entity_id", "entity_uri AS entity_name")
        .distinct()
    )
    active_uris = flag_keys(
        lookup(other_uris, recent, "entity_name"),
        tables.entities,
        "name_taken",
        "entity_name",
    )
    return active_uris.selectExpr(
        "entity_id",
        "entity_name AS entity_uri",
        "login_count",
        "last_login_at",
        "name_taken",
    )


def unregistered_login_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return logged names that match no registered entity, with the lowest entity ID that previously used each."""
    tables = Tables(spark, source)
    activity = activity_summary(tables.logins.filter("entity_name IS NOT NULL"))
    former_owners = tables.revisions.groupBy(
        F.col("entity_uri").alias("entity_name")
    ).agg(F.min("entity_id").alias("former_owner_id"))
    unregistered = lookup(
        except_by_key(activity, tables.entities, "entity_name"),
        former_owners,
        "entity_name",
        "left",
    )
    return unregistered.select(
        "entity_name",
        "login_count",
        "first_login_at",
        "last_login_at",
        "former_owner_id",
    )
