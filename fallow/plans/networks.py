"""Graph reports on entities connected by shared names or contact addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.operators.activity import last_activity, logins_before
from fallow.operators.contacts import contact_addresses, technical_contacts
from fallow.operators.graph import with_group_ids
from fallow.operators.keyed import flag_keys, lookup
from fallow.operators.paths import nearest_sources
from fallow.operators.registry import get_all_entity_names
from fallow.plans.candidates import expiry_candidates
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.scratch import materialize
from fallow.sources.tables import Source, Tables


def service_lineages(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each entity's lineage across renames and re-registrations, with the lineage's last login.

    A lineage is a connected component of entities linked by any shared name or URI.
    """
    tables = Tables(spark, source)
    edges = with_group_ids(
        get_all_entity_names(tables.entities, tables.revisions), "entity_name"
    )
    members = edges.select("entity_id", "group_id").distinct()
    lineage_sizes = members.groupBy("group_id").agg(F.count("*").alias("lineage_size"))
    usage = (
        edges.select("entity_name", "group_id")
        .distinct()
        .join(
            last_activity(logins_before(tables.logins, policy.as_of)),
            "entity_name",
            "left",
        )
        .groupBy("group_id")
        .agg(
            F.count("*").alias("name_count"),
            F.max("last_login_at").alias("last_login_at"),
        )
    )
    lineages = lookup(members, lineage_sizes.join(usage, "group_id"), "group_id")
    return tables.entities.join(lineages, "entity_id", "left").selectExpr(
        "entity_id",
        "coalesce(group_id, entity_id) AS lineage_id",
        "coalesce(lineage_size, 1) AS lineage_size",
        "coalesce(name_count, 0) AS name_count",
        "last_login_at",
    )


def owner_groups(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group entities connected by contact addresses, flagging groups with only candidates as ``abandoned``."""
    tables = Tables(spark, source)
    edges = with_group_ids(
        contact_addresses(tables.entities, tables.attributes, policy), "address"
    )
    entity_counts = (
        flag_keys(
            edges.select("entity_id", "group_id").distinct(),
            expiry_candidates(spark, tables, policy),
            "unused",
        )
        .groupBy("group_id")
        .agg(
            F.count("*").alias("entity_count"),
            F.count_if("unused").alias("candidate_count"),
        )
    )
    address_counts = edges.groupBy("group_id").agg(
        F.count_distinct("address").alias("address_count")
    )
    return entity_counts.join(address_counts, "group_id").selectExpr(
        "group_id",
        "entity_count",
        "address_count",
        "candidate_count",
        "candidate_count = entity_count AS abandoned",
    )


def fallback_contacts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """For each candidate without a usable contact, find the nearest entity with one in the shared-address graph.

    ``hops``, ``helper_id`` and ``helper_email`` are null if there is no path to such an entity.
    """
    tables = Tables(spark, source)
    contacts = materialize(
        technical_contacts(tables.entities, tables.attributes, policy).select(
            "entity_id", "email"
        )
    )
    candidates = expiry_candidates(spark, tables, policy).select("entity_id")
    without_contact = materialize(candidates.join(contacts, "entity_id", "left_anti"))
    addresses = contact_addresses(tables.entities, tables.attributes, policy)
    nearest = nearest_sources(addresses, "address", contacts, wanted=without_contact)
    fallbacks = lookup(
        nearest.withColumnRenamed("source_id", "helper_id"),
        contacts.toDF("helper_id", "helper_email"),
        "helper_id",
    )
    return without_contact.join(fallbacks, "entity_id", "left").select(
        "entity_id", "hops", "helper_id", "helper_email"
    )
