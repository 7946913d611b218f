"""Evaluate the rules under a collation that ignores case and trailing spaces.

This library compares strings exactly. Many databases do not by default, so running the same rules in the
registry's own database can flag different services.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.operators.contacts import CONTACT_FIELDS, contact_keys
from fallow.plans.audit import entity_verdicts
from fallow.policy import DEFAULT_POLICY, DISPLAY_NAME_KEY, Policy
from fallow.sources.tables import Source, Tables


def _normalize_text(column: str) -> Column:
    return F.lower(F.rtrim(column))


def _match_canonical_key(normalized_key: Column, keys: list[str]) -> Column:
    """Return the entry in ``keys`` whose lowercase form equals ``normalized_key``, or null."""
    return F.try_element_at(
        F.map_from_arrays(F.lit([key.lower() for key in keys]), F.lit(keys)),
        normalized_key,
    )


def fold_names(rows: DataFrame) -> DataFrame:
    """Lowercase ``entity_name`` and trim its trailing spaces."""
    return rows.withColumn("entity_name", _normalize_text("entity_name"))


def normalize_table_case(tables: Tables, policy: Policy) -> Tables:
    """Normalize string columns so that exact comparisons emulate a case-insensitive collation.

    Names and contact types are also right-trimmed, and space-only emails become empty. Entity types, states and
    exemption keys keep trailing spaces, matching LIKE semantics under such a collation. The policy's patterns and
    contact type must be lowercase.
    """
    canonical_key = F.coalesce(
        _match_canonical_key(
            F.lower("attr_key"), [policy.endpoint_key, policy.marker_key]
        ),
        _match_canonical_key(
            _normalize_text("attr_key"),
            [DISPLAY_NAME_KEY, *contact_keys(policy.contact_slots)],
        ),
        "attr_key",
    )
    is_type = _normalize_text("attr_key").endswith(
        f":{CONTACT_FIELDS['contact_type'].lower()}"
    )
    is_email = _normalize_text("attr_key").endswith(
        f":{CONTACT_FIELDS['email'].lower()}"
    )
    is_blank_email = is_email & (F.rtrim("attr_value") == "")
    value = (
        F.when(is_type, _normalize_text("attr_value"))
        .when(is_blank_email, "")
        .otherwise(F.col("attr_value"))
    )
    return tables.replacing(
        entities=fold_names(tables.entities),
        revisions=tables.revisions.withColumns(
            {"entity_type": F.lower("entity_type"), "state": F.lower("state")}
        ),
        entity_attributes=tables.attributes.withColumns(
            {"attr_key": canonical_key, "attr_value": value}
        ),
        logins=fold_names(tables.logins),
    )


def case_sensitive_verdicts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return entities whose verdict differs between exact and case-insensitive string comparison."""
    tables = Tables(spark, source)
    exact = entity_verdicts(spark, tables, policy).selectExpr(
        "entity_id", "verdict AS exact_verdict"
    )
    case_insensitive = entity_verdicts(
        spark, normalize_table_case(tables, policy), policy
    )
    joined = exact.join(
        case_insensitive.selectExpr("entity_id", "verdict AS case_blind_verdict"),
        "entity_id",
    )
    return joined.filter("exact_verdict <> case_blind_verdict")
