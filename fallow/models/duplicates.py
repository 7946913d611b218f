"""Match idle registrations to active ones that are likely the same service.

Each entity is represented by tokens for several kinds of evidence. A pair is scored on the kinds in which it shares
a token: the highest weight in each facet is combined with a noisy-OR, ``1 - prod(1 - weight)``.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.text import normalize_email, normalize_name
from fallow.functions.times import moment
from fallow.operators.activity import (
    activity_to_logins,
    attach_activity,
    valid_logins,
    logins_before,
)
from fallow.operators.attributes import current_attributes, select_attributes
from fallow.operators.contacts import contact_keys
from fallow.operators.keyed import lookup
from fallow.operators.matching import best_matches
from fallow.operators.registry import get_all_entity_names
from fallow.plans.candidates import expiry_candidates
from fallow.policy import DEFAULT_POLICY, DISPLAY_NAME_KEY, Policy
from fallow.sources.scratch import materialize
from fallow.sources.tables import Source, Tables

# A shared name or endpoint is enough for a match. A similar host or title needs a second kind of evidence. Contacts
# and users are only supporting evidence, since different services of the same organization share them too.
EVIDENCE_WEIGHTS = {
    "location": {"name": 0.85, "endpoint": 0.8, "host": 0.45},
    "label": {"title": 0.4},
    "owner": {"contact": 0.25},
    "audience": {"users": 0.25},
}
MIN_SCORE = 0.5

# Words that only distinguish deployments of the same service, or are too generic to identify it.
STOPWORD_PATTERN = r"(?U)\b(www|test(ing)?|dev|acc(eptance)?|stag(e|ing)|prod(uction)?|beta|old|new|copy|service|ii+|v[0-9]+)\b"

# MinHash signature length. Two user sets with Jaccard similarity J agree on each value with probability J.
USER_HASHES = 4


def _strip_scheme(uri: Column) -> Column:
    return F.regexp_replace(normalize_name(uri), r"^https?://", "")


def _extract_keywords(text: Column) -> Column:
    """Split a text into lowercase words, removing stopwords and punctuation."""
    words = F.split(
        F.regexp_replace(F.lower(text), STOPWORD_PATTERN, " "), r"(?U)[\W_]+"
    )
    return F.array_remove(words, "")


def _host_stem(uri: Column) -> Column:
    return F.array_join(
        _extract_keywords(
            F.regexp_extract(normalize_name(uri), r"^https?://([^/:?#]+)", 1)
        ),
        ".",
    )


def _title_stem(title: Column) -> Column:
    return F.array_join(F.sort_array(_extract_keywords(title)), " ")


def _tokens(**tokens_by_kind: Column) -> Column:
    entries = (
        F.struct(F.lit(kind).alias("kind"), token.alias("token"))
        for kind, token in tokens_by_kind.items()
    )
    return F.inline(F.array(*entries))


def name_usage(logins: DataFrame) -> DataFrame:
    """Return ``last_login_at`` and ``user_hashes``, a MinHash signature of the user set, per ``entity_name``."""
    user = F.col("user_id")
    min_hashes = (
        F.min(F.when(user.isNotNull(), F.xxhash64(user, F.lit(seed))))
        for seed in range(USER_HASHES)
    )
    by_name = valid_logins(logins).groupBy("entity_name")
    return by_name.agg(
        F.max("login_at").alias("last_login_at"),
        F.array(*min_hashes).alias("user_hashes"),
    )


def evidence_tokens(tables: Tables, usage: DataFrame, policy: Policy) -> DataFrame:
    """Return ``entity_id, kind, token`` for every kind in :data:`EVIDENCE_WEIGHTS`. Rows are not deduplicated."""
    name = F.col("entity_name")
    key = F.col("attr_key")
    value = F.col("attr_value")
    name_tokens = get_all_entity_names(tables.entities, tables.revisions).select(
        "entity_id", _tokens(name=_strip_scheme(name), host=_host_stem(name))
    )
    email_keys = contact_keys(policy.contact_slots, ["email"])
    selected_attributes = select_attributes(
        tables.attributes, [policy.endpoint_key, DISPLAY_NAME_KEY, *email_keys]
    )
    endpoint = F.when(key == policy.endpoint_key, value)
    attribute_tokens = current_attributes(tables.entities, selected_attributes).select(
        "entity_id",
        _tokens(
            endpoint=_strip_scheme(endpoint),
            host=_host_stem(endpoint),
            title=F.when(key == DISPLAY_NAME_KEY, _title_stem(value)),
            contact=F.when(
                key.isin(*email_keys) & value.contains("@"), normalize_email(value)
            ),
        ),
    )
    user_tokens = attach_activity(tables.entities, usage).select(
        "entity_id",
        F.lit("users").alias("kind"),
        F.explode(F.col("user_hashes").cast("array<string>")).alias("token"),
    )
    return (
        name_tokens.unionByName(attribute_tokens)
        .unionByName(user_tokens)
        .filter("token <> ''")
    )


def duplicate_service_matching(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the best-matching active entity for each expiry candidate, if any meets the score threshold.

    A matched candidate was replaced rather than abandoned, so removing it does not affect its users.
    ``evidence`` lists the kinds of evidence the pair shares. Only logins before the run time are considered.
    """
    tables = Tables(spark, source)
    usage = materialize(name_usage(logins_before(tables.logins, policy.as_of)))
    idle = expiry_candidates(
        spark,
        tables.replacing(logins=activity_to_logins(usage)),
        replace(policy, cut_log=True),
    )
    active = attach_activity(
        tables.entities,
        usage.filter(F.col("last_login_at") >= moment(policy.active_since)),
    )
    entities = materialize(
        idle.select(
            "entity_id", "entity_name", "last_login_at", F.lit(True).alias("seeking")
        ).unionByName(
            active.select(
                "entity_id",
                "entity_name",
                "last_login_at",
                F.lit(False).alias("seeking"),
            )
        )
    )
    tokens = lookup(
        evidence_tokens(tables, usage, policy),
        entities.select("entity_id", "seeking"),
        "entity_id",
    )
    matches = best_matches(tokens, EVIDENCE_WEIGHTS, MIN_SCORE).join(
        entities, "entity_id"
    )
    match_details = entities.drop("seeking").toDF(
        "match_id", "match_name", "match_last_login_at"
    )
    return lookup(matches, match_details, "match_id").select(
        "entity_id",
        "entity_name",
        "last_login_at",
        *match_details.columns,
        "score",
        "evidence"
    )
