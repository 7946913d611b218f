"""Filter and pivot the registry's key/value attributes, and identify OAuth clients."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.functions.text import sql_text
from fallow.operators.keyed import lookup, restrict_to_keys
from fallow.policy import Policy

# SQL predicates on attribute values. Null, the empty string and whitespace are treated as distinct.
VALUE_PREDICATES = {
    "present": "attr_value IS NOT NULL",
    "blank": "attr_value = ''",
    "filled": "attr_value <> ''",
}

# Possible values of an exemption's basis, from strongest to weakest.
CURRENT_MARKER = "current_marker"
EMPTY_MARKER = "empty_marker"
OTHER_REVISION = "other_revision"


def value_matches(predicate: str) -> Column:
    """Return the named condition on ``attr_value`` from :data:`VALUE_PREDICATES`."""
    if predicate not in VALUE_PREDICATES:
        raise ValueError(
            f"test must be one of {tuple(VALUE_PREDICATES)}, not {predicate!r}"
        )
    return F.expr(VALUE_PREDICATES[predicate])


def select_attributes(
    attributes: DataFrame, keys: Sequence[str] = (), pattern: str | None = None
) -> DataFrame:
    """Return the rows whose key is in ``keys`` or matches the LIKE ``pattern``."""
    is_selected = F.col("attr_key").isin(*keys) if keys else F.lit(False)
    return attributes.filter(
        is_selected
        if pattern is None
        else is_selected | F.col("attr_key").like(pattern)
    )


def filter_attribute_value(attributes: DataFrame, predicate: str) -> DataFrame:
    """Return the rows whose value satisfies ``predicate``: ``present``, ``blank`` or ``filled``."""
    return attributes.filter(value_matches(predicate))


def current_attributes(
    entities: DataFrame, attributes: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the attributes of each entity's current revision, with the entity's ``passthrough_cols``."""
    current_revisions = entities.select(
        "entity_id", F.col("current_revision").alias("revision"), *passthrough_cols
    )
    return lookup(attributes, current_revisions, ["entity_id", "revision"])


def with_sibling_attribute(attributes: DataFrame, siblings: DataFrame) -> DataFrame:
    """Return the attributes whose entity also has a row in ``siblings``, in any revision."""
    return restrict_to_keys(attributes, siblings, "entity_id")


def count_copies(attributes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by ``group_cols``, key and value, keeping the row count (``copies``) and latest ``created_at``.

    This always runs before values are collected, so duplicates are shuffled as a single row.
    """
    grouped = attributes.groupBy(*group_cols, "attr_key", "attr_value")
    return grouped.agg(
        F.count("*").alias("copies"), F.max("created_at").alias("created_at")
    )


def repeat_as_comma_list(value: Column, count: Column) -> Column:
    """Repeat ``value`` ``count`` times, comma-separated. Return null if the value is null or the count is zero."""
    suffix = F.repeat(F.concat(F.lit(","), value), (count - 1).cast("int"))
    return F.when(count == 1, value).when(count > 1, F.concat(value, suffix))


def collect_attributes(
    attributes: DataFrame, group_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return one row per group with the sorted ``entries`` for ``keys`` and the ``key_count`` of all distinct keys.

    Other keys are only counted, so their values, which can be long, are dropped before any shuffle.
    """
    is_selected = F.col("attr_key").isin(*keys)
    value = F.col("attr_value")
    entry = F.struct(
        "attr_key",
        "attr_value",
        repeat_as_comma_list(value, F.col("copies")).alias("text"),
        "created_at",
    )
    return (
        count_copies(
            attributes.withColumn("attr_value", F.when(is_selected, value)), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.when(is_selected, entry))).alias("entries"),
            F.count_if(~is_selected).alias("others"),
        )
        .selectExpr(
            *group_cols,
            "entries",
            "others + size(array_distinct(entries.attr_key)) AS key_count",
        )
    )


def joined_value(key_sql: str) -> str:
    """Build a SQL expression that concatenates the values in ``entries`` for the key expression ``key_sql``.

    Non-null values, including duplicates, are sorted and joined with commas. The result is null if there are none.
    """
    values_sql = f"filter(entries, entry -> entry.attr_key = {key_sql} AND entry.text IS NOT NULL).text"
    return f"transform(array({values_sql}), texts -> IF(size(texts) > 0, array_join(texts, ','), NULL))[0]"


def pivot_attributes(
    attributes: DataFrame, group_cols: Sequence[str], column_to_key: Mapping[str, str]
) -> DataFrame:
    """Pivot attributes to one row per group, with a column for each entry of ``column_to_key``.

    Each column holds its key's :func:`joined_value`. ``last_updated`` is the latest ``created_at`` of those
    keys, and ``key_count`` is the number of distinct keys, pivoted or not.
    """
    pivot_exprs = (
        f"{joined_value(sql_text(key))} AS {name}"
        for name, key in column_to_key.items()
    )
    collected = collect_attributes(attributes, group_cols, list(column_to_key.values()))
    return collected.selectExpr(
        *group_cols,
        *pivot_exprs,
        "array_max(entries.created_at) AS last_updated",
        "key_count",
    )


def exemptions(entities: DataFrame, attributes: DataFrame, policy: Policy) -> DataFrame:
    """Return the OAuth clients, which are exempt from warnings because their usage is not in the login log.

    A client has a blank endpoint in its current revision and a marker in any revision; both are found
    in one scan. Returns ``entity_id, current_revision, basis, marker_revision``.
    """
    is_marker_key = F.col("attr_key") == policy.marker_key
    is_endpoint_key = F.col("attr_key") == policy.endpoint_key
    oauth_flags = (
        attributes.filter(
            (is_marker_key & value_matches("present"))
            | (is_endpoint_key & value_matches("blank"))
        )
        .select(
            "entity_id",
            "revision",
            is_marker_key.alias("marker"),
            value_matches("filled").alias("filled"),
        )
        .distinct()
    )
    is_marker = F.col("marker")
    is_current = F.col("revision") == F.col("current_revision")
    basis = (
        F.when(F.bool_or(is_marker & is_current & F.col("filled")), CURRENT_MARKER)
        .when(F.bool_or(is_marker & is_current), EMPTY_MARKER)
        .when(F.bool_or(is_marker), OTHER_REVISION)
    )
    has_valid_basis = (
        F.col("basis") == CURRENT_MARKER
        if policy.strict_marker
        else F.col("basis").isNotNull()
    )
    return (
        lookup(
            oauth_flags, entities.select("entity_id", "current_revision"), "entity_id"
        )
        .groupBy("entity_id")
        .agg(
            F.max("current_revision").alias("current_revision"),
            F.bool_or(~is_marker & is_current).alias("blank_endpoint"),
            basis.alias("basis"),
            F.max(F.when(is_marker, F.col("revision"))).alias("marker_revision"),
        )
        .filter(F.col("blank_endpoint") & has_valid_basis)
        .drop("blank_endpoint")
    )
