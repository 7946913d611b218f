"""Registry reports: current profiles, data quality checks, and change history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.text import comma_list, matching_labels
from fallow.operators.attributes import (
    count_copies,
    current_attributes,
    pivot_attributes,
    repeat_as_comma_list,
)
from fallow.operators.keyed import flag_keys, with_hash_join_hint, lookup
from fallow.operators.ordered import number_block, with_neighbours
from fallow.operators.partitions import task_count
from fallow.operators.registry import current_revisions
from fallow.policy import DEFAULT_POLICY, DISPLAY_NAME_KEY, Policy
from fallow.sources.scratch import materialize, scratch_scope
from fallow.sources.storage import UpsertTable, publish
from fallow.sources.tables import Source, Tables

REVISION_KEY = ["entity_id", "revision"]
ATTRIBUTE_KEY = [*REVISION_KEY, "attr_key"]

STATE_CHANGES_SCHEMA = {
    "entity_id": "bigint",
    "revision": "int",
    "entity_type": "string",
    "state": "string",
    "revised_at": "timestamp_ntz",
}
STATE_PERIODS_SCHEMA = {
    "entity_id": "bigint",
    "first_revision": "int",
    "last_revision": "int",
    "entity_type": "string",
    "state": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_latest": "boolean",
}


def current_profiles(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one wide row per entity with its current revision, main attributes, and attribute key count."""
    tables = Tables(spark, source)
    columns = {
        "display_name": DISPLAY_NAME_KEY,
        "endpoint": policy.endpoint_key,
        "marker": policy.marker_key,
    }
    # Descriptions and logos are large and only counted, so null out their values before the join.
    selected_value = F.when(
        F.col("attr_key").isin(*columns.values()), F.col("attr_value")
    )
    pruned_attributes = tables.attributes.withColumn("attr_value", selected_value)
    pivoted = pivot_attributes(
        current_attributes(tables.entities, pruned_attributes), ["entity_id"], columns
    )
    newer_revision_counts = (
        lookup(tables.revisions, tables.entities, "entity_id")
        .filter("revision > current_revision")
        .groupBy("entity_id")
        .agg(F.count("*").alias("newer_revisions"))
    )
    return (
        current_revisions(tables.entities, tables.revisions)
        .select(
            "entity_id", "entity_name", "revision", "entity_uri", "entity_type", "state"
        )
        .join(newer_revision_counts, "entity_id", "left")
        .join(pivoted.select("entity_id", *columns, "key_count"), "entity_id", "left")
        .fillna({"newer_revisions": 0, "key_count": 0})
    )


def registry_integrity(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write integrity violations that make a run drop or misclassify entities. A valid registry yields no rows."""
    tables = Tables(spark, source)
    name = F.col("entity_name")
    duplicates = (
        tables.entities.filter(name != "")
        .groupBy("entity_name")
        .count()
        .filter("count > 1")
    )
    entities = lookup(
        current_revisions(tables.entities, tables.revisions, "left"),
        duplicates,
        "entity_name",
        "left",
    )
    problems = matching_labels(
        dangling_pointer=F.col("revision").isNull(),
        missing_name=name.isNull() | (name == ""),
        shared_name=F.col("count").isNotNull(),
        uri_differs=name != F.col("entity_uri"),
        missing_created_at=F.col("created_at").isNull(),
    )

    def count_orphans(
        child_df: DataFrame, parent_df: DataFrame, join_keys: list[str], problem: str
    ) -> DataFrame:
        orphans = (
            child_df.groupBy(*join_keys).count().join(parent_df, join_keys, "left_anti")
        )
        return orphans.groupBy("entity_id").agg(
            F.lit(problem).alias("problem"), F.sum("count").alias("row_count")
        )

    findings = [
        entities.select(
            "entity_id",
            F.explode(problems).alias("problem"),
            F.lit(1).cast("bigint").alias("row_count"),
        ),
        count_orphans(
            tables.revisions, tables.entities, ["entity_id"], "orphan_revisions"
        ),
        count_orphans(
            tables.attributes, tables.revisions, REVISION_KEY, "orphan_attributes"
        ),
    ]
    return publish(
        reduce(DataFrame.unionByName, findings), out_dir, "registry_findings"
    )


def attribute_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return attribute keys duplicated within a revision, with the concatenated value that a run reads for each.

    Duplicate keys are detected without reading the value column; values are then compared only for those keys.
    """
    tables = Tables(spark, source)
    duplicate_keys = materialize(
        tables.attributes.groupBy(*ATTRIBUTE_KEY).count().filter("count > 1")
    )
    conflicts = (
        count_copies(
            lookup(tables.attributes, duplicate_keys, ATTRIBUTE_KEY, "left_semi"),
            REVISION_KEY,
        )
        .withColumn("text", repeat_as_comma_list(F.col("attr_value"), F.col("copies")))
        .groupBy(*ATTRIBUTE_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("value_count"),
            comma_list("text", order_by="attr_value").alias("joined_value"),
        )
    )
    current_revision_keys = tables.entities.withColumnRenamed(
        "current_revision", "revision"
    )
    return flag_keys(conflicts, current_revision_keys, "is_current", REVISION_KEY)


def attribute_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return a change log of attributes added, changed, or removed between consecutive revisions.

    Old and new values are co-located in a single shuffle, whose partition count scales with the attribute row count.
    """
    tables = Tables(spark, source)
    revision_keys = tables.revisions.select(*REVISION_KEY)
    adjacent_revisions = materialize(
        with_neighbours(
            revision_keys,
            ["entity_id"],
            "revision",
            number_block("revision"),
            ["revision"],
        )
        .selectExpr(
            *REVISION_KEY, "previous.revision AS before", "following.revision AS after"
        )
        .filter("before IS NOT NULL OR after IS NOT NULL")
    )
    # Emit each row twice: as the new value for its own revision and as the old value for the next revision.
    diff_sides = F.expr(
        "inline(array(struct(before AS previous_revision, revision, true AS is_new),"
        " struct(revision AS previous_revision, after AS revision, false AS is_new)))"
    )
    diff_key = [*ATTRIBUTE_KEY, "previous_revision"]
    value = F.col("attr_value")
    change_kind = (
        F.when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .otherwise("changed")
    )
    return (
        lookup(
            tables.attributes,
            with_hash_join_hint(adjacent_revisions, adjacent_revisions.count()),
            REVISION_KEY,
        )
        .select("entity_id", "attr_key", value, diff_sides)
        .filter("previous_revision IS NOT NULL AND revision IS NOT NULL")
        .repartition(task_count(spark, 2 * tables.attributes.count()), *ATTRIBUTE_KEY)
        .groupBy(*diff_key, value)
        .agg(F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
        .withColumns(
            {
                f"{side}_text": repeat_as_comma_list(value, F.col(side))
                for side in ("old", "new")
            }
        )
        .groupBy(*diff_key)
        .agg(
            change_kind.alias("change_kind"),
            comma_list("old_text", order_by="attr_value").alias("old_value"),
            comma_list("new_text", order_by="attr_value").alias("new_value"),
        )
        .filter("change_kind <> 'changed' OR old_value IS DISTINCT FROM new_value")
    )


def build_state_periods(revisions: DataFrame) -> DataFrame:
    """Collapse each entity's consecutive revisions with the same type and state into periods (gaps and islands)."""
    block = number_block("revision")

    def differs_from(neighbour: str) -> str:
        return f"{neighbour} IS NULL OR NOT ({neighbour}.entity_type <=> entity_type AND {neighbour}.state <=> state)"

    windowed = with_neighbours(
        revisions,
        ["entity_id"],
        "revision",
        block,
        ["entity_type", "state", "revised_at"],
    )
    boundaries = windowed.selectExpr(
        *STATE_CHANGES_SCHEMA,
        f"{differs_from('previous')} AS opens",
        f"{differs_from('following')} AS closes",
        "struct(revision AS last_revision, following.revised_at AS valid_to, following IS NULL AS is_latest) AS ending",
    ).filter("opens OR closes")
    # Only boundary rows remain, so each period ends on either its opening row or the next row.
    return (
        with_neighbours(
            materialize(boundaries), ["entity_id"], "revision", block, ["ending"]
        )
        .filter("opens")
        .withColumn("ending", F.expr("IF(closes, ending, following.ending)"))
        .selectExpr(
            "*", "revision AS first_revision", "revised_at AS valid_from", "ending.*"
        )
        .select(*STATE_PERIODS_SCHEMA)
    )


class StateHistory:
    """An SCD Type 2 table tracking each entity's type and state.

    A late-arriving revision can split an existing period, so all ingested revisions are stored as well. Each
    batch rebuilds periods only for the affected entities.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._revisions = UpsertTable(
            spark, f"{path}/revisions", STATE_CHANGES_SCHEMA, REVISION_KEY
        )
        self._periods = UpsertTable(
            spark,
            f"{path}/periods",
            STATE_PERIODS_SCHEMA,
            ["entity_id", "first_revision"],
        )

    def merge(self, batch_id: int | str, revisions: DataFrame) -> None:
        """Merge a batch of revisions, which may arrive out of order. Reprocessing a batch or revision is idempotent."""
        if self._periods.has(batch_id):
            return
        self._revisions.upsert(batch_id, revisions)
        affected_ids = revisions.select("entity_id")
        with scratch_scope(revisions.sparkSession):
            rebuilt_periods = build_state_periods(self._revisions.read(affected_ids))
            self._periods.upsert(
                batch_id, rebuilt_periods, delete=self._periods.read(affected_ids)
            )

    def read(self) -> DataFrame:
        """Return the state periods for all entities."""
        return self._periods.read()
