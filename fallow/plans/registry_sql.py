"""DuckDB SQL for the registry reports."""

from fallow.plans.candidates_sql import (
    ATTRIBUTES_IN_FORCE,
    ENTITIES_WITH_REVISION,
    IS_ENDPOINT,
    IS_MARKER,
    CONCATENATED_VALUES,
)

MAIN_ATTRIBUTES = f"""
{CONCATENATED_VALUES} FILTER (attr_key = 'name:en') AS display_name,
{CONCATENATED_VALUES} FILTER ({IS_ENDPOINT}) AS endpoint,
{CONCATENATED_VALUES} FILTER ({IS_MARKER}) AS marker
"""

CURRENT_PROFILES = f"""
SELECT entity_id, entity_name, revision, entity_uri, entity_type, state, newer_revisions,
       {MAIN_ATTRIBUTES}, count(DISTINCT attr_key) AS key_count
FROM (
    SELECT *, (SELECT count(*) FROM revisions n WHERE n.entity_id = c.entity_id AND n.revision > c.revision)
              AS newer_revisions
    FROM ({ENTITIES_WITH_REVISION}) c
)
LEFT JOIN ({ATTRIBUTES_IN_FORCE}) USING (entity_id, revision)
GROUP BY ALL
"""

REGISTRY_INTEGRITY = f"""
SELECT entity_id, problem, count(*) AS row_count
FROM (
    SELECT entity_id, 'dangling_pointer' AS problem FROM entities ANTI JOIN ({ENTITIES_WITH_REVISION}) USING (entity_id)
    UNION ALL SELECT entity_id, 'missing_name' FROM entities WHERE coalesce(entity_name, '') = ''
    UNION ALL SELECT entity_id, 'shared_name' FROM entities WHERE entity_name <> ''
              QUALIFY count(*) OVER (PARTITION BY entity_name) > 1
    UNION ALL SELECT entity_id, 'uri_differs' FROM ({ENTITIES_WITH_REVISION}) WHERE entity_name <> entity_uri
    UNION ALL SELECT entity_id, 'missing_created_at' FROM entities WHERE created_at IS NULL
    UNION ALL SELECT entity_id, 'orphan_revisions' FROM revisions ANTI JOIN entities USING (entity_id)
    UNION ALL SELECT entity_id, 'orphan_attributes' FROM entity_attributes
              ANTI JOIN revisions USING (entity_id, revision)
)
GROUP BY 1, 2
"""

ATTRIBUTE_CONFLICTS = f"""
SELECT entity_id, revision, attr_key, count(*) AS row_count,
       count(DISTINCT attr_value) + CAST(count(attr_value) < count(*) AS BIGINT) AS value_count,
       {CONCATENATED_VALUES} AS joined_value,
       coalesce(bool_or(current_revision = revision), false) AS is_current
FROM entity_attributes LEFT JOIN entities USING (entity_id)
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

ATTRIBUTE_CHANGES = f"""
WITH steps AS (
    SELECT entity_id, revision, lag(revision) OVER (PARTITION BY entity_id ORDER BY revision) AS previous_revision
    FROM revisions QUALIFY previous_revision IS NOT NULL
), stored AS (
    SELECT entity_id, revision AS held_in, attr_key, {CONCATENATED_VALUES} AS value FROM entity_attributes GROUP BY ALL
), earlier AS (
    FROM steps JOIN stored USING (entity_id) WHERE held_in = previous_revision
), later AS (
    FROM steps JOIN stored USING (entity_id) WHERE held_in = revision
)
SELECT entity_id, revision, attr_key, previous_revision,
       CASE WHEN earlier.held_in IS NULL THEN 'added' WHEN later.held_in IS NULL THEN 'removed'
            WHEN earlier.value IS DISTINCT FROM later.value THEN 'changed' END AS change_kind,
       earlier.value AS old_value, later.value AS new_value
FROM earlier FULL JOIN later USING (entity_id, revision, previous_revision, attr_key)
WHERE change_kind IS NOT NULL
"""
