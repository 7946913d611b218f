"""DuckDB SQL for connected components of linked entities under the default policy."""

from fallow.plans import candidates_sql as sets

_NAME_EDGES = """
SELECT DISTINCT entity_id, token
FROM (SELECT entity_id, unnest([entity_name, entity_uri]) AS token FROM entities LEFT JOIN revisions USING (entity_id))
WHERE token <> ''
"""

_EMAIL_EDGES = f"""
SELECT DISTINCT entity_id, {sets.ascii_lower("trim(attr_value, ' ')")} AS token
FROM ({sets.ATTRIBUTES_IN_FORCE})
WHERE regexp_full_match(attr_key, 'contacts:[012]:emailAddress') AND attr_value LIKE '%@%'
"""

# Label propagation: spread the minimum entity ID through shared tokens until convergence. Requires a ``links`` CTE.
_CONNECTED_COMPONENTS = """
grouped (entity_id, group_id) USING KEY (entity_id) AS (
    SELECT entity_id, entity_id FROM entities
    UNION ALL
    SELECT entity_id, min(offer)
    FROM (SELECT token, min(group_id) AS offer FROM grouped JOIN links USING (entity_id) GROUP BY 1)
    JOIN links USING (token) JOIN recurring.grouped known USING (entity_id)
    WHERE offer < known.group_id GROUP BY 1
)
"""

SERVICE_LINEAGES = f"""
WITH RECURSIVE links AS ({_NAME_EDGES}), {_CONNECTED_COMPONENTS}, lineages AS (
    SELECT group_id, count(DISTINCT entity_id) AS lineage_size, count(DISTINCT token) AS name_count,
           max((SELECT max(login_at) FROM {sets.LOGINS_BEFORE_RUN} WHERE entity_name = token)) AS last_login_at
    FROM grouped LEFT JOIN links USING (entity_id) GROUP BY 1
)
SELECT entity_id, group_id AS lineage_id, lineage_size, name_count, last_login_at
FROM grouped JOIN lineages USING (group_id)
"""

OWNER_GROUPS = f"""
WITH RECURSIVE links AS ({_EMAIL_EDGES}), {_CONNECTED_COMPONENTS}
SELECT group_id, count(DISTINCT entity_id) AS entity_count, count(DISTINCT token) AS address_count,
       count(DISTINCT entity_id) FILTER (reason IS NOT NULL) AS candidate_count,
       candidate_count = entity_count AS abandoned
FROM grouped JOIN links USING (entity_id) LEFT JOIN ({sets.EXPIRY_CANDIDATES}) USING (entity_id)
GROUP BY 1
"""

FALLBACK_CONTACTS = f"""
WITH RECURSIVE links AS ({_EMAIL_EDGES}), helpers AS (
    SELECT entity_id AS helper_id, email AS helper_email FROM ({sets.TECHNICAL_CONTACTS})
), reached (entity_id, hops, helper_id) USING KEY (entity_id) AS (
    SELECT helper_id, 0, helper_id FROM helpers
    UNION ALL
    SELECT entity_id, min(hops) + 1, min(offer)
    FROM (SELECT token, hops, min(helper_id) AS offer FROM reached JOIN links USING (entity_id) GROUP BY 1, 2)
    JOIN links USING (token) ANTI JOIN recurring.reached USING (entity_id)
    GROUP BY 1
)
SELECT entity_id, hops, helper_id, helper_email
FROM ({sets.EXPIRY_CANDIDATES}) LEFT JOIN reached USING (entity_id) LEFT JOIN helpers USING (helper_id)
WHERE hops IS DISTINCT FROM 0
"""
