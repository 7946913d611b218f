"""DuckDB SQL for the name mismatch reports under the default policy."""

from fallow.plans.candidates_sql import EXPIRY_CANDIDATES, IS_RECENT, ascii_lower

_NORMALIZED_NAME = ascii_lower("rtrim(trim(entity_name, ' '), '/')")

MISSPELLED_NAME_ACTIVITY = f"""
SELECT entity_id, reason, count(DISTINCT l.entity_name) AS spelling_count, count(*) AS login_count,
       max(login_at) AS last_login_at
FROM (SELECT *, {_NORMALIZED_NAME} AS fold FROM ({EXPIRY_CANDIDATES})) c
JOIN (SELECT *, {_NORMALIZED_NAME} AS fold FROM logins WHERE {IS_RECENT}) l USING (fold)
WHERE fold <> '' AND l.entity_name <> c.entity_name
GROUP BY 1, 2
"""

OTHER_URI_ACTIVITY = f"""
WITH other_uris AS (
    SELECT DISTINCT entity_id, entity_uri, EXISTS (FROM entities e WHERE e.entity_name = entity_uri) AS name_taken
    FROM ({EXPIRY_CANDIDATES}) JOIN revisions USING (entity_id)
    WHERE entity_uri <> '' AND (entity_name IS NULL OR entity_name <> entity_uri)
)
SELECT entity_id, entity_uri, count(*) AS login_count, max(login_at) AS last_login_at, name_taken
FROM other_uris JOIN logins ON entity_name = entity_uri
WHERE {IS_RECENT}
GROUP BY ALL
"""

UNREGISTERED_LOGIN_NAMES = """
SELECT entity_name, count(*) AS login_count, min(login_at) AS first_login_at, max(login_at) AS last_login_at,
       (SELECT min(entity_id) FROM revisions WHERE entity_uri = entity_name) AS former_owner_id
FROM logins ANTI JOIN entities USING (entity_name)
WHERE entity_name IS NOT NULL
GROUP BY entity_name
"""
