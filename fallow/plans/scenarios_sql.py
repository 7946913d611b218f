"""DuckDB SQL for the scenarios based on the default policy."""

from fallow.plans import candidates_sql as sets
from fallow.plans.candidates_sql import (
    LOGINS_BEFORE_RUN,
    RUN_TIME,
    build_reason_sql,
    with_last_login,
)

WARNABLE_ENTITIES = f"SELECT * FROM ({sets.SCOPED_ENTITIES}) ANTI JOIN ({sets.EXEMPT_ENTITIES}) USING (entity_id)"

POLICY_CANDIDATES = f"""
SELECT policy_id, entity_id, {build_reason_sql(RUN_TIME, "inactive_days", "grace_days")} AS reason, last_login_at,
       DATE '2024-07-01' + notice_days AS deadline
FROM ({with_last_login(sets.ENTITIES_WITH_REVISION)})
ANTI JOIN ({sets.EXEMPT_ENTITIES}) USING (entity_id)
JOIN run_policies ON entity_type LIKE type_pattern AND state LIKE state_pattern
WHERE reason IS NOT NULL
"""

THRESHOLD_SWEEP = f"""
WITH services AS (
    SELECT created_at, last_login_at, email
    FROM ({with_last_login(WARNABLE_ENTITIES)}) LEFT JOIN ({sets.TECHNICAL_CONTACTS}) USING (entity_id)
    UNION ALL SELECT NULL, NULL, NULL
), judged AS (
    SELECT *, {build_reason_sql(RUN_TIME, "inactive_days", "grace_days")} AS reason
    FROM (SELECT *, unnest([0, 30, 60, 90, 180]) AS grace_days
          FROM (SELECT *, unnest([30, 60, 90, 180, 270, 365]) AS inactive_days FROM services))
)
SELECT inactive_days, grace_days,
       count(*) FILTER (reason = 'stale') AS stale_count,
       count(*) FILTER (reason = 'never_used') AS never_used_count,
       count(reason) FILTER (email IS NOT NULL) AS contactable_count
FROM judged GROUP BY 1, 2
"""

_PAST = "TIMESTAMP '2024-03-01'"

CANDIDATES_AT_PAST_TIME = f"""
WITH known_logins AS (
    FROM logins WHERE login_at < {_PAST} AND received_at < {_PAST}
), known_attributes AS (
    FROM entity_attributes WHERE created_at < {_PAST}
), known_entities AS (
    FROM entities JOIN revisions USING (entity_id)
    WHERE created_at < {_PAST} AND revised_at < {_PAST}
    QUALIFY revision = max(revision) OVER (PARTITION BY entity_id)
), exempt AS (
    FROM known_attributes
    WHERE {sets.IS_ENDPOINT} AND attr_value = ''
      AND entity_id IN (SELECT entity_id FROM known_attributes WHERE {sets.IS_MARKER} AND attr_value IS NOT NULL)
)
SELECT entity_id, revision, last_login_at, {build_reason_sql(_PAST)} AS reason
FROM ({with_last_login("FROM known_entities", "known_logins")}) ANTI JOIN exempt USING (entity_id, revision)
WHERE entity_type = 'saml20-sp' AND state = 'testaccepted' AND reason IS NOT NULL
"""

UPCOMING_EXPIRIES = f"""
SELECT entity_id,
       CASE WHEN last_login_at IS NULL THEN 'never_used' ELSE 'stale' END AS reason,
       CASE reason WHEN 'stale' THEN last_login_at + INTERVAL 180 DAY ELSE created_at + INTERVAL 60 DAY END AS due_at,
       email
FROM ({with_last_login(WARNABLE_ENTITIES, LOGINS_BEFORE_RUN)}) LEFT JOIN ({sets.TECHNICAL_CONTACTS}) USING (entity_id)
WHERE due_at >= {RUN_TIME} AND due_at < {RUN_TIME} + INTERVAL 30 DAY
"""

DORMANT_IDENTITY_PROVIDERS = f"""
SELECT entity_id, state, {build_reason_sql(RUN_TIME)} AS reason, last_login_at, service_count
FROM (
    SELECT entity_id, state, created_at, max(login_at) AS last_login_at, count(DISTINCT l.entity_name) AS service_count
    FROM ({sets.ENTITIES_WITH_REVISION}) p LEFT JOIN {LOGINS_BEFORE_RUN} l ON l.idp_name = p.entity_name
    WHERE entity_type = 'saml20-idp' AND state IN ('testaccepted', 'prodaccepted')
    GROUP BY ALL
)
WHERE reason IS NOT NULL
"""
