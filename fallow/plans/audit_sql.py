"""DuckDB reference queries for the audit reports under the default policy."""

from fallow.plans import candidates_sql as sets
from fallow.plans.candidates_sql import ACTIVE_SINCE, RUN_TIME

_STAGES = {
    "scoped": sets.SCOPED_ENTITIES,
    "stale": sets.STALE_ENTITIES,
    "seen": sets.SEEN_ENTITIES,
    "aged": sets.AGED_ENTITIES,
    "exempt": sets.EXEMPT_ENTITIES,
    "never_used": sets.NEVER_USED_ENTITIES,
    "flagged": f"({sets.STALE_ENTITIES}) UNION ({sets.NEVER_USED_ENTITIES})",
    "candidates": sets.EXPIRY_CANDIDATES,
    "contactable": sets.CANDIDATE_CONTACTS,
}

STAGE_COUNTS = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS entity_count FROM ({query})"
    for stage, query in _STAGES.items()
)

STAGE_MEMBERS = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, entity_id, entity_name FROM entities SEMI JOIN ({query}) USING (entity_id)"
    for stage, query in _STAGES.items()
    if stage != "scoped"
)

ENTITY_VERDICTS = f"""
SELECT entity_id, last_login_at,
       CASE WHEN entity_id NOT IN (SELECT entity_id FROM ({sets.ENTITIES_WITH_REVISION})) THEN 'no_current_revision'
            WHEN entity_id NOT IN (SELECT entity_id FROM ({sets.SCOPED_ENTITIES})) THEN 'out_of_scope'
            WHEN last_login_at >= {ACTIVE_SINCE} AND last_login_at < {RUN_TIME} THEN 'active'
            WHEN (last_login_at IS NULL OR last_login_at >= {RUN_TIME})
                 AND (created_at IS NULL OR created_at >= {RUN_TIME} - INTERVAL 60 DAY) THEN 'in_grace'
            WHEN entity_id IN (SELECT entity_id FROM ({sets.EXEMPT_ENTITIES})) THEN 'exempt'
            WHEN entity_id NOT IN (SELECT entity_id FROM ({sets.CANDIDATE_CONTACTS})) THEN 'unreachable'
            WHEN entity_id IN (SELECT entity_id FROM warning_ledger) THEN 'already_listed'
            ELSE 'to_warn' END AS verdict
FROM ({sets.with_last_login("FROM entities")})
"""

EXEMPTION_REVIEW = f"""
WITH markers AS (
    SELECT entity_id,
           CASE WHEN bool_or(revision = current_revision AND a.attr_value <> '') THEN 'current_marker'
                WHEN bool_or(revision = current_revision) THEN 'empty_marker'
                ELSE 'other_revision' END AS basis,
           max(revision) AS marker_revision
    FROM ({sets.EXEMPT_ENTITIES})
    JOIN (FROM entity_attributes WHERE {sets.IS_MARKER} AND attr_value IS NOT NULL) a USING (entity_id)
    GROUP BY 1
), hidden AS (
    SELECT entity_id, 'stale' AS hidden_reason FROM ({sets.STALE_ENTITIES})
    UNION ALL SELECT entity_id, 'never_used' FROM ({sets.NEVER_USED_ENTITIES})
)
SELECT *, hidden_reason IS NOT NULL AND basis <> 'current_marker' AS lost_if_strict
FROM markers LEFT JOIN hidden USING (entity_id)
"""

DORMANCY_ROLLUP = f"""
WITH judged AS (
    SELECT entity_type, state, {sets.build_reason_sql(RUN_TIME)} AS reason,
           entity_id IN (SELECT entity_id FROM ({sets.EXEMPT_ENTITIES})) AS exempt
    FROM ({sets.with_last_login(sets.ENTITIES_WITH_REVISION)})
)
SELECT ['type_state', 'type', 'state', 'total'][grouping(entity_type, state) + 1] AS group_level,
       entity_type, state,
       count(*) AS entity_count,
       count(*) FILTER (reason = 'stale') AS stale_count,
       count(*) FILTER (reason = 'never_used') AS never_used_count,
       count(*) FILTER (exempt) AS exempt_count,
       count(reason) FILTER (NOT exempt) AS candidate_count
FROM judged GROUP BY CUBE (entity_type, state)
"""
