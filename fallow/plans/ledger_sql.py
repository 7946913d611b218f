"""DuckDB SQL for the ledger reports under the default policy."""

from fallow.plans.candidates_sql import (
    ENTITIES_WITH_REVISION,
    EXPIRY_CANDIDATES,
    with_last_login,
)

REMOVAL_QUEUE = f"""
SELECT entity_id, e.entity_name, entity_uri, state, last_login_at,
       CASE WHEN entity_id NOT IN (SELECT entity_id FROM entities) THEN 'gone'
            WHEN entity_id IN (SELECT entity_id FROM ({EXPIRY_CANDIDATES})) THEN 'remove'
            ELSE 'review' END AS advice
FROM warning_ledger
LEFT JOIN ({with_last_login("FROM entities")}) e USING (entity_id)
LEFT JOIN ({ENTITIES_WITH_REVISION}) USING (entity_id)
WHERE status = 'removable'
"""

_ENTITY_NOTICES = "FROM sent_notices n WHERE n.entity_id = l.entity_id"
_AUDIT_CHECKS = {
    "unregistered": "entity_id NOT IN (SELECT entity_id FROM entities)",
    "never_notified": f"NOT EXISTS ({_ENTITY_NOTICES})",
    "no_deadline": "status = 'pending' AND deadline IS NULL",
    "overdue": "status = 'pending' AND deadline < DATE '2024-07-01'",
    "deadline_differs": f"""status = 'pending' AND deadline IS NOT NULL
                            AND EXISTS ({_ENTITY_NOTICES}) AND NOT EXISTS ({_ENTITY_NOTICES} AND n.deadline = l.deadline)""",
}

LEDGER_AUDIT = " UNION ALL ".join(
    f"SELECT entity_id, '{problem}' AS problem, status, deadline FROM warning_ledger l WHERE {condition}"
    for problem, condition in _AUDIT_CHECKS.items()
)

REGISTRY_PURGE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) - count(status) AS rows_kept, count(status) AS rows_archived,
           count(DISTINCT entity_id) FILTER (status IS NOT NULL) AS ids_archived
    FROM {table} LEFT JOIN (FROM warning_ledger WHERE status = 'removable') USING (entity_id)
    """ for table in ("entities", "revisions", "entity_attributes"))
