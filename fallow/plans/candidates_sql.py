"""DuckDB SQL for the candidate sets under the default policy."""

RUN_TIME = "TIMESTAMP '2024-07-01'"
ACTIVE_SINCE = "TIMESTAMP '2024-01-03'"
IS_RECENT = f"login_at >= {ACTIVE_SINCE} AND login_at < {RUN_TIME}"
IS_ENDPOINT = "attr_key = 'AssertionConsumerService:0:Location'"
IS_MARKER = "attr_key = 'coin:gadgetbaseurl'"
CONCATENATED_VALUES = "string_agg(attr_value, ',' ORDER BY attr_value)"
LOGINS_BEFORE_RUN = f"(SELECT * FROM logins WHERE login_at < {RUN_TIME})"

ENTITIES_WITH_REVISION = """
SELECT e.*, r.revision, r.entity_uri, r.entity_type, r.state
FROM entities e JOIN revisions r ON r.entity_id = e.entity_id AND r.revision = e.current_revision
"""

ATTRIBUTES_IN_FORCE = """
SELECT a.* FROM entity_attributes a JOIN entities e ON e.entity_id = a.entity_id AND e.current_revision = a.revision
"""

SCOPED_ENTITIES = f"{ENTITIES_WITH_REVISION} WHERE entity_type = 'saml20-sp' AND state = 'testaccepted'"

SEEN_ENTITIES = f"""
SELECT entity_id, current_revision, entity_name, max(login_at) AS last_login_at
FROM ({SCOPED_ENTITIES}) JOIN logins USING (entity_name)
GROUP BY ALL HAVING max(login_at) < {RUN_TIME}
"""

STALE_ENTITIES = f"SELECT * FROM ({SEEN_ENTITIES}) WHERE last_login_at < {ACTIVE_SINCE}"

AGED_ENTITIES = f"""
SELECT entity_id, current_revision, entity_name, created_at
FROM ({SCOPED_ENTITIES}) WHERE created_at < {RUN_TIME} - INTERVAL 60 DAY
"""

NEVER_USED_ENTITIES = (
    f"SELECT * FROM ({AGED_ENTITIES}) ANTI JOIN ({SEEN_ENTITIES}) USING (entity_id)"
)

EXEMPT_ENTITIES = f"""
SELECT DISTINCT entity_id, revision AS current_revision, attr_key, attr_value
FROM ({ATTRIBUTES_IN_FORCE})
WHERE {IS_ENDPOINT} AND attr_value = ''
  AND entity_id IN (SELECT entity_id FROM entity_attributes WHERE {IS_MARKER} AND attr_value IS NOT NULL)
"""

ALL_CONTACT_SLOTS = f"""
SELECT entity_id,
       CAST(split_part(attr_key, ':', 2) AS INTEGER) AS slot,
       {CONCATENATED_VALUES} FILTER (attr_key LIKE '%:emailAddress') AS email,
       {CONCATENATED_VALUES} FILTER (attr_key LIKE '%:contactType') AS contact_type,
       {CONCATENATED_VALUES} FILTER (attr_key LIKE '%:givenName') AS given_name,
       {CONCATENATED_VALUES} FILTER (attr_key LIKE '%:surName') AS surname,
       max(created_at) AS last_updated
FROM ({ATTRIBUTES_IN_FORCE})
WHERE regexp_full_match(attr_key, 'contacts:(0|[1-9][0-9]{{0,8}}):(emailAddress|contactType|givenName|surName)')
GROUP BY 1, 2
"""

IS_USABLE = "slot <= 2 AND contact_type = 'technical' AND email <> ''"

TECHNICAL_CONTACTS = f"""
SELECT *
FROM ({ALL_CONTACT_SLOTS})
LEFT JOIN (
    SELECT entity_id, {CONCATENATED_VALUES} AS display_name FROM ({ATTRIBUTES_IN_FORCE}) WHERE attr_key = 'name:en' GROUP BY 1
) USING (entity_id)
WHERE {IS_USABLE}
QUALIFY slot = min(slot) OVER (PARTITION BY entity_id)
"""


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters in an expression."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def build_reason_sql(
    run_time: str, inactive_days: int | str = 180, grace_days: int | str = 60
) -> str:
    """Return a CASE expression that derives the expiry reason from ``last_login_at`` and ``created_at``."""
    return f"""
    CASE WHEN last_login_at < {run_time} - to_days({inactive_days}) THEN 'stale'
         WHEN (last_login_at IS NULL OR last_login_at >= {run_time})
              AND created_at < {run_time} - to_days({grace_days}) THEN 'never_used' END
    """


def with_last_login(entities_sql: str, logins_table: str = "logins") -> str:
    """Return SQL that adds ``last_login_at`` to an entity query."""
    return f"""
    SELECT * FROM ({entities_sql})
    LEFT JOIN (SELECT entity_name, max(login_at) AS last_login_at FROM {logins_table} GROUP BY 1) USING (entity_name)
    """


def build_candidates_sql(run_time: str, logins_table: str = "logins") -> str:
    """Return SQL that selects the expiry candidates as of ``run_time``."""
    return f"""
    SELECT entity_id, current_revision, entity_name, created_at, last_login_at, {build_reason_sql(run_time)} AS reason
    FROM ({with_last_login(SCOPED_ENTITIES, logins_table)}) ANTI JOIN ({EXEMPT_ENTITIES}) USING (entity_id)
    WHERE reason IS NOT NULL
    """


EXPIRY_CANDIDATES = build_candidates_sql(RUN_TIME)

CANDIDATE_CONTACTS = f"""
SELECT entity_id, revision, state, entity_type, entity_uri, last_updated, display_name,
       slot, email, contact_type, given_name, surname
FROM ({TECHNICAL_CONTACTS})
JOIN ({ENTITIES_WITH_REVISION}) USING (entity_id)
SEMI JOIN ({EXPIRY_CANDIDATES}) USING (entity_id)
"""
