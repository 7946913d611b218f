"""DuckDB SQL for a run's warnings under the default policy, excluding message bodies and message IDs."""

from fallow.plans.candidates_sql import (
    CANDIDATE_CONTACTS,
    EXPIRY_CANDIDATES,
    ascii_lower,
)

UNWARNED_CONTACTS = (
    f"SELECT * FROM ({CANDIDATE_CONTACTS}) ANTI JOIN warning_ledger USING (entity_id)"
)

DESK_RECIPIENT_COLUMNS = (
    "'desk@registry.example' AS to_address, 'Service Desk' AS to_name"
)
SENDER_COLUMNS = (
    "'noreply@registry.example' AS from_address, 'Service Registry' AS from_name"
)

DESK_ENVELOPES = f"""
SELECT entity_id, DATE '2024-07-15' AS deadline, {DESK_RECIPIENT_COLUMNS}, {SENDER_COLUMNS}, 'Connection expired' AS subject
FROM ({UNWARNED_CONTACTS})
"""

CONTACT_ENVELOPES = f"""
SELECT entity_id, DATE '2024-07-15' AS deadline, email AS to_address, concat(given_name, ' ', surname) AS to_name,
       {SENDER_COLUMNS}, 'Connection expired' AS subject
FROM ({UNWARNED_CONTACTS})
"""

CONTACT_DIGEST = f"""
SELECT {ascii_lower("trim(email, ' ')")} AS to_address,
       count(*) AS entity_count,
       count(*) FILTER (reason = 'stale') AS stale_count,
       count(*) FILTER (reason = 'never_used') AS never_used_count,
       string_agg(entity_id, ',' ORDER BY entity_id) AS entity_ids
FROM ({UNWARNED_CONTACTS}) JOIN ({EXPIRY_CANDIDATES}) USING (entity_id)
GROUP BY 1
"""

OUTBOX_MERGE = f"""
SELECT entity_id, deadline,
       CASE WHEN count(message_id) > 0 THEN 'sent' ELSE 'queued' END AS delivery,
       count(DISTINCT message_id) AS message_count,
       min(sent_at) AS first_sent_at,
       count(email) > 0 AS in_this_run
FROM sent_notices
FULL JOIN (SELECT entity_id, email, DATE '2024-07-15' AS deadline FROM ({UNWARNED_CONTACTS}))
USING (entity_id, deadline)
GROUP BY 1, 2
"""
