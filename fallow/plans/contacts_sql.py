"""DuckDB SQL for the contact reports under the default policy."""

from fallow.plans import candidates_sql as sets

CONTACT_SLOTS = f"SELECT * EXCLUDE (last_updated), coalesce({sets.IS_USABLE}, false) AS usable FROM ({sets.ALL_CONTACT_SLOTS})"

CONTACT_DIRECTORY = f"""
SELECT entity_id,
       row_number() OVER (ORDER BY entity_type NULLS FIRST, state NULLS FIRST, display_name NULLS FIRST, entity_id)
           AS list_position,
       entity_type, state, display_name, slot, email
FROM ({sets.TECHNICAL_CONTACTS}) JOIN ({sets.ENTITIES_WITH_REVISION}) USING (entity_id)
"""

SORTED_CONTACTS = f"SELECT * EXCLUDE (list_position) FROM ({CONTACT_DIRECTORY}) ORDER BY list_position"

UNREACHABLE_CANDIDATES = f"""
SELECT entity_id, reason,
       CASE WHEN count(slot) = 0 THEN 'no_contacts'
            WHEN bool_or(slot > 2 AND contact_type = 'technical' AND email <> '') THEN 'slot_too_high'
            WHEN bool_or(contact_type = 'technical') THEN 'missing_email'
            WHEN bool_or({sets.ascii_lower("contact_type")} LIKE '%technical%') THEN 'garbled_type'
            ELSE 'no_technical' END AS cause,
       arg_min(email, slot) FILTER (email LIKE '%@%') AS other_email
FROM ({sets.EXPIRY_CANDIDATES}) LEFT JOIN ({CONTACT_SLOTS}) USING (entity_id)
GROUP BY 1, 2 HAVING count(*) FILTER (usable) = 0
"""
