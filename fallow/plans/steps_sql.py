"""DuckDB SQL equivalents of the individual pipeline steps under the default policy."""

from fallow.plans import candidates_sql as sets
from fallow.plans import notices_sql, state_sql
from fallow.plans.candidates_sql import IS_ENDPOINT, IS_MARKER, RUN_TIME
from fallow.plans.outcomes_sql import PAST_WARNINGS
from fallow.plans.registry_sql import MAIN_ATTRIBUTES
from fallow.plans.run_sql import EXPIRY_RUN

_CONTACT = "entity_id, slot, email, contact_type, given_name, surname"

REGISTERED_ENTITIES = "SELECT * FROM entities"

ENTITIES_WITH_REVISION = sets.ENTITIES_WITH_REVISION

FIRST_REVISIONS = "SELECT * FROM revisions QUALIFY revision = min(revision) OVER (PARTITION BY entity_id)"

ENTITIES_PAST_GRACE = (
    f"SELECT * FROM entities WHERE created_at < {RUN_TIME} - INTERVAL 60 DAY"
)

LAST_LOGINS = """
SELECT entity_name, max(login_at) AS last_login_at
FROM logins WHERE entity_name IS NOT NULL GROUP BY 1 HAVING count(login_at) > 0
"""

IDLE_NAMES = f"SELECT * FROM ({LAST_LOGINS}) WHERE last_login_at < {sets.ACTIVE_SINCE}"

USED_ENTITIES = f"SELECT entity_name, * EXCLUDE (entity_name) FROM entities JOIN ({LAST_LOGINS}) USING (entity_name)"

AGED_BUT_UNSEEN = sets.NEVER_USED_ENTITIES

FLAGGED_ENTITIES = (
    f"({sets.STALE_ENTITIES}) UNION ALL BY NAME ({sets.NEVER_USED_ENTITIES})"
)

ATTRIBUTES_IN_FORCE = sets.ATTRIBUTES_IN_FORCE

DECIDING_ATTRIBUTES = f"FROM entity_attributes WHERE {IS_ENDPOINT} OR {IS_MARKER} OR starts_with(attr_key, 'contacts:')"

BLANK_ATTRIBUTES = "SELECT * FROM entity_attributes WHERE attr_value = ''"

ENDPOINTS_OF_MARKED_ENTITIES = f"""
SELECT * FROM entity_attributes
SEMI JOIN (FROM entity_attributes WHERE {IS_MARKER} AND attr_value IS NOT NULL) USING (entity_id)
WHERE {IS_ENDPOINT}
"""

REVISION_PROFILES = f"""
SELECT entity_id, revision, {MAIN_ATTRIBUTES}, max(created_at) AS last_updated, count(DISTINCT attr_key) AS key_count
FROM entity_attributes WHERE attr_key = 'name:en' OR {IS_ENDPOINT} OR {IS_MARKER} GROUP BY 1, 2
"""

CONTACTS_OF_CANDIDATES = f"""
SELECT {_CONTACT} FROM ({sets.ALL_CONTACT_SLOTS}) SEMI JOIN ({sets.EXPIRY_CANDIDATES}) USING (entity_id) WHERE slot <= 2
"""

ALL_USABLE_CONTACTS = (
    f"SELECT {_CONTACT} FROM ({sets.ALL_CONTACT_SLOTS}) WHERE {sets.IS_USABLE}"
)

CHOSEN_CONTACTS = f"SELECT {_CONTACT} FROM ({sets.TECHNICAL_CONTACTS})"

UNWARNED_CONTACTS = notices_sql.UNWARNED_CONTACTS

NOTICE_INPUTS = f"SELECT entity_id, entity_uri, email, given_name, surname FROM ({UNWARNED_CONTACTS})"

NOTICE_ROUTES = f"SELECT entity_id, email, {notices_sql.DESK_RECIPIENT_COLUMNS}, {notices_sql.SENDER_COLUMNS} FROM ({UNWARNED_CONTACTS})"

OPENED_ENTRIES = f"SELECT entity_id, status, deadline FROM ({EXPIRY_RUN}) WHERE transition = 'opened'"

CARRIED_ENTRIES = f"SELECT entity_id, status, deadline FROM ({EXPIRY_RUN}) WHERE transition = 'carried'"

RELEASED_ENTRIES = f"""
SELECT entity_id, l.deadline AS earlier_deadline
FROM warning_ledger l JOIN ({EXPIRY_RUN}) USING (entity_id) WHERE transition = 'released'
"""

DRY_RUN = f"""
SELECT entity_id, status, deadline, CASE WHEN transition = 'opened' THEN 'desk@registry.example' END AS to_address
FROM ({EXPIRY_RUN}) WHERE status IS NOT NULL
"""

ADOPT_LEDGER = STARTING_LEDGER = "SELECT * FROM warning_ledger"

LEDGER_IN_STATE_FILES = state_sql.STATE_IMPORT

LEDGER_DOCUMENTS = state_sql.build_documents_sql(
    "entity_id // 100000 - CAST(entity_id % 100000 < 0 AS BIGINT)"
)

REMOVABLE_ID_EXPORT = f"""
SELECT id_list FROM ({state_sql.build_id_lists_sql("FROM warning_ledger WHERE status = 'removable'")})
"""

WARNING_CUTOFFS = f"""
SELECT *, warned_at - INTERVAL 180 DAY AS idle_cutoff, warned_at - INTERVAL 60 DAY AS age_cutoff FROM ({PAST_WARNINGS})
"""

WARNING_DEADLINES = (
    f"SELECT *, CAST(warned_at AS DATE) + 14 AS policy_deadline FROM ({PAST_WARNINGS})"
)
