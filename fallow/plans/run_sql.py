"""DuckDB SQL for ledger transitions under the default policy."""

from fallow.plans.candidates_sql import (
    LOGINS_BEFORE_RUN,
    RUN_TIME,
    TECHNICAL_CONTACTS,
    build_candidates_sql,
)
from fallow.plans.state_sql import ENTRY_VALUE, STATE_IMPORT

# Both rules require the columns ``was`` (the previous status), ``due_on``, ``contactable`` and ``run_date``.
EXACT_DAY_RULE = """
CASE WHEN was = 'removable' THEN 'kept'
     WHEN was = 'pending' AND due_on = run_date THEN 'promoted'
     WHEN was = 'pending' AND contactable THEN 'carried'
     WHEN was = 'pending' THEN 'released'
     WHEN contactable THEN 'opened' END
"""
RECHECKED_RULE = """
CASE WHEN was = 'removable' THEN 'kept'
     WHEN was = 'pending' AND NOT contactable THEN 'released'
     WHEN was = 'pending' AND due_on <= run_date THEN 'promoted'
     WHEN was = 'pending' THEN 'carried'
     WHEN contactable THEN 'opened' END
"""
NEW_ENTRY = """
CASE WHEN transition IN ('kept', 'promoted') THEN 'removable'
     WHEN transition <> 'released' THEN 'pending' END AS status,
CASE transition WHEN 'opened' THEN run_date + 14 WHEN 'carried' THEN due_on END AS deadline
"""


def build_transitions_sql(
    ledger_sql: str,
    run_time: str = RUN_TIME,
    rule: str = EXACT_DAY_RULE,
    log: str = "logins",
) -> str:
    """Build SQL that computes one run's transitions for the ledger selected by ``ledger_sql``."""
    return f"""
    SELECT entity_id, {rule} AS transition, {NEW_ENTRY}, CASE WHEN was IS NULL THEN email END AS contact_email
    FROM (
        SELECT entity_id, status AS was, deadline AS due_on, email, email IS NOT NULL AS contactable,
               CAST({run_time} AS DATE) AS run_date
        FROM ({ledger_sql})
        FULL JOIN (FROM ({TECHNICAL_CONTACTS}) SEMI JOIN ({build_candidates_sql(run_time, log)}) USING (entity_id))
        USING (entity_id)
    )
    """


EXPIRY_RUN = build_transitions_sql("FROM warning_ledger")

EXPIRY_RUN_RECHECKED = f"""
SELECT * EXCLUDE (contact_email) FROM ({build_transitions_sql("FROM warning_ledger", rule=RECHECKED_RULE, log=LOGINS_BEFORE_RUN)})
"""

EXPIRY_RUN_JSON_STATE = f"""
SELECT CAST(entity_id AS VARCHAR) AS entry_key, status AS file_kind, {ENTRY_VALUE} AS entry_value
FROM ({build_transitions_sql(STATE_IMPORT)}) WHERE status IS NOT NULL
"""
