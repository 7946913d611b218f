"""DuckDB reference queries for the activity streams' results after the full log is read, under the default policy."""

from fallow.plans.candidates_sql import EXPIRY_CANDIDATES, IS_RECENT
from fallow.plans.steps_sql import LAST_LOGINS

STREAM_LAST_ACTIVITY = LAST_LOGINS

STREAM_EXPIRY_CANDIDATES = (
    f"SELECT entity_id, last_login_at, reason FROM ({EXPIRY_CANDIDATES})"
)

STREAM_WARNED_LOGINS = f"""
SELECT DISTINCT entity_id, CAST(login_at AS DATE) AS login_date, status,
       CASE status WHEN 'removable' THEN 'stop_removal' ELSE 'release' END AS advice
FROM warning_ledger JOIN entities USING (entity_id) JOIN logins USING (entity_name)
WHERE {IS_RECENT}
"""
