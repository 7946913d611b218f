"""DuckDB SQL for reports on past warnings under the default policy."""

from fallow.plans.candidates_sql import LOGINS_BEFORE_RUN, RUN_TIME

PAST_WARNINGS = "SELECT entity_id, deadline, min(sent_at) AS warned_at FROM sent_notices GROUP BY ALL"

NOTICE_OUTCOMES = f"""
SELECT w.entity_id, deadline, warned_at, min(login_at) AS first_login_at,
       CASE WHEN count(e.entity_id) = 0 THEN 'unregistered'
            WHEN first_login_at < deadline THEN 'in_time'
            WHEN first_login_at IS NOT NULL THEN 'late'
            WHEN deadline > DATE '2024-07-01' THEN 'open'
            ELSE 'ignored' END AS outcome
FROM ({PAST_WARNINGS}) w
LEFT JOIN entities e ON e.entity_id = w.entity_id
LEFT JOIN {LOGINS_BEFORE_RUN} l ON l.entity_name = e.entity_name AND login_at > warned_at
GROUP BY 1, 2, 3
"""

MISTAKEN_NOTICES = f"""
SELECT entity_id, deadline, warned_at, count(*) AS login_count, max(login_at) AS last_login_at,
       min(received_at) AS first_received_at,
       CASE WHEN first_received_at > warned_at THEN 'late_arrival'
            WHEN first_received_at IS NULL THEN 'unknown'
            ELSE 'already_logged' END AS cause
FROM ({PAST_WARNINGS}) JOIN entities USING (entity_id) JOIN logins USING (entity_name)
WHERE login_at >= warned_at - INTERVAL 180 DAY AND login_at < warned_at
GROUP BY 1, 2, 3
"""

REMOVAL_IMPACT = f"""
SELECT idp_name, status, count(DISTINCT entity_id) AS service_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT login_number) AS login_count
FROM (SELECT *, row_number() OVER () AS login_number FROM {LOGINS_BEFORE_RUN})
JOIN entities USING (entity_name) JOIN warning_ledger USING (entity_id)
WHERE idp_name IS NOT NULL AND login_at >= {RUN_TIME} - INTERVAL 365 DAY
GROUP BY 1, 2
"""
