"""DuckDB SQL for the exact equivalents of the approximate reports under the default policy."""

from fallow.plans.candidates_sql import (
    AGED_ENTITIES,
    LOGINS_BEFORE_RUN,
    IS_RECENT,
    SCOPED_ENTITIES,
)

EXACT_SERVICE_USERS = f"""
SELECT entity_id, count(*) AS login_count, max(login_at) AS last_login_at, count(DISTINCT user_id) AS user_count
FROM ({SCOPED_ENTITIES}) JOIN logins USING (entity_name) WHERE {IS_RECENT} GROUP BY 1
"""

EXACT_ROLLING_USERS = f"""
SELECT entity_name, CAST(date_trunc('month', login_at) + to_months(months_on) AS DATE) AS month_start,
       CAST(count(DISTINCT months_on) AS INTEGER) AS active_months, count(DISTINCT user_id) AS user_count
FROM (SELECT *, unnest(range(6)) AS months_on FROM {LOGINS_BEFORE_RUN})
WHERE entity_name IS NOT NULL AND user_id IS NOT NULL AND month_start <= DATE '2024-06-01'
GROUP BY 1, 2
"""

EXACT_UNUSED = f"""
SELECT entity_id, entity_name, created_at FROM ({AGED_ENTITIES}) ANTI JOIN {LOGINS_BEFORE_RUN} USING (entity_name)
"""
