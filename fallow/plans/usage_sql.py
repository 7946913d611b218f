"""DuckDB SQL equivalents of the usage reports under the default policy."""

from fallow.plans.candidates_sql import LOGINS_BEFORE_RUN, RUN_TIME, SCOPED_ENTITIES

_LOGIN_MONTH = "CAST(date_trunc('month', login_at) AS DATE)"

DORMANCY_TREND = f"""
WITH months AS (
    SELECT generate_series AS m FROM generate_series(TIMESTAMP '2021-12-01', {RUN_TIME}, INTERVAL 1 MONTH)
), standings AS (
    SELECT m, entity_id,
           CASE WHEN max(login_at) >= m - INTERVAL 180 DAY THEN 'active'
                WHEN max(login_at) IS NOT NULL THEN 'stale'
                WHEN created_at < m - INTERVAL 60 DAY THEN 'never_used'
                ELSE 'in_grace' END AS standing
    FROM months
    JOIN ({SCOPED_ENTITIES}) s ON created_at < m
    LEFT JOIN logins l ON l.entity_name = s.entity_name AND login_at < m
    GROUP BY m, entity_id, created_at
)
SELECT CAST(m AS DATE) AS month_start,
       count(*) FILTER (standing = 'active') AS active_count,
       count(*) FILTER (standing = 'stale') AS stale_count,
       count(*) FILTER (standing = 'never_used') AS never_used_count,
       count(*) FILTER (standing = 'in_grace') AS in_grace_count,
       count(*) FILTER (standing = 'active' AND was = 'stale') AS revived_count
FROM months
LEFT JOIN (SELECT *, lag(standing) OVER (PARTITION BY entity_id ORDER BY m) AS was FROM standings) USING (m)
WHERE m >= TIMESTAMP '2022-01-01'
GROUP BY m
"""

REGISTRATION_COHORTS = f"""
WITH members AS (
    SELECT entity_name, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
           unnest(range(date_diff('month', created_at, {RUN_TIME}))) AS months_on
    FROM ({SCOPED_ENTITIES}) WHERE created_at >= TIMESTAMP '2021-07-01' AND created_at < {RUN_TIME}
)
SELECT cohort_month, CAST(months_on AS INTEGER) AS month_offset, count(*) AS cohort_size,
       count(used_in) AS active_count, active_count / cohort_size AS active_share
FROM members m
LEFT JOIN (SELECT DISTINCT entity_name, {_LOGIN_MONTH} AS used_in FROM logins) u
       ON u.entity_name = m.entity_name AND used_in = cohort_month + to_months(months_on)
GROUP BY 1, 2
"""

TIME_TO_FIRST_LOGIN = f"""
WITH waits AS (
    SELECT created_at, (epoch_us(min(login_at)) - epoch_us(created_at)) // 1000000 AS wait
    FROM ({SCOPED_ENTITIES}) s
    LEFT JOIN {LOGINS_BEFORE_RUN} l ON l.entity_name = s.entity_name AND login_at >= created_at
    WHERE created_at < {RUN_TIME}
    GROUP BY entity_id, created_at
)
SELECT CAST(date_trunc('quarter', created_at) AS DATE) AS quarter_start, count(*) AS entity_count,
       count(wait) AS used_count, count(*) FILTER (wait <= 5184000) AS within_grace_count,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM waits GROUP BY 1
"""

BUSIEST_TEST_SERVICES = f"""
WITH dated AS (
    SELECT *, {_LOGIN_MONTH} AS month_start, count(*) OVER (PARTITION BY month_start) AS all_logins
    FROM {LOGINS_BEFORE_RUN}
), monthly AS (
    SELECT month_start, entity_id, all_logins, count(DISTINCT user_id) AS user_count, count(*) AS login_count
    FROM ({SCOPED_ENTITIES}) JOIN dated USING (entity_name) GROUP BY ALL
)
SELECT month_start, CAST(row_number() OVER ranking AS INTEGER) AS place, entity_id, user_count, login_count,
       login_count / all_logins AS login_share
FROM monthly
WINDOW ranking AS (PARTITION BY month_start ORDER BY user_count DESC, login_count DESC, entity_id)
QUALIFY place <= 10
"""

USAGE_TREND_FIT = f"""
WITH weekly AS (
    SELECT entity_id, week, count(login_at) AS logins
    FROM (SELECT *, unnest(range(26)) AS week FROM ({SCOPED_ENTITIES}))
    LEFT JOIN (
        SELECT *, (CAST(login_at AS DATE) - DATE '2024-01-01') // 7 AS week
        FROM logins WHERE login_at >= TIMESTAMP '2024-01-01'
    ) USING (entity_name, week)
    GROUP BY 1, 2
)
SELECT entity_id, CAST(sum(logins) AS BIGINT) AS login_count, round(regr_slope(logins, week), 6) + 0 AS slope,
       round(regr_intercept(logins, week), 6) + 0 AS intercept, slope < 0 AS fading
FROM weekly GROUP BY 1 HAVING sum(logins) > 0
"""

LOGINS_BY_REVISION = """
WITH starts AS (
    FROM revisions WHERE revised_at IS NOT NULL
    QUALIFY revision = max(revision) OVER (PARTITION BY entity_id, revised_at)
)
SELECT l.entity_id, revision, state, count(*) AS login_count, min(login_at) AS first_login_at,
       max(login_at) AS last_login_at
FROM (FROM entities JOIN logins USING (entity_name) WHERE login_at IS NOT NULL) l
ASOF JOIN starts s ON s.entity_id = l.entity_id AND login_at >= revised_at
GROUP BY ALL
"""
