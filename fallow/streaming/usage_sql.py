"""DuckDB reference queries for the usage streams' results after the full log is read, under the default policy."""

from fallow.plans.candidates_sql import ACTIVE_SINCE, LOGINS_BEFORE_RUN

STREAM_DAILY_USAGE = """
SELECT entity_name, CAST(login_at AS DATE) AS login_date, count(*) AS login_count, max(login_at) AS last_login_at
FROM (
    SELECT DISTINCT entity_name, login_at, idp_name, user_id FROM logins
    WHERE entity_name IS NOT NULL AND received_at BETWEEN login_at AND login_at + INTERVAL 7 DAY
)
GROUP BY 1, 2
"""

STREAM_USAGE_PERIODS = f"""
WITH linked AS (
    SELECT entity_name, login_at, lag(login_at) OVER (PARTITION BY entity_name ORDER BY login_at) AS previous_at
    FROM {LOGINS_BEFORE_RUN} WHERE entity_name IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (login_at > previous_at + INTERVAL 180 DAY)
              OVER (PARTITION BY entity_name ORDER BY login_at) AS period
    FROM linked
)
SELECT entity_name, min(login_at) AS period_start, max(login_at) AS period_end, count(*) AS login_count,
       period_end < {ACTIVE_SINCE} AS went_idle
FROM numbered GROUP BY entity_name, period
"""
