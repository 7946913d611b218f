"""DuckDB SQL for the login log quality checks under the default policy."""

from fallow.plans.candidates_sql import RUN_TIME

LOGIN_LOG_COMPACTION = f"""
SELECT coalesce(strftime(login_at, '%Y-%m'), 'none') AS login_month,
       count(DISTINCT (entity_name, login_at, idp_name, user_id)) FILTER (good) AS kept_rows,
       count(*) FILTER (good) - kept_rows AS duplicate_rows,
       count(*) FILTER (NOT good) AS rejected_rows,
       count(DISTINCT entity_name) FILTER (good) AS name_count
FROM (SELECT *, coalesce(entity_name <> '' AND login_at < {RUN_TIME}, false) AS good FROM logins)
GROUP BY 1
"""

LOGIN_LOG_HEALTH = """
WITH days AS (
    SELECT log_date, count(login_at) AS login_count, count(DISTINCT entity_name) AS name_count,
           count(*) FILTER (received_at > login_at + INTERVAL 24 HOUR) AS late_count
    FROM (SELECT CAST(range AS DATE) AS log_date FROM range(DATE '2021-06-01', DATE '2024-07-01', INTERVAL 1 DAY))
    LEFT JOIN logins ON CAST(login_at AS DATE) = log_date
    GROUP BY 1
)
SELECT *,
       (lag(login_count, 7) OVER by_date + lag(login_count, 14) OVER by_date
        + lag(login_count, 21) OVER by_date + lag(login_count, 28) OVER by_date) / 4 AS usual_count,
       login_count < usual_count / 4 AS suspect
FROM days
WINDOW by_date AS (ORDER BY log_date)
QUALIFY log_date >= DATE '2021-07-01'
"""
