"""Recursive DuckDB SQL for replaying the run calendar under the default policy."""

from fallow.plans.candidates_sql import TECHNICAL_CONTACTS, build_reason_sql
from fallow.plans.run_sql import EXACT_DAY_RULE, NEW_ENTRY, RECHECKED_RULE
from fallow.plans.scenarios_sql import WARNABLE_ENTITIES

LEDGER_REPLAY = f"""
WITH RECURSIVE runs AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_number FROM (SELECT DISTINCT run_at FROM run_calendar)
), services AS (
    FROM ({WARNABLE_ENTITIES}) SEMI JOIN ({TECHNICAL_CONTACTS}) USING (entity_id)
), judged AS MATERIALIZED (
    SELECT entity_id, run_number, CAST(run_at AS DATE) AS run_date, {build_reason_sql("run_at")} IS NOT NULL AS contactable
    FROM (
        SELECT *, (SELECT max(login_at) FROM logins l WHERE l.entity_name = s.entity_name AND login_at < run_at)
                  AS last_login_at
        FROM (SELECT *, unnest((SELECT list(run_at) FROM runs)) AS run_at FROM services) s JOIN runs USING (run_at)
    )
), history (rule_set, entity_id, run_number, step, was, due_on) AS (
    SELECT unnest(['exact_day', 'rechecked']), entity_id, 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::DATE
    FROM services
    UNION ALL
    SELECT rule_set, j.entity_id, j.run_number,
           CASE rule_set WHEN 'exact_day' THEN {EXACT_DAY_RULE} ELSE {RECHECKED_RULE} END AS transition, {NEW_ENTRY}
    FROM history h JOIN judged j ON j.entity_id = h.entity_id AND j.run_number = h.run_number + 1
)
SELECT rule_set, run_at,
       count(*) FILTER (step = 'opened') AS opened, count(*) FILTER (step = 'carried') AS carried,
       count(*) FILTER (step = 'released') AS released, count(*) FILTER (step = 'promoted') AS promoted,
       count(*) FILTER (was = 'pending') AS pending_after, count(*) FILTER (was = 'removable') AS removable_after
FROM (SELECT *, unnest(['exact_day', 'rechecked']) AS rule_set FROM runs) LEFT JOIN history USING (rule_set, run_number)
GROUP BY 1, 2
"""
