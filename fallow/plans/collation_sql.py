"""DuckDB SQL for collation-dependent verdicts under the default policy."""

from fallow.plans.audit_sql import ENTITY_VERDICTS

CASE_SENSITIVE_VERDICTS = f"""
WITH known_keys AS (
    SELECT 'contacts:' || slot || ':' || unnest(['emailAddress', 'contactType', 'givenName', 'surName']) AS proper
    FROM range(3) slots (slot)
), folded_attributes AS (
    SELECT entity_id, revision, created_at,
           CASE lower(a.attr_key)
                WHEN 'coin:gadgetbaseurl' THEN 'coin:gadgetbaseurl'
                WHEN 'assertionconsumerservice:0:location' THEN 'AssertionConsumerService:0:Location'
                ELSE coalesce(proper, a.attr_key) END AS attr_key,
           CASE WHEN proper LIKE '%:contactType' THEN lower(rtrim(attr_value, ' '))
                WHEN proper LIKE '%:emailAddress' AND rtrim(attr_value, ' ') = '' THEN ''
                ELSE attr_value END AS attr_value
    FROM entity_attributes a LEFT JOIN known_keys ON lower(proper) = lower(rtrim(a.attr_key, ' '))
), folded_entities AS (
    SELECT * REPLACE (lower(rtrim(entity_name, ' ')) AS entity_name) FROM entities
), folded_logins AS (
    SELECT * REPLACE (lower(rtrim(entity_name, ' ')) AS entity_name) FROM logins
), folded_revisions AS (
    SELECT * REPLACE (lower(entity_type) AS entity_type, lower(state) AS state) FROM revisions
), case_blind AS (
    WITH entities AS (FROM folded_entities), logins AS (FROM folded_logins),
         revisions AS (FROM folded_revisions), entity_attributes AS (FROM folded_attributes)
    {ENTITY_VERDICTS}
)
SELECT entity_id, exact.verdict AS exact_verdict, case_blind.verdict AS case_blind_verdict
FROM ({ENTITY_VERDICTS}) exact JOIN case_blind USING (entity_id)
WHERE exact_verdict <> case_blind_verdict
"""
