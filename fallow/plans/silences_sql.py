"""DuckDB SQL for the login gap reports under the default policy."""

from fallow.plans.candidates_sql import (
    LOGINS_BEFORE_RUN,
    ENTITIES_WITH_REVISION,
    IS_RECENT,
    SCOPED_ENTITIES,
)

_RECENT_LOGINS = f"(FROM logins WHERE {IS_RECENT})"
_ACCEPTED = f"{ENTITIES_WITH_REVISION} WHERE entity_type = 'saml20-sp' AND state IN ('testaccepted', 'prodaccepted')"


def _build_gaps_sql(entities_sql: str, logins_sql: str) -> str:
    return f"""
    SELECT entity_id, state, lag(login_at) OVER (PARTITION BY entity_id ORDER BY login_at) AS idle_from,
           login_at AS back_at, (epoch_us(back_at) - epoch_us(idle_from)) // 1000000 AS gap
    FROM (SELECT DISTINCT entity_id, state, login_at FROM ({entities_sql}) JOIN {logins_sql} USING (entity_name))
    QUALIFY idle_from IS NOT NULL
    """


IDLE_GAPS = f"""
SELECT entity_id, idle_from, back_at, CAST(gap // 86400 AS INTEGER) AS idle_days
FROM ({_build_gaps_sql(SCOPED_ENTITIES, LOGINS_BEFORE_RUN)}) WHERE back_at > idle_from + INTERVAL 180 DAY
"""

KEEP_ALIVE_SERVICES = f"""
WITH gaps AS ({_build_gaps_sql(SCOPED_ENTITIES, _RECENT_LOGINS)}
), medians AS (
    SELECT entity_id, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap_seconds FROM gaps GROUP BY 1
), sole_users AS (
    SELECT entity_id, min(user_id) AS user_id
    FROM ({SCOPED_ENTITIES}) JOIN {_RECENT_LOGINS} USING (entity_name)
    GROUP BY 1 HAVING count(DISTINCT user_id) = 1
)
SELECT entity_id, user_id, count(*) + 1 AS visit_count, median_gap_seconds,
       count(*) FILTER (abs(gap - median_gap_seconds) <= 60) AS regular_gaps
FROM gaps JOIN medians USING (entity_id) JOIN sole_users USING (entity_id)
GROUP BY ALL HAVING visit_count >= 8 AND 5 * regular_gaps >= 4 * count(*)
"""

APPROX_LOGIN_GAP_QUANTILES = f"""
SELECT state, per_mille, gap_count, gap AS gap_seconds
FROM (
    SELECT state, gap, count(*) OVER (PARTITION BY state) AS gap_count,
           row_number() OVER (PARTITION BY state ORDER BY gap) AS place
    FROM ({_build_gaps_sql(_ACCEPTED, LOGINS_BEFORE_RUN)})
)
JOIN (SELECT unnest([500, 900, 990, 999]) AS per_mille) ON place = (gap_count * per_mille + 999) // 1000
"""

RETURN_SURVIVAL_CURVE = f"""
WITH spells AS (
    SELECT lead(used_on) OVER (PARTITION BY entity_id ORDER BY used_on) AS back_on,
           CAST(coalesce(back_on, DATE '2024-07-01') - used_on AS INTEGER) AS idle_days
    FROM (SELECT DISTINCT entity_id, CAST(login_at AS DATE) AS used_on
          FROM ({SCOPED_ENTITIES}) JOIN {LOGINS_BEFORE_RUN} USING (entity_name))
), comebacks AS (
    SELECT idle_days, (SELECT count(*) FROM spells longer WHERE longer.idle_days >= s.idle_days) AS at_risk,
           count(*) AS return_count
    FROM spells s WHERE back_on IS NOT NULL GROUP BY idle_days
)
SELECT *, product(1 - return_count / at_risk) OVER (ORDER BY idle_days) AS still_idle FROM comebacks
"""
