"""DuckDB SQL for state imports and exports."""

from fallow.plans.candidates_sql import EXPIRY_CANDIDATES

_SHARD = "entity_id // 1000 - CAST(entity_id % 1000 < 0 AS BIGINT)"

_VALIDATION_CTES = r"""
WITH documents AS (
    SELECT file_id, file_kind,
           CASE WHEN json_valid(json_text) AND NOT regexp_matches(json_text, ',\s*[}\]]\s*$') THEN json_text END AS doc
    FROM state_files
), members AS (
    SELECT file_id, member.id AS place, member.key, member.type, member.value ->> '$' AS value
    FROM documents, json_each(CASE WHEN json_type(doc) = 'OBJECT' THEN doc ELSE '{}' END) member
), readable AS (
    FROM documents
    WHERE json_type(doc) = 'NULL' OR (json_type(doc) = 'ARRAY' AND json_array_length(doc) = 0)
       OR (json_type(doc) = 'OBJECT' AND file_id NOT IN (SELECT file_id FROM members WHERE type <> 'VARCHAR'))
), entries AS (
    SELECT file_id, file_kind, key AS entry_key, arg_max(value, place) AS entry_value
    FROM readable JOIN members USING (file_id) GROUP BY ALL
), checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(entry_value, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND entry_value NOT LIKE '%0000'
                THEN CAST(try_strptime(entry_value, '%d-%m-%Y') AS DATE) END AS due_on,
           CASE WHEN NOT regexp_full_match(entry_key, '[0-9]{1,18}') THEN 'bad_id'
                WHEN file_kind = 'pending' AND due_on IS NULL THEN 'bad_deadline' END AS problem
    FROM entries
)
"""

STATE_IMPORT = f"""{_VALIDATION_CTES}
SELECT CAST(entry_key AS BIGINT) AS entity_id, max(file_kind) AS status,
       CASE WHEN max(file_kind) = 'pending' THEN max(due_on) END AS deadline
FROM checked WHERE problem IS NULL GROUP BY 1
"""

STATE_FILE_REJECTS = f"""{_VALIDATION_CTES}
SELECT file_id, file_kind, entry_key, entry_value, problem FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT file_id, file_kind, NULL, NULL, 'unreadable_file' FROM state_files ANTI JOIN readable USING (file_id)
"""

ENTRY_VALUE = (
    "CASE WHEN status = 'removable' THEN '' ELSE strftime(deadline, '%d-%m-%Y') END"
)


def build_documents_sql(shard_expr: str) -> str:
    """Build SQL that serializes the ledger to JSON documents, sharded by the SQL expression ``shard_expr``."""
    return f"""
    WITH entries AS (
        SELECT status AS file_kind, entity_id, '"' || entity_id || '":"' || {ENTRY_VALUE} || '"' AS member
        FROM warning_ledger WHERE member IS NOT NULL
    )
    SELECT file_kind, coalesce({shard_expr}, 0) AS shard, count(member) AS entry_count,
           concat('{{', string_agg(member, ',' ORDER BY entity_id), '}}') AS json_text
    FROM (VALUES ('pending'), ('removable')) kinds (file_kind) LEFT JOIN entries USING (file_kind)
    GROUP BY 1, 2
    """


def build_id_lists_sql(entities_sql: str) -> str:
    """Build SQL that aggregates the ids selected by ``entities_sql`` into one comma-separated list per shard."""
    return f"""
    SELECT {_SHARD} AS shard, count(*) AS id_count, string_agg(entity_id, ',' ORDER BY entity_id) AS id_list
    FROM ({entities_sql}) GROUP BY 1
    """


STATE_EXPORT = build_documents_sql(_SHARD)

CANDIDATE_ID_EXPORT = build_id_lists_sql(EXPIRY_CANDIDATES)
