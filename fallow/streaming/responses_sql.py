"""DuckDB reference query for the response stream's result after both inputs are fully read."""

STREAM_NOTICE_RESPONSES = """
SELECT message_id, entity_id, deadline, count(DISTINCT login_at) AS answer_count, min(login_at) AS first_answer_at
FROM sent_notices
LEFT JOIN entities e USING (entity_id)
LEFT JOIN logins l ON l.entity_name = e.entity_name AND login_at > sent_at AND login_at < deadline
GROUP BY ALL
"""
