SELECT incident_id AS id, thread_id, created_at, channel_name, thread_entry_type_name, created_by,
    row_number() OVER (ORDER BY created_at NULLS LAST, thread_id) AS position
FROM incident_threads
WHERE incident_id = (
    SELECT id FROM incidents JOIN incident_threads ON incident_id = id
    GROUP BY id
    ORDER BY count(*) DESC, id
    LIMIT 1
)
