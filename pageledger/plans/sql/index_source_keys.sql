SELECT key_field, key_text, id, thread_id, updated_on
FROM (
    SELECT id, updated_on,
        unnest(['id', 'order_id', 'tracking_id', 'issue_name']) AS key_field,
        unnest([id, order_id, tracking_id, issue_name]) AS key_text
    FROM incidents
)
LEFT JOIN incident_threads ON incident_id = id
WHERE key_text IS NOT NULL
