-- The keys by which each incident can be asked for.
incident_keys AS (
    SELECT id, 'incident_ids' AS key_field, id AS key_text FROM incidents
    UNION ALL
    SELECT id, 'order_ids', order_id FROM incidents
)
