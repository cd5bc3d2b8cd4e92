WITH exported(field_name, id) AS (
    SELECT 'orderitemid', order_item_id FROM incidents
    UNION
    SELECT 'orderitemunitid', order_item_unit_id FROM incidents
    UNION
    SELECT 'threads_communicationid', communication_id FROM incident_threads
)
SELECT field_name, count(*) AS ids, count(*) FILTER (id::DOUBLE::HUGEINT <> id) AS altered,
    count(*) FILTER (alike > 1) AS confused
FROM (SELECT *, count(*) OVER (PARTITION BY field_name, id::DOUBLE) AS alike FROM exported)
WHERE id IS NOT NULL
GROUP BY field_name
