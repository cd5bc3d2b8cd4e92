-- The rows of requests with their source's limits and the list that they are planned by.
chosen AS (
    SELECT r.*, s.batch_cap, coalesce(s.paused, false) AS paused,
        CASE WHEN len(incident_ids) > 0 THEN 'incident_ids' ELSE 'order_ids' END AS key_field,
        CASE WHEN len(incident_ids) > 0 THEN incident_ids ELSE order_ids END AS keys
    FROM (
        SELECT request_id, source,
            ${key_lists}
        FROM (SELECT *, TRY_CAST(query_spec AS JSON) AS doc FROM requests)
    ) r
    LEFT JOIN source_registry s USING (source)
)
