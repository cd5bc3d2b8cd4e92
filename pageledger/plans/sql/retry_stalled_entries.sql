WITH ${workers}
SELECT entry_id,
    CASE WHEN age_seconds IS NULL THEN 'orphan' WHEN age_seconds > 60 THEN 'retried'
         ELSE 'kept' END AS action,
    CASE WHEN age_seconds > 60 THEN 'todo' ELSE 'doing' END AS status, attempts, last_heartbeat
FROM queue_entries q LEFT JOIN workers USING (worker_id)
WHERE q.status = 'doing'
