SELECT job_id,
    CASE WHEN paused THEN 'paused'
         WHEN min_interval_s IS NULL THEN 'unknown_source'
         WHEN turn < floor(180 / min_interval_s) THEN 'claimed'
         ELSE 'waiting' END AS action,
    CASE WHEN action = 'claimed' THEN 'in_progress' ELSE 'pending' END AS status,
    attempts + (action = 'claimed')::INTEGER AS attempts,
    CASE WHEN action = 'claimed' THEN ${now} + INTERVAL 300 SECOND END AS lease_expires_at,
    CASE WHEN action = 'claimed' THEN source || '-task' || (turn % 3) END AS owner
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY source ORDER BY created_at, page_no, job_id) - 1 AS turn
    FROM page_jobs
    WHERE status = 'pending'
)
LEFT JOIN source_registry USING (source)
