WITH ${pointers},
live AS (
    SELECT entry_id, job_id,
        row_number() OVER (PARTITION BY job_id ORDER BY status = 'doing' DESC, entry_id) AS place
    FROM pointers
    WHERE status IN ('todo', 'doing') AND job_id IS NOT NULL
)
SELECT entry_id, job_id,
    CASE WHEN j.status IN ('done', 'dead') THEN 'closed' ELSE 'dropped' END AS action,
    CASE WHEN j.status = 'done' THEN 'succeeded' ELSE 'failed' END AS status
FROM live LEFT JOIN page_jobs j USING (job_id)
WHERE j.status IS NULL OR j.status IN ('done', 'dead') OR place > 1
UNION ALL
SELECT (SELECT coalesce(max(entry_id), 0) FROM queue_entries) + row_number() OVER (ORDER BY job_id),
    job_id, 'enqueued', 'todo'
FROM page_jobs ANTI JOIN live USING (job_id)
WHERE status = 'pending'
