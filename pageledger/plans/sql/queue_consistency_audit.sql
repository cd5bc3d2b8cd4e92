WITH ${pointers},
live AS (
    SELECT job_id, count(*) AS entries
    FROM pointers
    WHERE status IN ('todo', 'doing') AND job_id IS NOT NULL
    GROUP BY job_id
)
SELECT job_id,
    CASE WHEN status IS NULL THEN 'unknown_job'
         WHEN status IN ('done', 'dead') AND entries > 0 THEN 'finished_but_queued'
         WHEN entries > 1 THEN 'double_queued'
         WHEN status = 'pending' AND entries IS NULL THEN 'not_queued' END AS finding,
    status AS job_status, coalesce(entries, 0) AS live_entries
FROM page_jobs FULL JOIN live USING (job_id)
WHERE finding IS NOT NULL
