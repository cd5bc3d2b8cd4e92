WITH ${pointers},
jobs AS (
    SELECT *, EXISTS (FROM pointers p WHERE p.job_id = j.job_id AND p.status = 'todo') AS queued
    FROM page_jobs j
),
${worked_jobs}
SELECT entry_id,
    CASE WHEN is_done THEN 'succeeded' ELSE 'failed' END AS status,
    p.attempts + 1 AS attempts
FROM pointers p
JOIN (
    SELECT job_id, outcome = 'loaded' OR status = 'done' AS is_done
    FROM worked_jobs
    WHERE outcome IN ('loaded', 'refused') OR (queued AND status IN ('done', 'dead'))
) USING (job_id)
WHERE p.status = 'todo' OR (p.status = 'doing' AND is_done)
