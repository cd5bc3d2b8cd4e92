WITH ${workers},
${pointers},
facts AS (
    SELECT source, status FROM page_jobs
    UNION ALL BY NAME
    SELECT source, paused FROM source_registry WHERE paused IS NOT NULL
    UNION ALL BY NAME
    SELECT source, worker_id
    FROM page_jobs JOIN pointers USING (job_id) JOIN workers USING (worker_id)
    WHERE age_seconds < 60
)
SELECT source, bool_or(paused IS TRUE) AS paused,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'in_progress') AS in_progress,
    count(*) FILTER (status = 'done') AS done,
    count(*) FILTER (status = 'dead') AS dead,
    count(DISTINCT worker_id) AS live_workers
FROM facts
GROUP BY source
