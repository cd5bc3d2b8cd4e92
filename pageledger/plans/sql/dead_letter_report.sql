SELECT job_id, source, request_id, page_no, attempts, last_error, updated_at,
    row_number() OVER (ORDER BY updated_at, job_id) AS position
FROM page_jobs
WHERE status = 'dead'
