SELECT r.source, request_id, owner, count(*) AS jobs
FROM (
    SELECT * FROM fetch_requests
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY created_at DESC, request_id DESC) = 1
) r
JOIN page_jobs USING (request_id)
GROUP BY ALL
