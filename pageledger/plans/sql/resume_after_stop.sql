WITH ${job_answers},
resumed AS (
    SELECT job_id, request_id, page_no, attempts,
        CASE WHEN attempts >= 5 THEN 'dead'
             WHEN s.batch_cap IS NULL OR s.paused OR key_count NOT BETWEEN 1 AND 50 THEN 'pending'
             ELSE 'done' END AS status
    FROM keyed_jobs j
    LEFT JOIN source_registry s USING (source)
    WHERE j.status = 'in_progress' AND lease_expires_at < ${now}
),
landed AS (
    SELECT job_id, id, threads_id, 1 AS earlier
    FROM resumed JOIN landing_rows ON _request_id = request_id AND _page_no = page_no
    UNION ALL
    SELECT job_id, id, thread_id, NULL FROM resumed JOIN job_answers USING (job_id)
    WHERE status = 'done'
)
SELECT job_id, status, attempts + (status = 'done')::INTEGER AS attempts,
    count(earlier) AS rows_before, count(id) AS rows_after,
    count(DISTINCT (id, threads_id)) FILTER (id IS NOT NULL) AS entities
FROM resumed LEFT JOIN landed USING (job_id)
GROUP BY ALL
