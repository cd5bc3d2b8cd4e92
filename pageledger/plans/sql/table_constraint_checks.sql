WITH ${pointers},
outcomes(check_name, broken) AS (
    SELECT 'job_page_unique', count(*) OVER (PARTITION BY request_id, page_no) > 1 FROM page_jobs
    UNION ALL
    SELECT 'job_status', status NOT IN ('pending', 'in_progress', 'done', 'failed', 'dead')
    FROM page_jobs
    UNION ALL
    SELECT 'job_lease', status = 'in_progress' AND lease_expires_at IS NULL FROM page_jobs
    UNION ALL
    SELECT 'job_source', source NOT IN (SELECT source FROM source_registry) FROM page_jobs
    UNION ALL
    SELECT 'job_request', request_id NOT IN (SELECT request_id FROM fetch_requests) FROM page_jobs
    UNION ALL
    SELECT 'manifest_job', job_id NOT IN (SELECT job_id FROM page_jobs) FROM raw_manifest
    UNION ALL
    SELECT 'thread_incident', incident_id NOT IN (SELECT id FROM incidents) FROM incident_threads
    UNION ALL
    SELECT 'landing_manifest', _raw_uri NOT IN (SELECT raw_uri FROM raw_manifest) FROM landing_rows
    UNION ALL
    SELECT 'queue_job',
        task_name = 'fetch_page' AND (job_id IN (SELECT job_id FROM page_jobs)) IS NOT TRUE
    FROM pointers
),
checks AS (
    SELECT unnest(['job_page_unique', 'job_status', 'job_lease', 'job_source', 'job_request',
                   'manifest_job', 'thread_incident', 'landing_manifest', 'queue_job'])
                       AS check_name
)
SELECT check_name, count(broken) AS checked, count(*) FILTER (broken) AS violations
FROM checks LEFT JOIN outcomes USING (check_name)
GROUP BY check_name
