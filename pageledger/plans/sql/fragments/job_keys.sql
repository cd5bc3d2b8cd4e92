-- The distinct non-null keys of each job and list.
${keyed_jobs},
job_keys AS (
    SELECT * FROM (
        SELECT job_id, 'incident_ids' AS key_field, unnest(incident_ids) AS key_text FROM keyed_jobs
        UNION
        SELECT job_id, 'order_ids', unnest(order_ids) FROM keyed_jobs
    )
    WHERE key_text IS NOT NULL
)
