-- The rows of jobs after a worker has handled those that are queued.
job_lists AS (
    SELECT * EXCLUDE (doc),
        ${key_lists}
    FROM (SELECT *, TRY_CAST(page_payload AS JSON) AS doc FROM jobs)
),
${incident_keys},
job_matches AS (
    SELECT DISTINCT request_id, page_no, id
    FROM (
        SELECT request_id, page_no, 'incident_ids' AS key_field, unnest(incident_ids) AS key_text
        FROM job_lists
        UNION ALL
        SELECT request_id, page_no, 'order_ids', unnest(order_ids) FROM job_lists
    )
    JOIN incident_keys USING (key_field, key_text)
),
job_sizes AS (
    SELECT request_id, page_no, count(*)::INTEGER AS answered
    FROM job_matches LEFT JOIN incident_threads ON incident_id = id
    GROUP BY ALL
),
worked_jobs AS (
    SELECT j.*, coalesce(answered, 0) AS answered,
        CASE WHEN NOT queued OR j.status IN ('done', 'dead') OR s.source IS NULL THEN 'untouched'
             WHEN s.paused THEN 'released'
             WHEN len(incident_ids) + len(order_ids) BETWEEN 1 AND 50 THEN 'loaded'
             ELSE 'refused' END AS outcome
    FROM job_lists j
    LEFT JOIN source_registry s ON s.source = j.source
    LEFT JOIN job_sizes USING (request_id, page_no)
)
