-- The records that the source would answer to each job, and their number.
${job_keys},
${incident_keys},
job_answers AS (
    SELECT m.job_id, m.id, t.thread_id, t.created_at
    FROM (SELECT DISTINCT job_id, id FROM job_keys JOIN incident_keys USING (key_field, key_text)) m
    LEFT JOIN incident_threads t ON t.incident_id = m.id
),
answer_sizes AS (SELECT job_id, count(*)::INTEGER AS answered FROM job_answers GROUP BY job_id)
