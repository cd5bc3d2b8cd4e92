WITH ${job_answers}
SELECT job_id,
    (row_number() OVER (PARTITION BY job_id
        ORDER BY id, a.created_at NULLS LAST, thread_id) - 1)::INTEGER
        AS row_no,
    id, order_id, updated_on, thread_id, a.created_at AS thread_created_at
FROM job_answers a
JOIN incidents USING (id)
WHERE job_id IN (SELECT job_id FROM keyed_jobs WHERE key_count <= 50)
