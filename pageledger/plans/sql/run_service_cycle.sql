WITH requests AS (
    SELECT DISTINCT * FROM submissions
    WHERE request_id NOT IN (SELECT request_id FROM fetch_requests)
),
${planned_pages},
${pointers},
${workers},
entries AS (
    SELECT job_id, bool_or(status = 'todo' OR (age_seconds > 60) IS TRUE) AS waits
    FROM pointers LEFT JOIN workers USING (worker_id)
    WHERE status IN ('todo', 'doing')
    GROUP BY job_id
),
jobs AS (
    SELECT request_id, page_no, source, page_payload, attempts, record_count,
        CASE WHEN NOT expired THEN status WHEN attempts >= 5 THEN 'dead'
            ELSE 'pending' END AS status,
        coalesce(waits, expired) AS queued
    FROM (
        SELECT *, (status = 'in_progress' AND lease_expires_at < ${now}) IS TRUE AS expired
        FROM page_jobs
    )
    LEFT JOIN entries USING (job_id)
    UNION ALL
    SELECT request_id, page_no, source, json_object(key_field, page_keys)::VARCHAR, 0, NULL,
        'pending', true
    FROM planned_pages
),
${worked_jobs}
SELECT request_id, page_no, source,
    CASE outcome WHEN 'released' THEN 'pending' WHEN 'refused' THEN 'in_progress'
        WHEN 'loaded' THEN 'done' ELSE status END AS status,
    attempts + (outcome IN ('refused', 'loaded'))::INTEGER AS attempts,
    CASE WHEN outcome = 'loaded' THEN answered ELSE record_count END AS record_count,
    coalesce(earlier, 0) + CASE WHEN outcome = 'loaded' THEN answered ELSE 0 END AS landed_rows
FROM worked_jobs
LEFT JOIN (SELECT _request_id, _page_no, count(*) AS earlier FROM landing_rows GROUP BY ALL)
    ON _request_id = request_id AND _page_no = page_no
