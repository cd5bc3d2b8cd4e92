WITH ${objects},
${loaded_records},
sound AS (
    SELECT raw_uri, true AS is_sound
    FROM objects JOIN raw_manifest m USING (raw_uri)
    WHERE octet_length(body) = byte_size AND sha256(body) = m.sha256
        AND raw_uri IN (SELECT raw_uri FROM inspected WHERE verdict IN ('ok', 'empty'))
),
held AS (
    SELECT DISTINCT job_id, id, threads_id
    FROM page_jobs JOIN landing_rows ON _request_id = request_id AND _page_no = page_no
),
lost AS (
    SELECT job_id, count(*) AS lost_rows, count(DISTINCT (id, threads_id)) AS lost_entities
    FROM page_jobs j JOIN loaded_records r ON r._raw_uri = j.raw_uri
    WHERE j.raw_uri IN (SELECT raw_uri FROM sound) AND NOT EXISTS (
        FROM held h
        WHERE h.job_id = j.job_id AND h.id = r.id AND h.threads_id IS NOT DISTINCT FROM r.threads_id
    )
    GROUP BY job_id
)
SELECT job_id,
    CASE WHEN lost_rows > 0 THEN 'reloaded'
         WHEN is_sound THEN 'intact'
         WHEN raw_written_at < ${now} - to_hours(90 * 24) AND coalesce(kept, 0) >= record_count
             THEN 'expired'
         ELSE 'recollect' END AS action,
    coalesce(lost_rows, 0) AS appended_rows,
    coalesce(kept, 0) + coalesce(lost_entities, 0) AS entities
FROM page_jobs
LEFT JOIN sound USING (raw_uri)
LEFT JOIN lost USING (job_id)
LEFT JOIN (SELECT job_id, count(*) AS kept FROM held GROUP BY job_id) USING (job_id)
WHERE status = 'done'
