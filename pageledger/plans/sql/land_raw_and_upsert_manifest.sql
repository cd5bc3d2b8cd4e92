WITH ${objects},
landed AS (
    SELECT o.raw_uri, CASE WHEN m.raw_uri IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
        j.job_id, o.request_id, o.source, o.page_no, 0 AS record_count,
        octet_length(body) AS byte_size, sha256(body) AS sha256, o.written_at
    FROM objects o
    LEFT JOIN raw_manifest m ON m.raw_uri = o.raw_uri
    LEFT JOIN page_jobs j ON j.request_id = o.request_id AND j.page_no = o.page_no
    WHERE m.raw_uri IS NULL OR o.written_at > m.written_at
),
upserted AS (
    SELECT * FROM landed
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM raw_manifest WHERE raw_uri NOT IN (SELECT raw_uri FROM landed)
)
SELECT u.* REPLACE (coalesce(j.record_count, u.record_count) AS record_count)
FROM upserted u
LEFT JOIN page_jobs j
    ON j.job_id = u.job_id AND j.raw_uri = u.raw_uri AND j.status = 'done'
    AND j.loaded_at >= u.written_at
