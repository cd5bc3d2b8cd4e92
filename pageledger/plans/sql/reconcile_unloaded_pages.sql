SELECT job_id, source, request_id, page_no, raw_uri, raw_written_at, attempts,
    row_number() OVER (ORDER BY raw_written_at, job_id) AS position
FROM page_jobs
WHERE loaded_at IS NULL AND raw_written_at < ${now} - INTERVAL 15 MINUTE
