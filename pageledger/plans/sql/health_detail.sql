WITH ${workers}
SELECT count(*) FILTER (status = 'in_progress' AND lease_expires_at < ${now}) AS stuck,
    (SELECT count(*) FROM queue_entries WHERE status = 'doing' AND worker_id IS NULL) AS orphans,
    (SELECT count(*) FROM workers WHERE age_seconds < 60) AS live_workers,
    count(*) FILTER (loaded_at IS NULL
        AND raw_written_at < ${now} - INTERVAL 15 MINUTE) AS unloaded,
    count(*) FILTER (status = 'dead') AS dead
FROM page_jobs
