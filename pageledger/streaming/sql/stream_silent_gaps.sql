SELECT DISTINCT event_id, job_id, request_id, page_no, event_at AS raw_written_at,
    event_at + INTERVAL 15 MINUTE AS due_at
FROM job_events w
WHERE event_type = 'raw_written' AND event_at < ${now} - INTERVAL 15 MINUTE
    AND NOT EXISTS (
        FROM job_events l
        WHERE l.job_id = w.job_id AND l.event_type = 'loaded'
            AND l.event_at BETWEEN w.event_at AND w.event_at + INTERVAL 15 MINUTE
    )
