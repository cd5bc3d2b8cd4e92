SELECT w.event_id, w.job_id, w.event_at AS raw_written_at,
    w.event_at + INTERVAL 15 MINUTE AS due_at,
    count(l.event_id) > 0 AS loaded_since
FROM job_events w
LEFT JOIN job_events l ON l.job_id = w.job_id AND l.event_type = 'loaded'
    AND l.event_at >= w.event_at
WHERE w.event_type = 'raw_written' AND w.event_at < ${now} - INTERVAL 15 MINUTE
GROUP BY w.event_id, w.job_id, w.event_at
HAVING count(*) FILTER (l.event_at <= w.event_at + INTERVAL 15 MINUTE) = 0
