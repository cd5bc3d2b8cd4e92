WITH ${status_events}
SELECT source, status, count(*) AS pages
FROM (
    SELECT * FROM status_events
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_at DESC, event_id DESC) = 1
)
GROUP BY source, status
