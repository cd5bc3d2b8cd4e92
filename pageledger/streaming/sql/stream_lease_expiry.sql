WITH claims AS (
    SELECT *, event_at + INTERVAL 300 SECOND AS expired_at,
        (row_number() OVER (PARTITION BY job_id ORDER BY event_at, event_id))::INTEGER AS attempt
    FROM (SELECT DISTINCT * FROM job_events WHERE event_type = 'claimed')
)
SELECT event_id, job_id, attempt, expired_at,
    CASE WHEN attempt >= 5 THEN 'dead' ELSE 'requeue' END AS action
FROM claims c
WHERE expired_at < ${now}
    AND NOT EXISTS (
        FROM job_events e
        WHERE e.job_id = c.job_id AND e.event_type IN ('loaded', 'released', 'claimed')
            AND (e.event_at, e.event_id) > (c.event_at, c.event_id) AND e.event_at <= c.expired_at
    )
