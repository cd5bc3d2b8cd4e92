WITH ${status_events},
replayed AS (
    SELECT job_id, last(status ORDER BY event_at, event_id) AS event_status,
        count(*) FILTER (event_type = 'claimed') AS claims
    FROM status_events
    GROUP BY job_id
)
SELECT job_id, event_status, coalesce(claims, 0) AS claims, status AS stored_status,
    attempts AS stored_attempts, (event_status = status AND claims = attempts) IS TRUE AS agrees
FROM replayed FULL JOIN page_jobs USING (job_id)
