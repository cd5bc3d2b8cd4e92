-- Each worker's last heartbeat and its age.
workers AS (
    SELECT worker_id, max(beat_at) AS last_heartbeat,
        (epoch_us(${now}) - epoch_us(max(beat_at))) / 1e6 AS age_seconds
    FROM worker_heartbeats
    GROUP BY worker_id
)
