WITH ticks AS (
    SELECT unnest(generate_series(
        TIMESTAMPTZ '2025-01-01 00:00:00+00', ${now}, INTERVAL 2 MINUTE)) AS tick_at
),
states AS (
    SELECT event_type, event_at,
        lead(event_at, 1, 'infinity') OVER (PARTITION BY job_id ORDER BY event_at, event_id)
            AS ended_at
    FROM job_events
    WHERE event_type IN ('claimed', 'loaded', 'requeued', 'released', 'dead')
),
waits AS (
    SELECT event_at, least(
        lead(event_at, 1, 'infinity') OVER (PARTITION BY job_id ORDER BY event_at),
        (SELECT min(event_at) FROM job_events WHERE job_id = w.job_id AND event_type = 'loaded')
    ) AS ended_at
    FROM job_events w
    WHERE event_type = 'raw_written'
),
beats AS (
    SELECT beat_at, least(
        lead(beat_at) OVER (PARTITION BY worker_id ORDER BY beat_at), beat_at + INTERVAL 60 SECOND
    ) AS ended_at
    FROM worker_heartbeats
),
periods AS (
    SELECT 'stuck' AS heading, event_at + to_microseconds(300000001) AS began_at, ended_at
    FROM states WHERE event_type = 'claimed'
    UNION ALL
    SELECT 'dead', event_at, ended_at FROM states WHERE event_type = 'dead'
    UNION ALL
    SELECT 'unloaded', event_at + to_microseconds(900000001), ended_at FROM waits
    UNION ALL
    SELECT 'live', beat_at, ended_at FROM beats
)
SELECT tick_at,
    count(*) FILTER (heading = 'stuck') AS stuck,
    count(*) FILTER (heading = 'unloaded') AS unloaded,
    count(*) FILTER (heading = 'dead') AS dead,
    count(*) FILTER (heading = 'live') AS live_workers
FROM ticks LEFT JOIN periods ON began_at <= tick_at AND tick_at < ended_at
GROUP BY tick_at
