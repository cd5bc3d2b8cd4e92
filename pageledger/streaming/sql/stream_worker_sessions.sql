WITH beats AS (
    SELECT *, beat_at > lag(beat_at) OVER (PARTITION BY worker_id ORDER BY beat_at)
        + INTERVAL 60 SECOND AS after_silence
    FROM (SELECT DISTINCT * FROM worker_heartbeats)
)
SELECT worker_id, min(beat_at) AS started_at, max(beat_at) + INTERVAL 60 SECOND AS ended_at,
    count(*) AS beats
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY worker_id ORDER BY beat_at) AS span
    FROM beats
)
GROUP BY worker_id, span
