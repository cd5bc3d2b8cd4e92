WITH calls AS (
    SELECT source, owner, (epoch_us(event_at) - epoch_us(lag(event_at) OVER in_order)) / 1e6 AS gap
    FROM (SELECT DISTINCT * FROM job_events WHERE event_type = 'claimed' AND owner IS NOT NULL)
    WINDOW in_order AS (PARTITION BY source, owner ORDER BY event_at, event_id)
)
SELECT source, owner, min_interval_s, count(*) AS calls,
    count(*) FILTER (gap < min_interval_s) AS hasty_calls, min(gap) AS shortest_gap_seconds
FROM calls LEFT JOIN source_registry USING (source)
GROUP BY source, owner, min_interval_s
