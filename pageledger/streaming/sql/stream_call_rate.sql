SELECT source, window_start, calls, floor(180 / min_interval_s)::BIGINT AS expected,
    CASE WHEN expected IS NULL THEN 'unknown'
         WHEN calls < expected * 4 // 5 THEN 'below'
         WHEN calls > expected * 6 // 5 THEN 'above'
         ELSE 'within' END AS verdict
FROM (
    SELECT source, timezone('UTC', date_trunc('minute', timezone('UTC', event_at))) AS window_start,
        count(DISTINCT event_id) AS calls
    FROM job_events
    WHERE event_type = 'claimed'
    GROUP BY ALL
)
LEFT JOIN source_registry USING (source)
