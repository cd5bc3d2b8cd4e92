WITH ${workers}
SELECT worker_id, last_heartbeat, age_seconds,
    CASE WHEN age_seconds < 60 THEN 'live' ELSE 'stale' END AS state,
    count(*) FILTER (status = 'doing') AS doing_entries
FROM workers LEFT JOIN queue_entries USING (worker_id)
GROUP BY ALL
