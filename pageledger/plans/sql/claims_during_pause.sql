SELECT event_id, job_id, source, event_at, c.issued_at AS paused_at
FROM job_events
JOIN (SELECT source, unnest(commands) AS c FROM source_registry) USING (source)
WHERE event_type = 'claimed' AND c.paused IS NOT NULL AND c.issued_at <= event_at
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY c.issued_at DESC, c.paused DESC) = 1
    AND c.paused
