WITH errors AS (
    SELECT DISTINCT event_id, job_id, source, event_at,
        trim(regexp_replace(regexp_replace(
            translate(split_part(error_text, chr(10), 1),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[0-9]+', '#', 'g'), ' +', ' ', 'g'), ' ') AS signature
    FROM job_events
    WHERE event_type = 'error'
),
failures AS (
    SELECT source, signature, job_id, count(*) AS events, max(event_at) AS failed_at
    FROM errors
    GROUP BY ALL
)
SELECT source, signature, sum(f.events)::BIGINT AS errors, count(*) AS jobs,
    count(*) FILTER (EXISTS (
        FROM job_events e
        WHERE e.job_id = f.job_id AND event_type = 'loaded' AND event_at > failed_at
    )) AS recovered_jobs,
    max(failed_at) AS last_seen_at
FROM failures f
GROUP BY source, signature
