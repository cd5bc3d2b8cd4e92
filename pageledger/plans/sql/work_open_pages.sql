WITH ${job_answers},
decided AS (
    SELECT j.*, coalesce(answered, 0) AS answered,
        CASE WHEN j.status IN ('done', 'dead') THEN 'skipped'
             WHEN s.paused THEN 'released'
             WHEN s.batch_cap IS NULL THEN 'unknown_source'
             WHEN key_count NOT BETWEEN 1 AND 50 THEN 'refused'
             ELSE 'loaded' END AS outcome
    FROM keyed_jobs j
    LEFT JOIN source_registry s USING (source)
    LEFT JOIN answer_sizes USING (job_id)
)
SELECT job_id, outcome,
    CASE outcome WHEN 'released' THEN 'pending' WHEN 'refused' THEN 'in_progress'
        WHEN 'loaded' THEN 'done' ELSE status END AS status,
    attempts + (outcome IN ('refused', 'loaded'))::INTEGER AS attempts,
    CASE WHEN outcome = 'refused' THEN ${now} + INTERVAL 300 SECOND
         WHEN outcome NOT IN ('released', 'loaded') THEN lease_expires_at END AS lease_expires_at,
    CASE WHEN outcome = 'loaded' THEN printf(
        'raw/source=%s/dt=%s/request=%s/page=%05d.json',
        source, timezone('UTC', created_at)::DATE::VARCHAR, request_id, page_no
    ) ELSE raw_uri END AS raw_uri,
    CASE WHEN outcome = 'loaded' THEN ${now} ELSE loaded_at END AS loaded_at,
    CASE WHEN outcome = 'loaded' THEN answered ELSE record_count END AS record_count
FROM decided
