WITH ${job_answers},
${pointers},
${workers},
attended AS (
    SELECT DISTINCT job_id, true AS is_attended
    FROM pointers JOIN workers USING (worker_id)
    WHERE status = 'doing' AND age_seconds <= 60
),
sweeps AS (SELECT ${now} + to_minutes(minutes) AS swept_at FROM range(0, 11, 2) AS t(minutes)),
decided AS (
    SELECT j.*, coalesce(answered, 0) AS answered,
        CASE WHEN status = 'in_progress'
                AND (is_attended AND lease_expires_at >= ${now}) IS NOT TRUE
             THEN (SELECT min(swept_at) FROM sweeps WHERE swept_at > lease_expires_at)
        END AS falls_at
    FROM keyed_jobs j
    LEFT JOIN attended USING (job_id)
    LEFT JOIN answer_sizes USING (job_id)
    WHERE status IN ('pending', 'in_progress')
        AND source IN (SELECT source FROM source_registry WHERE paused IS NOT TRUE)
)
SELECT job_id,
    CASE WHEN falls_at IS NOT NULL THEN 'taken_over'
         WHEN key_count BETWEEN 1 AND 50 THEN 'loaded' ELSE 'refused' END AS outcome,
    CASE WHEN outcome = 'loaded' THEN 'done' WHEN outcome = 'refused' THEN 'in_progress'
         WHEN attempts >= 5 THEN 'dead' ELSE 'pending' END AS status,
    attempts + (decided.status = 'pending')::INTEGER AS attempts,
    falls_at AS swept_at,
    CASE WHEN outcome = 'loaded' THEN answered ELSE record_count END AS record_count
FROM decided
