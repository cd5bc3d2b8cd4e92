WITH ${job_answers},
fates AS (
    SELECT j.*, coalesce(answered, 0) AS answered,
        CASE WHEN j.status IN ('done', 'dead') OR s.batch_cap IS NULL OR s.paused THEN NULL
             WHEN key_count BETWEEN 1 AND 50 THEN 'done'
             ELSE 'dead' END AS fate,
        CASE fate WHEN 'done' THEN 1 WHEN 'dead' THEN greatest(1, 5 - attempts) ELSE 0 END AS tries
    FROM keyed_jobs j
    LEFT JOIN source_registry s USING (source)
    LEFT JOIN answer_sizes USING (job_id)
)
SELECT job_id, coalesce(fate, status) AS status, attempts + tries AS attempts,
    CASE WHEN fate = 'done' THEN answered ELSE record_count END AS record_count, tries AS rounds
FROM fates
