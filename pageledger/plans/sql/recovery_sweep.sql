WITH ${pointers}
SELECT job_id,
    CASE WHEN (status = 'in_progress' AND lease_expires_at < ${now}) IS NOT TRUE THEN 'none'
         WHEN attempts >= 5 THEN 'dead_lettered'
         WHEN queued THEN 'already_queued'
         ELSE 'reissued' END AS action,
    CASE action WHEN 'none' THEN status WHEN 'dead_lettered' THEN 'dead'
        ELSE 'pending' END AS status,
    attempts,
    CASE WHEN action IN ('none', 'dead_lettered') THEN owner END AS owner,
    CASE WHEN action IN ('none', 'dead_lettered') THEN lease_expires_at END AS lease_expires_at,
    CASE WHEN action = 'none' THEN updated_at ELSE ${now} END AS updated_at
FROM page_jobs
LEFT JOIN (SELECT DISTINCT job_id, true AS queued FROM pointers WHERE status IN ('todo', 'doing'))
    USING (job_id)
