WITH ${keyed_jobs}
SELECT job_id, len(incident_ids)::INTEGER AS incident_keys, len(order_ids)::INTEGER AS order_keys,
    CASE WHEN key_count = 0 THEN 'keyless'
         WHEN key_count > 50 THEN 'over_cap' ELSE 'ok' END AS verdict
FROM keyed_jobs
