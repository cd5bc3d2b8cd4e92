WITH ${job_keys},
held_keys AS (
    SELECT DISTINCT job_id, request_id, status, key_text FROM job_keys JOIN page_jobs USING (job_id)
),
suspects AS (
    SELECT key_text, true AS suspect FROM held_keys WHERE status = 'dead'
    EXCEPT
    SELECT key_text, true FROM held_keys WHERE status = 'done'
)
SELECT job_id, request_id, list(key_text ORDER BY key_text) FILTER (suspect) AS suspect_keys,
    (count(*) - count(suspect))::INTEGER AS clean_keys
FROM held_keys LEFT JOIN suspects USING (key_text)
WHERE status IN ('pending', 'in_progress')
GROUP BY job_id, request_id
HAVING count(suspect) > 0
