WITH ${job_keys},
owed AS (
    SELECT source, key_field, key_text
    FROM job_keys JOIN page_jobs USING (job_id)
    GROUP BY ALL
    HAVING max(updated_at) FILTER (status = 'dead')
        >= coalesce(max(loaded_at) FILTER (status = 'done'), '-infinity')
)
SELECT source, key_field, (place // 50)::INTEGER AS page_no,
    list(key_text ORDER BY place) AS page_keys
FROM (
    SELECT *, row_number() OVER (PARTITION BY source, key_field ORDER BY key_text) - 1 AS place
    FROM owed
)
GROUP BY ALL
