WITH last_commands AS (
    SELECT source, c.paused, c.issued_at
    FROM (SELECT source, updated_at, unnest(commands) AS c FROM source_registry)
    WHERE c.paused IS NOT NULL AND c.issued_at > coalesce(updated_at, '-infinity')
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY c.issued_at DESC, c.paused DESC) = 1
)
SELECT source, coalesce(c.paused, s.paused, false) AS paused,
    coalesce(c.issued_at, s.updated_at) AS updated_at,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'in_progress') AS in_progress,
    count(*) FILTER (status IN ('pending', 'in_progress')) = 0 AS drained
FROM source_registry s
LEFT JOIN last_commands c USING (source)
LEFT JOIN page_jobs USING (source)
GROUP BY 1, 2, 3
