WITH movements AS (
    SELECT source, created_at AS moment, 1 AS change FROM page_jobs
    UNION ALL
    SELECT source, coalesce(loaded_at, updated_at), -1 FROM page_jobs WHERE status = 'done'
    UNION ALL
    SELECT source, updated_at, -1 FROM page_jobs WHERE status = 'dead'
),
hours AS (
    SELECT source, timezone('UTC', date_trunc('hour', timezone('UTC', moment))) AS hour_start,
        count(*) FILTER (change = 1) AS opened, count(*) FILTER (change = -1) AS closed
    FROM movements
    GROUP BY ALL
)
SELECT *, (sum(opened - closed) OVER (PARTITION BY source ORDER BY hour_start))::BIGINT AS backlog
FROM hours
