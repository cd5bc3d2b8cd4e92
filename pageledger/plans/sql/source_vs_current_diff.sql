WITH present AS (
    SELECT id, nullif(thread_id, '') AS threads_id, updated_on
    FROM incidents LEFT JOIN incident_threads ON incident_id = id
),
landed AS (
    SELECT id, nullif(threads_id, '') AS threads_id, max(updatedon) AS updated_on
    FROM landing_rows
    GROUP BY 1, 2
)
SELECT coalesce(p.id, l.id) AS id, coalesce(p.threads_id, l.threads_id) AS threads_id,
    CASE WHEN l.id IS NULL THEN 'missing'
         WHEN p.id IS NULL THEN 'gone'
         WHEN coalesce(l.updated_on, '-infinity') < coalesce(p.updated_on, '-infinity') THEN 'stale'
         WHEN l.updated_on IS NOT DISTINCT FROM p.updated_on THEN 'in_sync'
         ELSE 'ahead' END AS state,
    p.updated_on AS source_updated_on, l.updated_on AS landed_updated_on
FROM present p
FULL JOIN landed l ON l.id = p.id AND l.threads_id IS NOT DISTINCT FROM p.threads_id
