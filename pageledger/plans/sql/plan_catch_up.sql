WITH behind AS (
    SELECT DISTINCT i.id
    FROM incidents i
    LEFT JOIN incident_threads t ON t.incident_id = i.id
    WHERE NOT EXISTS (
        FROM landing_rows l
        WHERE l.id = i.id AND coalesce(l.threads_id, '') = coalesce(t.thread_id, '')
            AND coalesce(l.updatedon, '-infinity') >= coalesce(i.updated_on, '-infinity')
    )
)
SELECT place // 1000 AS request_no, (place % 1000 // 50)::INTEGER AS page_no,
    min(id) AS first_key, max(id) AS last_key, count(*)::INTEGER AS key_count
FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS place FROM behind)
GROUP BY ALL
