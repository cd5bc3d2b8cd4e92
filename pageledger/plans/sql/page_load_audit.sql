WITH landed AS (
    SELECT _request_id AS request_id, _page_no AS page_no, count(*) AS landed_rows,
        count(DISTINCT (id, threads_id)) AS entities
    FROM landing_rows
    GROUP BY 1, 2
)
SELECT request_id, page_no, record_count, coalesce(landed_rows, 0) AS landed_rows,
    coalesce(entities, 0) AS entities,
    CASE WHEN status IS DISTINCT FROM 'done' THEN 'not_done'
         WHEN record_count IS NULL THEN 'uncounted'
         WHEN coalesce(entities, 0) < record_count THEN 'short'
         WHEN coalesce(landed_rows, 0) > record_count THEN 'surplus'
         ELSE 'ok' END AS verdict
FROM landed FULL JOIN page_jobs USING (request_id, page_no)
WHERE status = 'done' OR landed.landed_rows > 0
