WITH requests AS (SELECT * FROM fetch_requests),
${planned_answers}
SELECT id, count(earlier) AS rows_before, count(*) AS rows_after,
    count(DISTINCT [threads_id]) FILTER (earlier = 1) AS current_before,
    count(DISTINCT [threads_id]) AS current_after,
    max(updatedon) AS newest_update
FROM (
    SELECT id, threads_id, updatedon, 1 AS earlier FROM landing_rows
    UNION ALL
    SELECT id, threads_id, updated_on, NULL FROM planned_answers JOIN incidents USING (id)
)
GROUP BY id
