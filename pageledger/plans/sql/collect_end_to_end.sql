WITH requests AS (SELECT DISTINCT * FROM submissions),
${planned_answers},
${export_rows}
SELECT e.* ${as_landed}, a.copies
FROM export_rows e
JOIN (SELECT id, threads_id, count(*) AS copies FROM planned_answers GROUP BY ALL) a
    ON a.id = e.id AND a.threads_id IS NOT DISTINCT FROM e.threads_id
