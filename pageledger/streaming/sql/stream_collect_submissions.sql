WITH requests AS (SELECT DISTINCT * FROM submissions),
${planned_answers}
SELECT request_id, page_no, len(page_keys)::INTEGER AS key_count,
    CASE WHEN paused THEN 'pending' ELSE 'done' END AS status,
    CASE WHEN NOT paused THEN coalesce(answered, 0)::INTEGER END AS record_count
FROM planned_pages
LEFT JOIN (SELECT request_id, page_no, count(*) AS answered FROM planned_answers GROUP BY ALL)
    USING (request_id, page_no)
