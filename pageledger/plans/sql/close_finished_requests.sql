SELECT request_id, total_pages, done_pages, dead_pages, open_pages,
    CASE WHEN closes THEN 'closed' ELSE status END AS status,
    CASE WHEN closes THEN last_loaded_at ELSE closed_at END AS closed_at
FROM (
    SELECT request_id, total_pages, r.status, closed_at,
        count(*) FILTER (j.status = 'done') AS done_pages,
        count(*) FILTER (j.status = 'dead') AS dead_pages,
        count(*) FILTER (j.status NOT IN ('done', 'dead')) AS open_pages,
        max(loaded_at) FILTER (j.status = 'done') AS last_loaded_at,
        r.status = 'open' AND done_pages > 0 AND done_pages = total_pages AS closes
    FROM fetch_requests r LEFT JOIN page_jobs j USING (request_id)
    GROUP BY 1, 2, 3, 4
)
