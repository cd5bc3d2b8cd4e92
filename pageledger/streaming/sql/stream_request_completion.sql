SELECT request_id, total_pages, max(loaded_at) AS completed_at,
    (epoch_us(max(loaded_at)) - epoch_us(created_at)) / 1e6 AS turnaround_seconds
FROM fetch_requests
JOIN (
    SELECT request_id, page_no, min(event_at) AS loaded_at
    FROM job_events
    WHERE event_type = 'loaded'
    GROUP BY ALL
) USING (request_id)
WHERE page_no BETWEEN 0 AND total_pages - 1
GROUP BY request_id, total_pages, created_at
HAVING count(*) = total_pages
