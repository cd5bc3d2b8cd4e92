SELECT request_id, page_no, owner, lease_expires_at,
    (epoch_us(lease_expires_at) - epoch_us(${now})) / 1e6 AS remaining_seconds,
    (lease_expires_at < ${now}) IS TRUE AS stuck,
    count(*) OVER (PARTITION BY request_id) AS running_pages
FROM page_jobs
WHERE status = 'in_progress'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY page_no) <= 5
