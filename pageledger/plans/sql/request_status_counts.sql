SELECT request_id, status, count(*) AS pages FROM page_jobs GROUP BY request_id, status
