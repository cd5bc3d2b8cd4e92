SELECT source, status, count(*) AS pages FROM page_jobs GROUP BY source, status
