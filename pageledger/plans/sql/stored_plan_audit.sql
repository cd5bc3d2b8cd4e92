WITH requests AS (SELECT * FROM fetch_requests SEMI JOIN source_registry USING (source)),
${planned_pages},
${keyed_jobs}
SELECT request_id, page_no,
    CASE WHEN job_id IS NULL THEN 'missing_job'
         WHEN page_keys IS NULL THEN 'extra_job'
         WHEN [incident_ids, order_ids] IS DISTINCT FROM
            CASE key_field WHEN 'incident_ids' THEN [page_keys, []] ELSE [[], page_keys] END
            THEN 'different_keys' END AS finding,
    coalesce(len(page_keys), 0)::INTEGER AS planned_keys,
    coalesce(key_count, 0)::INTEGER AS stored_keys
FROM planned_pages
FULL JOIN (SELECT *
FROM keyed_jobs SEMI JOIN requests USING (request_id)) USING (request_id, page_no)
WHERE finding IS NOT NULL
