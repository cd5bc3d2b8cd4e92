WITH ${objects},
${inspected}
SELECT job_id,
    CASE WHEN verdict IS NULL THEN 'no_object' WHEN verdict IN ('ok', 'empty') THEN 'repaired'
         ELSE 'unloadable' END AS outcome,
    CASE WHEN outcome = 'repaired' THEN 'done' ELSE status END AS status,
    CASE WHEN outcome = 'repaired' THEN ${now} END AS loaded_at,
    CASE WHEN outcome = 'repaired' THEN found ELSE record_count END AS record_count,
    coalesce(earlier, 0) + CASE WHEN outcome = 'repaired' THEN found ELSE 0 END AS landed_rows
FROM page_jobs j
LEFT JOIN inspected USING (raw_uri)
LEFT JOIN (SELECT _request_id, _page_no, count(*) AS earlier FROM landing_rows GROUP BY ALL)
    ON _request_id = j.request_id AND _page_no = j.page_no
WHERE j.loaded_at IS NULL AND raw_written_at < ${now} - INTERVAL 15 MINUTE
