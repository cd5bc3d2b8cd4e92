WITH ${current_rows},
${objects}
SELECT id, threads_id, _raw_uri AS raw_uri, m.job_id, m.sha256, j.owner,
    CASE WHEN o.raw_uri IS NULL THEN 'no_object' WHEN o.written_at > _ingested_at THEN 'overwritten'
         ELSE 'present' END AS evidence
FROM current_rows
LEFT JOIN raw_manifest m ON m.raw_uri = _raw_uri
LEFT JOIN page_jobs j ON j.job_id = m.job_id
LEFT JOIN objects o ON o.raw_uri = _raw_uri
