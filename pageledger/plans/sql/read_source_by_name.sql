SELECT id, thread_id AS threads_id, (place // 50)::INTEGER AS page_no,
    id || '::' || coalesce(nullif(thread_id, ''), 'none') AS record_key,
    issue_name, thread_entry_type_name AS threads_threadentrytype_name
FROM (SELECT id, issue_name, row_number() OVER (ORDER BY id) - 1 AS place FROM incidents)
LEFT JOIN incident_threads ON incident_id = id
WHERE place < 1000
