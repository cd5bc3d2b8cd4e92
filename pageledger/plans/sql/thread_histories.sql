SELECT id, coalesce(thread_ids, []) AS thread_ids, coalesce(entry_types, []) AS entry_types,
    coalesce(system_threads, 0) AS system_threads, first_thread_at, last_thread_at
FROM incidents
LEFT JOIN (
    SELECT incident_id AS id,
        list(thread_id ORDER BY created_at NULLS LAST, thread_id) AS thread_ids,
        list(thread_entry_type_name ORDER BY created_at NULLS LAST, thread_id) AS entry_types,
        count(*) FILTER (system_thread) AS system_threads,
        min(created_at) AS first_thread_at, max(created_at) AS last_thread_at
    FROM incident_threads
    GROUP BY incident_id
) USING (id)
