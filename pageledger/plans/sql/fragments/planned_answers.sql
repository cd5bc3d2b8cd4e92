-- The records that the pages of running sources bring.
${planned_pages},
${incident_keys},
planned_answers AS (
    SELECT m.*, t.thread_id AS threads_id
    FROM (
        SELECT DISTINCT request_id, page_no, id
        FROM planned_keys JOIN incident_keys USING (key_field, key_text)
        WHERE NOT paused
    ) m
    LEFT JOIN incident_threads t ON t.incident_id = m.id
)
