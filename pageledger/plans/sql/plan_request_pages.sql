WITH requests AS (SELECT DISTINCT * FROM submissions),
${planned_pages}
SELECT request_id, page_no, source, key_field, page_keys, len(page_keys)::INTEGER AS key_count
FROM planned_pages
