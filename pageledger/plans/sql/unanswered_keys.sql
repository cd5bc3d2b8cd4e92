WITH ${job_keys},
${incident_keys},
answers AS (
    SELECT _request_id AS request_id, _page_no AS page_no,
        unnest(['incident_ids', 'order_ids']) AS key_field, unnest([id, orderid]) AS key_text
    FROM landing_rows
)
SELECT job_id, key_field, key_text, request_id,
    EXISTS (FROM incident_keys i WHERE i.key_field = k.key_field AND i.key_text = k.key_text)
        AS known_to_source
FROM job_keys k
JOIN page_jobs USING (job_id)
ANTI JOIN answers USING (request_id, page_no, key_field, key_text)
WHERE status = 'done'
