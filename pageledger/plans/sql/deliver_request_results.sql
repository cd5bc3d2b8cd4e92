WITH requests AS (
    SELECT r.*, done = total_pages AS complete
    FROM fetch_requests r
    JOIN (
        SELECT request_id, count(*) FILTER (status = 'done') AS done
        FROM page_jobs
        GROUP BY request_id
        HAVING bool_and(status IN ('done', 'dead'))
    ) USING (request_id)
),
${chosen_keys},
${current_rows},
asked AS (
    SELECT DISTINCT request_id, complete, key_field, unnest(keys) AS key_text
    FROM chosen JOIN requests USING (request_id)
)
SELECT request_id, complete, c.*
FROM asked JOIN current_rows c ON key_field = 'incident_ids' AND key_text = c.id
UNION ALL
SELECT request_id, complete, c.*
FROM asked JOIN current_rows c ON key_field = 'order_ids' AND key_text = c.orderid
