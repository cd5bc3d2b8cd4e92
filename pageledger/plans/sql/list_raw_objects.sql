WITH ${objects}
SELECT source, request_id, count(*) AS objects, count(DISTINCT page_no) AS pages,
    count(*) - count(DISTINCT page_no) AS surplus_objects,
    sum(octet_length(body))::BIGINT AS total_bytes,
    min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM objects
GROUP BY source, request_id
