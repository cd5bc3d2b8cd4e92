SELECT request_id, page_no, raw_uri, written_at, octet_length(body) AS byte_size,
    sha256(body) AS sha256, count(*) OVER (PARTITION BY request_id, page_no) AS writes
FROM (SELECT DISTINCT * FROM raw_pages)
QUALIFY row_number() OVER (PARTITION BY request_id, page_no
    ORDER BY written_at DESC, raw_uri DESC) = 1
