WITH ${objects},
${loaded_records},
in_bytes AS (
    SELECT * EXCLUDE (_request_id, _page_no, _ingested_at, record_no) ${as_landed}
    FROM loaded_records
),
landed AS (SELECT * EXCLUDE (_request_id, _page_no, _ingested_at) FROM landing_rows),
findings AS (
    SELECT _raw_uri, 'faithful' AS finding FROM (FROM in_bytes INTERSECT FROM landed)
    UNION ALL
    SELECT _raw_uri, 'not_landed' FROM (FROM in_bytes EXCEPT FROM landed)
    UNION ALL
    SELECT _raw_uri, 'not_in_bytes' FROM (FROM landed EXCEPT FROM in_bytes)
)
SELECT raw_uri, count(*) FILTER (finding = 'faithful') AS faithful,
    count(*) FILTER (finding = 'not_landed') AS not_landed,
    count(*) FILTER (finding = 'not_in_bytes') AS not_in_bytes
FROM objects LEFT JOIN findings ON _raw_uri = raw_uri
GROUP BY raw_uri
