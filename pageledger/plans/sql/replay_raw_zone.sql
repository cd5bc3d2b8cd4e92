WITH ${objects},
${loaded_records}
SELECT * EXCLUDE (_request_id, _page_no, _raw_uri, _ingested_at, record_no),
    id || '::' || coalesce(nullif(threads_id, ''), 'none') AS record_key,
    record_no, _request_id, _page_no, _raw_uri
FROM loaded_records
