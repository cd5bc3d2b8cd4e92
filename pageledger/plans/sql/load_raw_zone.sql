WITH ${objects},
${loaded_records}
SELECT * EXCLUDE (_ingested_at, record_no) ${as_landed}, ${now} AS _ingested_at
FROM loaded_records
WHERE _raw_uri NOT IN (SELECT _raw_uri FROM landing_rows)
