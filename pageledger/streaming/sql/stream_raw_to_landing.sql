WITH objects AS (SELECT DISTINCT * FROM raw_pages),
${loaded_records}
SELECT * ${as_landed} FROM loaded_records
