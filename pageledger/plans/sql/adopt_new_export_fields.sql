WITH ${objects},
${inspected},
new_members AS (
    SELECT raw_uri, record_no, json_extract_string(value, '$') AS value_text,
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ.', 'abcdefghijklmnopqrstuvwxyz_') AS column_name
    FROM members
    WHERE name NOT IN (SELECT name FROM export_fields)
        AND raw_uri IN (SELECT raw_uri FROM inspected WHERE verdict = 'unknown_field')
        AND raw_uri NOT IN (SELECT raw_uri FROM member_faults WHERE has_misfit)
        AND raw_uri NOT IN (SELECT _raw_uri FROM landing_rows)
),
refused AS (
    SELECT raw_uri
    FROM new_members
    GROUP BY raw_uri, record_no, column_name
    HAVING count(*) > 1
        OR NOT regexp_full_match(column_name, '[a-z0-9_]+')
        OR column_name IN (SELECT column_name FROM (DESCRIBE landing_rows))
)
SELECT raw_uri AS _raw_uri, record_no::INTEGER AS record_no, column_name,
    json_extract_string(record, '$.id') AS id,
    json_extract_string(record, '$."threads.id"') AS threads_id,
    value_text
FROM new_members JOIN records USING (raw_uri, record_no)
WHERE raw_uri NOT IN (FROM refused)
