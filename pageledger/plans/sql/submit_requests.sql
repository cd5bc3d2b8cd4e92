WITH requests AS (SELECT DISTINCT * FROM submissions),
${chosen_keys}
SELECT request_id, source,
    CASE WHEN batch_cap IS NULL THEN 'unknown_source'
         WHEN len(keys) = 0 THEN 'no_keys'
         ELSE 'accepted' END AS outcome,
    CASE WHEN outcome = 'accepted' THEN key_field END AS key_field,
    CASE WHEN outcome = 'accepted' THEN len(keys) ELSE 0 END AS total_keys,
    coalesce((total_keys + batch_cap - 1) // batch_cap, 0) AS total_pages
FROM chosen
