WITH ${objects}
SELECT raw_uri,
    CASE WHEN m.sha256 IS NULL THEN 'unlisted'
         WHEN body IS NULL AND m.written_at < ${now} - INTERVAL 2160 HOUR THEN 'expired'
         WHEN body IS NULL THEN 'missing'
         WHEN byte_size <> octet_length(body) THEN 'size_differs'
         WHEN m.sha256 <> sha256(body) THEN 'hash_differs'
         ELSE 'ok' END AS verdict,
    octet_length(body) AS actual_size, sha256(body) AS actual_sha256
FROM objects FULL JOIN raw_manifest m USING (raw_uri)
