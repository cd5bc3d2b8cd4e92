WITH ${objects},
${inspected}
SELECT raw_uri, verdict,
    CASE WHEN verdict NOT IN ('not_utf8', 'malformed') THEN found END AS records,
    CASE WHEN verdict NOT IN ('not_utf8', 'malformed')
         THEN TRY_CAST(json_extract(doc, '$.count')::VARCHAR AS DOUBLE) IS NOT DISTINCT FROM found
    END AS count_matches
FROM inspected
