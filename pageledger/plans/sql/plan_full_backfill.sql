SELECT place // 1000 AS request_no, (place % 1000 // 50)::INTEGER AS page_no,
    min(id) AS first_key, max(id) AS last_key, count(*)::INTEGER AS key_count
FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS place FROM incidents)
GROUP BY ALL
