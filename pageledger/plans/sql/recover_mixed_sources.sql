WITH pages AS (
    SELECT 'helpdesk' AS source, page_no, 300 AS lease, count(*) AS records,
        count(DISTINCT (id, thread_id)) AS entities
    FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 50 AS page_no FROM incidents)
    LEFT JOIN incident_threads ON incident_id = id
    GROUP BY page_no
    UNION ALL
    SELECT 'storefront', page_no, 600, count(o_orderkey),
        count(DISTINCT (o_orderkey, l_linenumber)) FILTER (o_orderkey IS NOT NULL)
    FROM (
        SELECT c_custkey, (row_number() OVER (ORDER BY c_custkey) - 1) // 50 AS page_no
        FROM customer
    )
    LEFT JOIN orders ON o_custkey = c_custkey
    LEFT JOIN lineitem ON l_orderkey = o_orderkey
    GROUP BY page_no
)
SELECT source, page_no::INTEGER AS page_no, ${now} + to_seconds(lease) AS leased_until,
    'done' AS status, records::INTEGER AS record_count, records AS landed_rows, entities
FROM pages
