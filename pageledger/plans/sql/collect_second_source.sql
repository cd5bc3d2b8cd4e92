SELECT o_orderkey, l_linenumber, o_custkey, o_orderstatus, max(l_shipdate) AS l_shipdate,
    count(*) AS copies, page_no
FROM (
    SELECT c_custkey, ((row_number() OVER (ORDER BY c_custkey) - 1) // 50)::INTEGER AS page_no
    FROM customer
)
JOIN orders ON o_custkey = c_custkey
LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY ALL
