WITH untracked AS (
    SELECT id, orderid
    FROM landing_rows
    QUALIFY trackingid IS NULL AND
        row_number() OVER (PARTITION BY id ORDER BY ${best_first}, threads_id DESC NULLS LAST) = 1
),
asked AS (
    SELECT orderid, ((row_number() OVER (ORDER BY orderid) - 1) // 50)::INTEGER AS page_no
    FROM (SELECT DISTINCT orderid FROM untracked WHERE orderid <> '')
),
answers AS (
    SELECT order_id AS orderid, count(*) AS found,
        count(DISTINCT nullif(tracking_id, '')) AS named, max(tracking_id) AS parcel
    FROM incidents LEFT JOIN incident_threads ON incident_id = id
    GROUP BY order_id
)
SELECT id, orderid, page_no, coalesce(found, 0) AS records, coalesce(named, 0) AS parcels,
    CASE WHEN page_no IS NULL THEN 'no_order' WHEN named = 1 THEN 'found'
         WHEN named > 1 THEN 'ambiguous' ELSE 'not_found' END AS outcome,
    CASE WHEN named = 1 THEN parcel END AS tracking_id
FROM untracked
LEFT JOIN (FROM asked LEFT JOIN answers USING (orderid)) USING (orderid)
