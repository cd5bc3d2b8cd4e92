SELECT timezone('UTC', _ingested_at)::DATE AS ingested_day, count(*) AS landed_rows,
    count(DISTINCT id) AS incidents, count(trackingid) AS tracked_rows,
    min(id) AS min_id, max(id) AS max_id
FROM landing_rows
GROUP BY ALL
