SELECT _request_id AS request_id, count(*) AS landed_rows,
    count(DISTINCT (id, threads_id, updatedon)) AS versions,
    count(*) FILTER (arrival = 1) AS new_versions,
    count(*) FILTER (arrival > 1) / count(*) AS redundant_share
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id, threads_id, updatedon
            ORDER BY _ingested_at NULLS LAST, _request_id) AS arrival
    FROM landing_rows
)
GROUP BY _request_id
