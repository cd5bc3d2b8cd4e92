SELECT *, landed_rows / f.incidents AS landed_factor, entities / f.incidents AS entity_factor,
    landed_factor > 1.5 AND landed_factor < 3.5 AS plausible
FROM (
    SELECT _request_id AS request_id, count(*) AS landed_rows, count(DISTINCT id) AS incidents,
        count(DISTINCT (id, threads_id)) AS entities
    FROM landing_rows
    GROUP BY _request_id
) f
