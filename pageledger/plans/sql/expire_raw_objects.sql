WITH ${objects}
SELECT source, timezone('UTC', written_at)::DATE AS written_day,
    count(*) FILTER (expired) AS expired_objects,
    coalesce(sum(octet_length(body)) FILTER (expired), 0)::BIGINT AS expired_bytes,
    count(*) FILTER (NOT expired) AS kept_objects,
    coalesce(sum(octet_length(body)) FILTER (NOT expired), 0)::BIGINT AS kept_bytes
FROM (SELECT *, written_at < ${now} - INTERVAL 2160 HOUR AS expired FROM objects)
GROUP BY ALL
