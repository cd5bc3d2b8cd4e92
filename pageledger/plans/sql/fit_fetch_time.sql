WITH ${keyed_jobs},
fetches AS (
    SELECT job_id, (epoch_us(event_at) - epoch_us(lag(event_at) OVER in_order)) / 1e6 AS y
    FROM (SELECT DISTINCT * FROM job_events)
    WINDOW in_order AS (PARTITION BY job_id ORDER BY event_at, event_id)
    QUALIFY event_type = 'raw_written' AND lag(event_type) OVER in_order = 'claimed'
),
points AS (SELECT source, key_count AS x, y FROM fetches JOIN keyed_jobs USING (job_id)),
lines AS (
    SELECT source, regr_intercept(y, x) AS base_seconds, regr_slope(y, x) AS seconds_per_key
    FROM points
    GROUP BY source
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT source, count(*) AS samples, base_seconds, seconds_per_key,
    sqrt(avg((y - base_seconds - seconds_per_key * x) ** 2)) AS rmse
FROM points LEFT JOIN lines USING (source)
GROUP BY source, base_seconds, seconds_per_key
