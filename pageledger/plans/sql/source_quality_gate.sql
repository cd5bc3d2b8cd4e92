WITH shape AS (
    SELECT coalesce((SELECT count(*) FROM incident_threads) / nullif(count(*), 0), 0) AS factor,
        coalesce(count(*) FILTER (tracking_id IS NULL) / nullif(count(*), 0), 0) AS untracked,
        count(DISTINCT left(tracking_id, 4))
            FILTER (left(tracking_id, 4) IN ('TRKA', 'TRKB', 'TRKC')) AS prefixes
    FROM incidents
)
SELECT 'thread_factor' AS check_name, factor AS measured, factor > 1.5 AS passed FROM shape
UNION ALL
SELECT 'thread_volume', factor / 2.481, factor / 2.481 BETWEEN 0.8 AND 1.2 FROM shape
UNION ALL
SELECT 'null_tracking_share', untracked, untracked BETWEEN 0.08 AND 0.20 FROM shape
UNION ALL
SELECT 'house_prefixes', prefixes, prefixes = 3 FROM shape
