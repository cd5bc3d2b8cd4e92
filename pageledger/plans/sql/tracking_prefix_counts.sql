SELECT left(tracking_id, 4) AS prefix, count(*) AS incidents,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM incidents
GROUP BY 1
