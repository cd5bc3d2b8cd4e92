SELECT queue, issue_name, count(*) AS incidents,
    count(*) FILTER (resolutiondeadline < ${now}) AS overdue,
    count(*) FILTER (trackingid IS NULL) AS untracked, max(agingscore) AS max_aging
FROM (
    SELECT * FROM landing_rows
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY ${best_first}, threads_id DESC NULLS LAST) = 1
)
WHERE status_statustype = 'UNRESOLVED'
GROUP BY queue, issue_name
