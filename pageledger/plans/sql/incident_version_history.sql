WITH versions AS (
    SELECT id, updatedon AS valid_from, status_status, assignedto,
        min(_ingested_at) OVER (PARTITION BY id, updatedon) AS first_seen_at
    FROM landing_rows
    WHERE updatedon IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, updatedon ORDER BY ${best_first}, threads_id DESC NULLS LAST) = 1
)
SELECT id, (row_number() OVER oldest_first)::INTEGER AS version_no, valid_from,
    lead(valid_from) OVER oldest_first AS valid_to, status_status, assignedto, first_seen_at,
    coalesce(min(first_seen_at) OVER newest_first < first_seen_at, false) AS arrived_late
FROM versions
WINDOW oldest_first AS (PARTITION BY id ORDER BY valid_from),
    newest_first AS (PARTITION BY id ORDER BY valid_from DESC)
