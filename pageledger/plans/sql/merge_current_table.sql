-- A later month's row outranks the stored one exactly if its version is not older.
WITH ${current_rows},
monthly AS (
    SELECT id, threads_id, date_trunc('month', timezone('UTC', _ingested_at)) AS month,
        coalesce(max(updatedon), '-infinity') AS version
    FROM landing_rows
    GROUP BY ALL
),
changes AS (
    SELECT id, threads_id, (count(*) FILTER (version >= stored))::INTEGER AS replacements
    FROM (
        SELECT *, max(version) OVER (
            PARTITION BY id, threads_id ORDER BY month NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
        FROM monthly
    )
    GROUP BY id, threads_id
)
SELECT c.*, replacements
FROM current_rows c
JOIN changes h ON h.id = c.id AND h.threads_id IS NOT DISTINCT FROM c.threads_id
