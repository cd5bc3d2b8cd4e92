-- Jobs with their key lists and the number of keys in both.
keyed_jobs AS (
    SELECT *, len(incident_ids) + len(order_ids) AS key_count
    FROM (
        SELECT * EXCLUDE (doc),
            ${key_lists}
        FROM (SELECT *, TRY_CAST(page_payload AS JSON) AS doc FROM page_jobs)
    )
)
