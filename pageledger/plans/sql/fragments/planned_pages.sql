-- The pages of the rows of requests.
${chosen_keys},
planned_keys AS (
    SELECT *, (place // batch_cap)::INTEGER AS page_no
    FROM (
        SELECT request_id, source, paused, batch_cap, key_field,
            unnest(keys) AS key_text, unnest(range(len(keys))) AS place
        FROM chosen
        WHERE batch_cap IS NOT NULL
    )
),
planned_pages AS (
    SELECT request_id, page_no, source, paused, key_field,
        list(key_text ORDER BY place) AS page_keys
    FROM planned_keys
    GROUP BY ALL
)
