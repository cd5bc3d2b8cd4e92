SELECT source, loaded_day, pages, retried_pages, records,
    waits[(pages * 50 + 99) // 100] AS p50_seconds,
    waits[(pages * 95 + 99) // 100] AS p95_seconds,
    waits[pages] AS max_seconds
FROM (
    SELECT source, timezone('UTC', loaded_at)::DATE AS loaded_day, count(*) AS pages,
        count(*) FILTER (attempts > 1) AS retried_pages,
        coalesce(sum(record_count), 0)::BIGINT AS records,
        list_sort(list((epoch_us(loaded_at) - epoch_us(created_at)) / 1e6)) AS waits
    FROM page_jobs
    WHERE status = 'done' AND loaded_at IS NOT NULL
    GROUP BY 1, 2
)
