SELECT as_of, id, threads_id, updatedon, status_status, assignedto, _raw_uri, _ingested_at
FROM (
    SELECT *, unnest(['2025-02-01 00:00:00+00', '2025-03-01 00:00:00+00',
                      '2025-04-01 00:00:00+00']::TIMESTAMPTZ[]) AS as_of
    FROM landing_rows
)
WHERE _ingested_at < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, id, threads_id ORDER BY ${best_first}) = 1
