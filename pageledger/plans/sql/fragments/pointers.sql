-- Queue entries with the job that they point to.
pointers AS (
    SELECT *, json_extract_string(TRY_CAST(args AS JSON), '$.job_id') AS job_id FROM queue_entries
)
