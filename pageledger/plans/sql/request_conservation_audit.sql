WITH job_counts AS (
    SELECT request_id, count(*) AS jobs, count(*) FILTER (status = 'done') AS done_jobs,
        count(raw_written_at) FILTER (loaded_at IS NULL) AS unloaded_jobs
    FROM page_jobs
    GROUP BY request_id
),
object_counts AS (
    SELECT request_id, count(DISTINCT raw_uri) AS raw_objects FROM raw_pages GROUP BY request_id
),
manifest_counts AS (
    SELECT request_id, count(*) AS manifest_rows, sum(record_count)::BIGINT AS manifest_records
    FROM raw_manifest
    GROUP BY request_id
),
landed_counts AS (
    SELECT _request_id AS request_id, count(DISTINCT (_page_no, id, threads_id)) AS landed_records
    FROM landing_rows
    GROUP BY _request_id
),
counts AS (
    SELECT request_id, total_pages, coalesce(COLUMNS(* EXCLUDE (request_id, total_pages)), 0)
    FROM (
        FROM (SELECT request_id, total_pages FROM fetch_requests)
        FULL JOIN job_counts USING (request_id)
        FULL JOIN object_counts USING (request_id)
        FULL JOIN manifest_counts USING (request_id)
        FULL JOIN landed_counts USING (request_id)
    )
)
SELECT *, (
    jobs = total_pages AND done_jobs = total_pages AND raw_objects = total_pages
    AND manifest_rows = total_pages AND unloaded_jobs = 0 AND landed_records = manifest_records
) IS TRUE AS balanced
FROM counts
