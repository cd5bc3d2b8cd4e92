-- The best landed row of each incident and thread.
current_rows AS (
    SELECT * FROM landing_rows
    QUALIFY row_number() OVER (PARTITION BY id, threads_id ORDER BY ${best_first}) = 1
)
