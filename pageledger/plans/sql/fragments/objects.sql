-- The latest write at each raw path.
objects AS (
    SELECT * FROM raw_pages
    QUALIFY row_number() OVER (PARTITION BY raw_uri ORDER BY written_at DESC) = 1
)
