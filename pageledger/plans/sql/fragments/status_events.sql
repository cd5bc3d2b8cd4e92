-- The distinct events of a known type, with the status that each stands for.
status_events AS (
    SELECT DISTINCT *
    FROM job_events
    JOIN (
        VALUES ('planned', 'pending'), ('requeued', 'pending'), ('released', 'pending'),
            ('claimed', 'in_progress'), ('raw_written', 'in_progress'), ('error', 'in_progress'),
            ('loaded', 'done'), ('dead', 'dead')
    ) AS meanings(event_type, status) USING (event_type)
)
