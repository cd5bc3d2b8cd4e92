SELECT event_id, job_id, owner, lag(event_id) OVER in_order AS earlier_event_id,
    lag(owner) OVER in_order AS earlier_owner,
    (epoch_us(event_at) - epoch_us(lag(event_at) OVER in_order)) / 1e6 AS seconds_apart
FROM (SELECT DISTINCT * FROM job_events WHERE event_type <> 'raw_written')
WINDOW in_order AS (PARTITION BY job_id ORDER BY event_at, event_id)
QUALIFY event_type = 'claimed' AND lag(event_type) OVER in_order = 'claimed'
    AND seconds_apart <= 300
