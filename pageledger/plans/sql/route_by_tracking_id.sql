SELECT id,
    CASE WHEN tracking_id IS NULL THEN 'needs_lookup'
         WHEN tracking_id LIKE 'TRK%' THEN 'house_carrier'
         ELSE 'other' END AS route,
    order_id, tracking_id
FROM incidents
