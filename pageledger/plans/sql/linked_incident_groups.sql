WITH RECURSIVE links AS (
    SELECT a.id AS one, b.id AS other FROM incidents a JOIN incidents b USING (order_id)
    WHERE order_id <> ''
    UNION
    SELECT a.id, b.id FROM incidents a JOIN incidents b USING (tracking_id)
    WHERE tracking_id <> ''
),
reached(id, member) AS (
    SELECT id, id FROM incidents
    UNION
    SELECT id, other FROM reached JOIN links ON one = member
)
SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id
