SELECT id, count(*) AS threads, row_number() OVER (ORDER BY count(*) DESC, id) AS position
FROM incidents JOIN incident_threads ON incident_id = id
GROUP BY id
HAVING count(*) > 1
