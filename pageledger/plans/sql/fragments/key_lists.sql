-- The two key lists of the JSON column doc.
CASE WHEN json_type(doc, '$.incident_ids') = 'ARRAY'
     THEN json_extract_string(doc, '$.incident_ids[*]') ELSE [] END AS incident_ids,
CASE WHEN json_type(doc, '$.order_ids') = 'ARRAY'
     THEN json_extract_string(doc, '$.order_ids[*]') ELSE [] END AS order_ids
