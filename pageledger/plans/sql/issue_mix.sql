SELECT issue_name, count(*) AS incidents,
    row_number() OVER (ORDER BY count(*) DESC, issue_name NULLS LAST) AS position
FROM incidents
GROUP BY issue_name
