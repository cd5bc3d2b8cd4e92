WITH ${objects},
${inspected},
problems AS (
    SELECT raw_uri, written_at, 'missing' AS problem,
        unnest(list_filter(
            ['id', 'issue.id', 'issue.name', 'orderId', 'trackingId', 'status.status',
             'status.statusType', 'agingScore', 'threads.id', 'threads.threadEntryType.name',
             'threads.channel.name'],
            lambda required: NOT list_contains(names, required)
        )) AS field_name
    FROM (SELECT *, json_keys(record) AS names FROM records)
    UNION ALL
    SELECT raw_uri, written_at, 'unknown', name
    FROM members WHERE name NOT IN (SELECT name FROM export_fields)
    GROUP BY raw_uri, written_at, record_no, name
    UNION ALL
    SELECT raw_uri, written_at, 'collision', replace(name, '.', '_') AS flat
    FROM members
    GROUP BY raw_uri, written_at, record_no, flat
    HAVING count(DISTINCT name) > 1
)
SELECT problem, field_name, count(*) AS records, count(DISTINCT raw_uri) AS objects,
    min(written_at) AS first_seen_at
FROM problems
WHERE raw_uri IN (SELECT raw_uri FROM inspected WHERE verdict NOT IN ('not_utf8', 'malformed'))
GROUP BY problem, field_name
