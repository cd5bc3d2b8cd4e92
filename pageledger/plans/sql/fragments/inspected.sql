-- The rows of objects as JSON documents, their records and members, and a verdict on each.
documents AS (
    SELECT * EXCLUDE (body), try(decode(body)) IS NOT NULL AS is_utf8,
        TRY_CAST(try(decode(body)) AS JSON) AS doc
    FROM objects
),
records AS (
    SELECT raw_uri, written_at, unnest(items) AS record, unnest(range(len(items))) AS record_no
    FROM (SELECT *, json_extract(doc, '$.incidents[*]') AS items FROM documents)
),
members AS (
    SELECT raw_uri, written_at, record_no,
        unnest(json_keys(record)) AS name, unnest(json_extract(record, '$.*')) AS value
    FROM records
),
export_fields AS (
    SELECT 'text' AS kind, unnest([
        'id', 'issue.name', 'issue.parentResponse.name', 'orderId', 'trackingId',
        'orderItemProductFSN', 'sellerId', 'source', 'status.status', 'status.statusType',
        'subject',
        'lastUpdatedByUser', 'queue', 'assignedTo', 'threads.id', 'threads.channel.name',
        'threads.contentType', 'threads.createdBy', 'threads.threadEntryType.name',
        'threads.updatedBy']) AS name
    UNION ALL
    SELECT 'whole', unnest([
        'issue.id', 'issue.parentResponse.id', 'incidentScore', 'status.id', 'agingScore',
        'threads.channel.id', 'threads.threadEntryType.id'])
    UNION ALL
    SELECT 'number', unnest(['orderItemId', 'orderItemUnitId', 'threads.communicationId'])
    UNION ALL
    SELECT 'flag', unnest(['resolutionDeadlineBreach', 'threads.systemThread'])
    UNION ALL
    SELECT 'time', unnest(['resolutionDeadline', 'updatedOn', 'threads.createdAt'])
),
member_faults AS (
    SELECT raw_uri, written_at, bool_or(kind IS NULL) AS has_unknown,
        bool_or(json_type(value) <> 'NULL' AND NOT CASE kind
            WHEN 'text' THEN json_type(value) = 'VARCHAR'
            WHEN 'whole' THEN json_type(value) IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(value::VARCHAR AS BIGINT) IS NOT NULL
            WHEN 'number' THEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'flag' THEN json_type(value) = 'BOOLEAN'
            WHEN 'time' THEN regexp_full_match(value::VARCHAR, '"[-\d]+T[:.\d]+(Z|[+-]\d\d:\d\d)"')
                AND TRY_CAST(trim(value::VARCHAR, '"') AS TIMESTAMPTZ) IS NOT NULL
        END) AS has_misfit
    FROM members LEFT JOIN export_fields USING (name)
    GROUP BY raw_uri, written_at
),
record_faults AS (
    SELECT raw_uri, written_at, count(*) AS found,
        bool_or(json_type(record) IS DISTINCT FROM 'OBJECT') AS has_non_object,
        bool_or(json_extract_string(record, '$.id') IS NULL) AS lacks_id
    FROM records
    GROUP BY raw_uri, written_at
),
inspected AS (
    SELECT d.*, coalesce(found, 0)::INTEGER AS found,
        CASE
            WHEN NOT is_utf8 THEN 'not_utf8'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR has_non_object
                OR json_type(doc, '$.incidents') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
            WHEN found IS NULL THEN 'empty'
            WHEN lacks_id THEN 'missing_id'
            WHEN has_unknown THEN 'unknown_field'
            WHEN has_misfit THEN 'bad_value'
            ELSE 'ok'
        END AS verdict
    FROM documents d
    LEFT JOIN record_faults USING (raw_uri, written_at)
    LEFT JOIN member_faults USING (raw_uri, written_at)
)
