-- The whole export under landing names, with exact integers.
export_rows AS (
    SELECT i.id, i.issue_id, i.issue_name,
        i.issue_parent_id AS issue_parentresponse_id,
        i.issue_parent_name AS issue_parentresponse_name,
        i.order_id AS orderid,
        i.order_item_id AS orderitemid,
        i.order_item_unit_id AS orderitemunitid,
        i.tracking_id AS trackingid,
        i.order_item_product_fsn AS orderitemproductfsn,
        i.incident_score::BIGINT AS incidentscore,
        i.resolution_deadline AS resolutiondeadline,
        i.resolution_deadline_breach AS resolutiondeadlinebreach,
        i.seller_id AS sellerid,
        i.source, i.status_id, i.status_status,
        i.status_status_type AS status_statustype,
        i.subject,
        i.updated_on AS updatedon,
        i.aging_score::BIGINT AS agingscore,
        i.last_updated_by_user AS lastupdatedbyuser,
        i.queue,
        i.assigned_to AS assignedto,
        t.thread_id AS threads_id,
        t.channel_id AS threads_channel_id,
        t.channel_name AS threads_channel_name,
        t.communication_id AS threads_communicationid,
        t.content_type AS threads_contenttype,
        t.created_at AS threads_createdat,
        t.created_by AS threads_createdby,
        t.system_thread AS threads_systemthread,
        t.thread_entry_type_id AS threads_threadentrytype_id,
        t.thread_entry_type_name AS threads_threadentrytype_name,
        t.updated_by AS threads_updatedby
    FROM incidents i
    LEFT JOIN incident_threads t ON t.incident_id = i.id
)
