"""Source spec for the helpdesk incident system: one record per incident and conversation thread."""

from pageledger.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INCIDENT_THREADS,
    INCIDENTS,
    TIMESTAMP,
    TEXT,
)
from pageledger.sources.spec import Field, SourceTable, SourceSpec

# Field mappings in export order: export name, source column, data type.
_INCIDENT_FIELDS = (
    Field("id", "id", TEXT),
    Field("issue.id", "issue_id", BIGINT),
    Field("issue.name", "issue_name", TEXT),
    Field("issue.parentResponse.id", "issue_parent_id", BIGINT),
    Field("issue.parentResponse.name", "issue_parent_name", TEXT),
    Field("orderId", "order_id", TEXT),
    Field("orderItemId", "order_item_id", BIGINT, landed_as=DOUBLE),
    Field("orderItemUnitId", "order_item_unit_id", BIGINT, landed_as=DOUBLE),
    Field("trackingId", "tracking_id", TEXT),
    Field("orderItemProductFSN", "order_item_product_fsn", TEXT),
    Field("incidentScore", "incident_score", BIGINT),
    Field("resolutionDeadline", "resolution_deadline", TIMESTAMP),
    Field("resolutionDeadlineBreach", "resolution_deadline_breach", BOOLEAN),
    Field("sellerId", "seller_id", TEXT),
    Field("source", "source", TEXT),
    Field("status.id", "status_id", BIGINT),
    Field("status.status", "status_status", TEXT),
    Field("status.statusType", "status_status_type", TEXT),
    Field("subject", "subject", TEXT),
    Field("updatedOn", "updated_on", TIMESTAMP),
    Field("agingScore", "aging_score", BIGINT),
    Field("lastUpdatedByUser", "last_updated_by_user", TEXT),
    Field("queue", "queue", TEXT),
    Field("assignedTo", "assigned_to", TEXT),
)
_THREAD_FIELDS = (
    Field("threads.id", "thread_id", TEXT),
    Field("threads.channel.id", "channel_id", BIGINT),
    Field("threads.channel.name", "channel_name", TEXT),
    Field("threads.communicationId", "communication_id", BIGINT, landed_as=DOUBLE),
    Field("threads.contentType", "content_type", TEXT),
    Field("threads.createdAt", "created_at", TIMESTAMP),
    Field("threads.createdBy", "created_by", TEXT),
    Field("threads.systemThread", "system_thread", BOOLEAN),
    Field("threads.threadEntryType.id", "thread_entry_type_id", BIGINT),
    Field("threads.threadEntryType.name", "thread_entry_type_name", TEXT),
    Field("threads.updatedBy", "updated_by", TEXT),
)

HELPDESK = SourceSpec(
    name="helpdesk",
    entity="incidents",
    parent=SourceTable("incidents", INCIDENTS, "id", _INCIDENT_FIELDS),
    child=SourceTable(
        "incident_threads", INCIDENT_THREADS, "incident_id", _THREAD_FIELDS
    ),
    key_lists={"incident_ids": "id", "order_ids": "order_id"},
    entity_key=("id", "threads_id"),
    version="updatedon",
    child_order=("threads_createdat", "threads_id"),
    also_indexed=("tracking_id", "issue_name"),
)

# Export fields that consumers require in every record. Their values may be null.
REQUIRED_NAMES = (
    "id",
    "issue.id",
    "issue.name",
    "orderId",
    "trackingId",
    "status.status",
    "status.statusType",
    "agingScore",
    "threads.id",
    "threads.threadEntryType.name",
    "threads.channel.name",
)

# The in-house carrier's common tracking id prefix and its three known variants.
IN_HOUSE_CARRIER = "TRK"
IN_HOUSE_PREFIXES = ("TRKA", "TRKB", "TRKC")

# Data quality thresholds: threads per incident, and the tracking id null rate.
EXPECTED_THREAD_FACTOR = 2.481
THREAD_FACTOR_BOUNDS = (1.5, 3.5)
VOLUME_RATIO_BOUNDS = (0.8, 1.2)
UNTRACKED_SHARE_BOUNDS = (0.08, 0.20)
