"""Table schemas. Every table is read with an explicit schema; nothing is inferred.

Landing table schemas are not defined here because they are derived from each source's spec.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, /, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *struct_of(**columns)])


SOURCE_REGISTRY = struct_of(
    source=TEXT,
    batch_cap=INT,
    min_interval_s=DOUBLE,
    paused=BOOLEAN,
    updated_at=TIMESTAMP,
    commands=ArrayType(struct_of(paused=BOOLEAN, issued_at=TIMESTAMP)),
)

SUBMISSIONS = struct_of(
    request_id=TEXT, source=TEXT, query_spec=TEXT, received_at=TIMESTAMP
)

FETCH_REQUESTS = struct_of(
    request_id=TEXT,
    source=TEXT,
    query_spec=TEXT,
    total_pages=INT,
    status=TEXT,
    created_at=TIMESTAMP,
    closed_at=TIMESTAMP,
)

PAGE_JOBS = struct_of(
    job_id=TEXT,
    request_id=TEXT,
    source=TEXT,
    page_no=INT,
    page_payload=TEXT,
    status=TEXT,
    attempts=INT,
    owner=TEXT,
    lease_expires_at=TIMESTAMP,
    raw_uri=TEXT,
    raw_written_at=TIMESTAMP,
    loaded_at=TIMESTAMP,
    record_count=INT,
    last_error=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

# Modified jobs waiting to be written, with the event types of their state transitions.
CHANGED_JOBS = extend_schema(PAGE_JOBS, events=ArrayType(TEXT))

RAW_PAGES = struct_of(
    raw_uri=TEXT,
    source=TEXT,
    request_id=TEXT,
    page_no=INT,
    written_at=TIMESTAMP,
    content_type=TEXT,
    body=BINARY,
)

RAW_MANIFEST = struct_of(
    raw_uri=TEXT,
    job_id=TEXT,
    request_id=TEXT,
    source=TEXT,
    page_no=INT,
    record_count=INT,
    byte_size=BIGINT,
    sha256=TEXT,
    written_at=TIMESTAMP,
)

JOB_EVENTS = struct_of(
    event_id=BIGINT,
    job_id=TEXT,
    request_id=TEXT,
    source=TEXT,
    page_no=INT,
    event_type=TEXT,
    event_at=TIMESTAMP,
    owner=TEXT,
    error_text=TEXT,
)

QUEUE_ENTRIES = struct_of(
    entry_id=BIGINT,
    queue_name=TEXT,
    task_name=TEXT,
    args=TEXT,
    status=TEXT,
    worker_id=BIGINT,
    attempts=INT,
    scheduled_at=TIMESTAMP,
)

WORKER_HEARTBEATS = struct_of(worker_id=BIGINT, beat_at=TIMESTAMP)

INCIDENTS = struct_of(
    id=TEXT,
    issue_id=BIGINT,
    issue_name=TEXT,
    issue_parent_id=BIGINT,
    issue_parent_name=TEXT,
    issue_grandparent_id=BIGINT,
    issue_grandparent_name=TEXT,
    order_id=TEXT,
    order_item_id=BIGINT,
    order_item_unit_id=BIGINT,
    tracking_id=TEXT,
    order_item_product_fsn=TEXT,
    incident_score=INT,
    resolution_deadline=TIMESTAMP,
    resolution_deadline_breach=BOOLEAN,
    resolution_re_deadline=TIMESTAMP,
    seller_id=TEXT,
    source=TEXT,
    status_id=BIGINT,
    status_status=TEXT,
    status_status_type=TEXT,
    subject=TEXT,
    updated_on=TIMESTAMP,
    aging_score=INT,
    last_updated_by_user=TEXT,
    payment_id=TEXT,
    booking_id=TEXT,
    reverse_tracking_id=TEXT,
    return_id=TEXT,
    queue=TEXT,
    assigned_to=TEXT,
    created_at=TIMESTAMP,
)

INCIDENT_THREADS = struct_of(
    thread_id=TEXT,
    incident_id=TEXT,
    channel_id=BIGINT,
    channel_name=TEXT,
    communication_id=BIGINT,
    content_type=TEXT,
    created_at=TIMESTAMP,
    created_by=TEXT,
    system_thread=BOOLEAN,
    thread_entry_type_id=BIGINT,
    thread_entry_type_name=TEXT,
    updated_at=TIMESTAMP,
    updated_by=TEXT,
)

# Storefront customers, limited to the key used to fetch their orders.
CUSTOMER = struct_of(c_custkey=BIGINT)
