"""Streaming ingestion: submissions to pages, raw bodies to records, records to current rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from pageledger.operators.bodies import is_loadable, landing_records
from pageledger.operators.current import stream_current_updates
from pageledger.operators.landing import PAGE_KEY
from pageledger.operators.planning import payload_size
from pageledger.operators.raw_zone import with_fingerprint
from pageledger.policy import DEFAULT_NOW
from pageledger.schemas import BIGINT, TIMESTAMP, INT, TEXT, extend_schema, struct_of
from pageledger.sources.helpdesk import HELPDESK
from pageledger.sources.registry import by_source
from pageledger.sources.spec import INGESTION_METADATA, SourceSpec
from pageledger.storage.ledger import Ledger, landing_partition_columns
from pageledger.storage.table import Table
from pageledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob
from pageledger.workflows.collect import (
    collect_submissions,
    union_parse_results,
    parsed_once,
    quarantine,
)

_LAST_WRITE_SCHEMA = struct_of(
    request_id=TEXT,
    page_no=INT,
    raw_uri=TEXT,
    written_at=TIMESTAMP,
    byte_size=BIGINT,
    sha256=TEXT,
    writes=BIGINT,
)


def stream_collect_submissions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    pace: TriggerConfig = AVAILABLE_NOW,
    use_index: bool = False,
) -> DataFrame:
    """Validate, plan, fetch, land and load submissions as they arrive, and return their pages.

    With ``use_index``, each batch looks up its keys in the index built by ``index_source_keys``
    instead of scanning the whole source.
    """
    ledger = Ledger(spark, data_dir, store_dir, start_empty=True, use_index=use_index)
    stream = StreamingJob(ledger, "collect_submissions", pace)
    stream.run(
        stream.read("submissions"),
        lambda batch, tag: collect_submissions(ledger, batch, tag, pace.clock(now)),
    )
    return ledger.read("page_jobs").select(
        *PAGE_KEY, by_source(payload_size).alias("key_count"), "status", "record_count"
    )


def stream_raw_to_landing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append the records of each raw write to its source's streamed landing table exactly once.

    Bodies that cannot be loaded go to ``stream_quarantine`` and do not block the others.
    Returns all rows of the helpdesk source's table.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    stream = StreamingJob(ledger, "raw_to_landing", pace)
    quarantine_table = quarantine(ledger, "stream_quarantine")
    processed_writes = ledger.output(
        "streamed_writes", struct_of(raw_uri=TEXT, written_at=TIMESTAMP)
    )
    dedup_key = processed_writes.schema.names

    def get_landing_table(spec: SourceSpec) -> Table:
        schema = extend_schema(spec.record_schema, **INGESTION_METADATA, record_no=INT)
        return ledger.output(
            f"{spec.landing_table}_streamed",
            schema,
            folders=landing_partition_columns(),
        )

    def load_batch(raw_writes: DataFrame, tag: str) -> None:
        # Redeliveries keep their timestamp, so skip history before the batch's earliest write.
        min_written_at = raw_writes.select(F.min("written_at")).scalar()
        recent = processed_writes.read().filter(col("written_at") >= min_written_at)
        new_writes = raw_writes.dropDuplicates(dedup_key).join(
            recent, dedup_key, "left_anti"
        )
        with parsed_once(new_writes) as parsed:
            for spec, bodies in parsed.items():
                table = get_landing_table(spec)
                table.write(
                    table.gathered(landing_records(bodies, col("written_at"))), tag
                )
            quarantine_table.append(
                union_parse_results(parsed).filter(~is_loadable()), tag
            )
            processed_writes.append(union_parse_results(parsed), tag)

    stream.run(stream.read("raw_pages"), load_batch)
    return get_landing_table(HELPDESK).read()


def stream_current_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a current-state table incrementally as rows land.

    Each batch upserts only the latest row of each affected entity, without reading the table.
    """
    stream = StreamingJob(Ledger(spark, data_dir, store_dir), "current_rows", pace)
    updates = stream_current_updates(HELPDESK, stream.read("landing_rows")).to(
        HELPDESK.landing_schema
    )
    table_name = f"{HELPDESK.current_view}_streamed"
    return stream.mirror(updates, HELPDESK.entity_key, name=table_name).read()


def stream_dedupe_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate redelivered and retried raw writes to the latest per page, regardless of path.

    The result is stored in ``deduplicated_pages``. Streaming state tracks the writes seen, but not
    their bodies. Each batch upserts only the pages it changes, without reading the table.
    """
    stream = StreamingJob(Ledger(spark, data_dir, store_dir), "dedupe_pages", pace)
    latest_write = F.max(struct("written_at", "raw_uri", "byte_size", "sha256"))
    pages = (
        with_fingerprint(stream.read("raw_pages"))
        .to(_LAST_WRITE_SCHEMA)
        .dropDuplicates([*PAGE_KEY, "written_at", "raw_uri"])
        .groupBy(*PAGE_KEY)
        .agg(latest_write.alias("last"), count("*").alias("writes"))
        .select(*PAGE_KEY, "last.*", "writes")
    )
    return stream.mirror(
        pages.to(_LAST_WRITE_SCHEMA), PAGE_KEY, "deduplicated_pages"
    ).read()
