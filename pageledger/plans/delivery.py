"""Tables for keyed lookups: delivered results by request id, and source records by source key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pageledger.operators import results
from pageledger.operators.keyed import null_safe_semi_join, null_safe_anti_join
from pageledger.schemas import BIGINT, BOOLEAN, TEXT, extend_schema, struct_of
from pageledger.scratch import stage
from pageledger.sources.helpdesk import HELPDESK
from pageledger.sources.registry import matches_source, get_source_spec
from pageledger.sources.spec import SourceSpec
from pageledger.storage.bucketed import BucketedTable
from pageledger.storage.key_index import KeyIndex
from pageledger.storage.keyed_table import KeyedTable
from pageledger.storage.ledger import Ledger

_REQUEST_SCHEMA = struct_of(request_id=TEXT, complete=BOOLEAN)


def get_deliveries_table(ledger: Ledger, spec: SourceSpec = HELPDESK) -> BucketedTable:
    """Return the table of delivered rows, bucketed by ``request_id``."""
    schema = StructType([*_REQUEST_SCHEMA, *spec.landing_schema])
    return ledger.bucketed(f"{spec.name}_deliveries", schema, ["request_id"])


def delivery_receipts(ledger: Ledger) -> KeyedTable:
    """Return the receipts table: one entry per delivered request, with its ``rows`` count."""
    schema = extend_schema(_REQUEST_SCHEMA, rows=BIGINT, digest=BIGINT)
    return ledger.output("delivery_receipts", schema, key=["request_id"])


def deliver_request_results(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source: str = HELPDESK.name,
) -> DataFrame:
    """Write the current rows matching each finished request's keys, without calling the source.

    A request is finished when all its pages are done or dead-lettered, and ``complete`` if none is
    dead-lettered or missing. Each gets a row in ``delivery_receipts``, even if nothing matches. A
    rerun replaces only the changed deliveries and rewrites only their buckets. Returns all
    delivered rows.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    spec = get_source_spec(source)
    deliveries = get_deliveries_table(ledger, spec)
    receipts = delivery_receipts(ledger)
    landing = ledger.landing(spec).read()
    requests = ledger.read("fetch_requests")

    finished_requests = results.find_finished_requests(
        requests.filter(matches_source(spec)), ledger.read("page_jobs")
    )
    result_keys = stage(results.select_result_keys(spec, finished_requests, landing))
    expected_receipts = results.build_receipts(spec, finished_requests, result_keys)
    changed_receipts = stage(
        null_safe_anti_join(
            expected_receipts, receipts.read(), expected_receipts.columns
        )
    )
    if not changed_receipts.isEmpty():
        rows = results.join_landing_rows(
            spec,
            null_safe_semi_join(result_keys, changed_receipts, deliveries.by),
            landing,
        )
        # Write receipts last, so that an interrupted delivery is retried on the next run.
        deliveries.replace_keys(changed_receipts, rows)
        receipts.write(changed_receipts)
    return deliveries.read()


def request_results(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source: str = HELPDESK.name,
    *,
    request_id: str,
) -> DataFrame:
    """Read the delivered rows for one request, scanning a single bucket."""
    deliveries = get_deliveries_table(
        Ledger(spark, data_dir, store_dir), get_source_spec(source)
    )
    return deliveries.rows_for(
        spark.range(1).select(lit(request_id).alias("request_id"))
    )


def index_source_keys(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build or refresh a persistent index of incidents by id, order, tracking id and issue.

    The first run builds the index with the given number of ``buckets``. Later runs diff it against
    the source and rewrite only buckets with inserts, updates or deletes. Workers run with
    ``use_index`` serve pages from it. Returns every key with each of its matching records.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    index = KeyIndex(ledger, HELPDESK, buckets)
    index.refresh(*ledger.source_tables(HELPDESK))
    return index.entries().selectExpr(
        "key_field",
        "key_text",
        "id",
        "threads_id AS thread_id",
        "updatedon AS updated_on",
    )
