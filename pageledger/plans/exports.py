"""Bulk file export and import of a source, as an alternative to paginated fetching."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pageledger.functions.identity import deterministic_uuid
from pageledger.operators.lookup import build_source_records
from pageledger.policy import DEFAULT_NOW
from pageledger.scratch import repartition_if_small
from pageledger.sources import csv_download
from pageledger.sources.helpdesk import HELPDESK
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import JSON_LINES


def build_full_export(ledger: Ledger) -> DataFrame:
    """Return all helpdesk records with their export column names, ready to be written as text."""
    records = build_source_records(HELPDESK, *ledger.source_tables(HELPDESK))
    return repartition_if_small(records, *HELPDESK.entity_key).toDF(
        *HELPDESK.export_names
    )


def export_incident_threads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish all incidents, one JSON line per thread, and return the exported records."""
    ledger = Ledger(spark, data_dir, store_dir)
    exported_records = ledger.publish(
        "incident_export", build_full_export(ledger), file_format=JSON_LINES
    )
    return exported_records.toDF(*HELPDESK.landing_names)


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    *,
    download_dir: str,
) -> DataFrame:
    """Append the CSV files in ``download_dir`` to the landing table, and return their records.

    Each row's source file is recorded in ``_raw_uri``. Files with invalid headers are skipped, and
    the reason is recorded in ``download_headers``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    headers = ledger.publish(
        "download_headers", csv_download.inspect_headers(spark, HELPDESK, download_dir)
    )
    landing_rows = csv_download.read_download(
        HELPDESK, download_dir, headers
    ).withColumns(
        {
            "_request_id": deterministic_uuid(lit(download_dir)),
            "_page_no": lit(0),
            "_raw_uri": col("file"),
            "_ingested_at": lit(now),
        }
    )
    return (
        ledger.table("landing_rows")
        .append(landing_rows)
        .select(*HELPDESK.landing_names)
    )
