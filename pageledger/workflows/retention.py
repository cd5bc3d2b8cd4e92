"""Retention for the store's raw zone, applied to whole daily partitions."""

from datetime import UTC, datetime

from pyspark.sql.functions import regexp_extract

from pageledger.schemas import TEXT, struct_of
from pageledger.storage.ledger import Ledger


def retire_writes(ledger: Ledger, before: datetime) -> None:
    """Retire raw zone writes older than ``before`` and publish the fully retired folders.

    No job reads the folders in ``retired_raw_folders`` again, so the storage lifecycle job may
    delete them at any time to reclaim their space. The library itself never deletes raw data. The
    file listing that finds these folders runs only once a day.
    """
    ledger.retire_raw_pages(before)
    report = ledger.output("retired_raw_folders", struct_of(folder=TEXT))
    cutoff_date = before.astimezone(UTC).date()
    if report.has(report_tag := f"{cutoff_date:%Y%m%d}"):
        return
    raw_table = ledger.table("raw_pages")
    raw_files = ledger.spark.read.format("binaryFile").load(
        raw_table.path, recursiveFileLookup=True
    )
    folder, day = (
        regexp_extract("path", "(.*/written_day=([^/]*))/", group) for group in (1, 2)
    )
    retired = raw_files.filter(day.try_cast("date") < cutoff_date).select(
        folder.alias("folder")
    )
    report.write(retired.distinct(), report_tag, replace=True)
