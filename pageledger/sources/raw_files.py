"""Read a raw zone with one file per page, as written to object storage by a per-page worker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from pageledger.functions.identity import RAW_URI_PATTERN


def read_raw_files(spark: SparkSession, root_path: str) -> DataFrame:
    """Read the page files under ``root_path`` as raw writes, timestamped by modification time.

    Files whose path does not match the raw URI pattern are skipped.
    """
    files_df = spark.read.format("binaryFile").load(
        root_path, recursiveFileLookup=True, pathGlobFilter="page=*.json"
    )
    raw_uri, source, _, request_id, page_no = (
        regexp_extract("path", f"{RAW_URI_PATTERN}$", group) for group in range(5)
    )
    return files_df.filter(raw_uri != "").select(
        raw_uri.alias("raw_uri"),
        source.alias("source"),
        request_id.alias("request_id"),
        page_no.try_cast("int").alias("page_no"),
        col("modificationTime").alias("written_at"),
        lit(None).cast("string").alias("content_type"),
        col("content").alias("body"),
    )
