"""Operators for the raw zone and its manifest.

To avoid the small-files problem, pages are stored as rows in Parquet files rather than one file
each. Every write is recorded; the *object* at a path is the latest write to that path, so writing a
page again acts as an overwrite.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from pageledger import schemas
from pageledger.functions.states import has_status
from pageledger.operators.keyed import latest_per_key
from pageledger.scratch import stage


def raw_objects(writes: DataFrame) -> DataFrame:
    """Return the latest write per path. Drop or shrink ``body`` first if possible to shuffle less."""
    return latest_per_key(writes, ["raw_uri"], ["written_at"])


def select_objects_by_uri(writes: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the objects whose ``raw_uri`` appears in ``requested``.

    The URIs are staged first so that, if there are few, all other bodies are filtered at scan time.
    """
    uris = stage(requested.select("raw_uri").distinct())
    return raw_objects(writes.join(uris, "raw_uri", "left_semi"))


def find_newer_objects(writes: DataFrame, than: DataFrame) -> DataFrame:
    """Return the objects in ``writes`` that are missing from ``than`` or newer than its version."""
    is_up_to_date = expr(
        "new.raw_uri = held.raw_uri AND new.written_at <= held.written_at"
    )
    return (
        raw_objects(writes)
        .alias("new")
        .join(than.alias("held"), is_up_to_date, "left_anti")
    )


def with_fingerprint(writes: DataFrame) -> DataFrame:
    """Add each body's ``byte_size`` and ``sha256``."""
    return writes.withColumns(
        {"byte_size": octet_length("body").cast("bigint"), "sha256": sha2("body", 256)}
    )


def build_manifest_entries(fingerprints: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build manifest rows for newly landed objects. ``record_count`` is 0 until they are loaded."""
    page_key = ["request_id", "page_no"]
    entries = fingerprints.join(jobs.select(*page_key, "job_id"), page_key, "left")
    return entries.withColumn("record_count", lit(0)).to(schemas.RAW_MANIFEST)


def upsert_manifest(manifest: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into the manifest and add ``action``: inserted, replaced or kept."""

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("raw_uri", struct(*df.drop("raw_uri").columns).alias(name))

    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("new.written_at") > col("stored.written_at"), "replaced")
        .otherwise("kept")
    )
    merged_row = when(action == "kept", col("stored")).otherwise(col("new"))
    return (
        pack_as_struct(manifest, "stored")
        .join(pack_as_struct(entries, "new"), "raw_uri", "full")
        .select("raw_uri", action.alias("action"), merged_row.alias("row"))
        .select("raw_uri", "action", "row.*")
    )


def patch_record_counts(manifest: DataFrame, jobs: DataFrame) -> DataFrame:
    """Copy each done job's record count to the manifest if it loaded the current object version."""
    loads = jobs.filter(has_status("done")).select(
        "job_id", "raw_uri", "loaded_at", col("record_count").alias("loaded_records")
    )
    loaded_count = when(col("loaded_at") >= col("written_at"), col("loaded_records"))
    return (
        manifest.join(loads, ["job_id", "raw_uri"], "left")
        .withColumn("record_count", coalesce(loaded_count, "record_count"))
        .select(*manifest.columns)
    )


def is_past_retention(now: datetime, retention: timedelta) -> Column:
    """Return whether an object was written more than ``retention`` ago."""
    return col("written_at") < now - retention


def verify_checksums(
    fingerprints: DataFrame, manifest: DataFrame, now: datetime, retention: timedelta
) -> DataFrame:
    """Check each object's size and hash against its manifest entry."""
    actual = fingerprints.select(
        "raw_uri",
        col("byte_size").alias("actual_size"),
        col("sha256").alias("actual_sha256"),
    )
    is_missing = col("actual_size").isNull()
    verdict = (
        when(col("sha256").isNull(), "unlisted")
        .when(is_missing & is_past_retention(now, retention), "expired")
        .when(is_missing, "missing")
        .when(col("byte_size") != col("actual_size"), "size_differs")
        .when(col("sha256") != col("actual_sha256"), "hash_differs")
        .otherwise("ok")
    )
    return actual.join(manifest, "raw_uri", "full").select(
        "raw_uri", verdict.alias("verdict"), "actual_size", "actual_sha256"
    )
