"""Read-only data quality checks for the raw zone. Bodies are summarized before any shuffle."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    inline,
    lit,
    sha2,
    struct,
    transform,
    unhex,
)

from pageledger.functions.json_text import to_json
from pageledger.operators.bodies import inspect_bodies, parse_bodies, with_schema_drift
from pageledger.operators.keyed import sum_by_key
from pageledger.operators.raw_zone import (
    verify_checksums,
    raw_objects,
    with_fingerprint,
)
from pageledger.policy import DEFAULT_NOW, RAW_RETENTION
from pageledger.scratch import repartition_if_small
from pageledger.sources.helpdesk import HELPDESK, REQUIRED_NAMES
from pageledger.sources.registry import matches_source, split_by_source
from pageledger.storage.ledger import Ledger


def list_raw_objects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize the raw zone per request. Surplus objects are duplicate pages at other paths."""
    objects = raw_objects(
        with_fingerprint(Ledger(spark, data_dir, store_dir).read("raw_pages"))
    )
    page_count = count_distinct("page_no")
    return objects.groupBy("source", "request_id").agg(
        count("*").alias("objects"),
        page_count.alias("pages"),
        (count("*") - page_count).alias("surplus_objects"),
        F.sum("byte_size").alias("total_bytes"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    )


def triage_raw_objects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each raw object so that malformed pages are not mistaken for empty ones."""
    raw_pages = repartition_if_small(
        Ledger(spark, data_dir, store_dir).read("raw_pages"), "raw_uri"
    )
    return raw_objects(inspect_bodies(raw_pages)).select(
        "raw_uri", "verdict", col("record_count").alias("records"), "count_matches"
    )


def export_field_drift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report schema drift (missing, unknown or colliding fields) with counts and first-seen time."""
    raw_pages = (
        Ledger(spark, data_dir, store_dir)
        .read("raw_pages")
        .filter(matches_source(HELPDESK))
    )
    objects = raw_objects(
        with_schema_drift(
            HELPDESK, repartition_if_small(raw_pages, "raw_uri"), REQUIRED_NAMES
        )
    )
    return (
        objects.select("raw_uri", "written_at", inline("problems"))
        .groupBy("problem", "field_name")
        .agg(
            F.sum("records").alias("records"),
            count_distinct("raw_uri").alias("objects"),
            F.min("written_at").alias("first_seen_at"),
        )
    )


def verify_raw_checksums(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention: timedelta = RAW_RETENTION,
) -> DataFrame:
    """Verify checksums against the manifest. Missing objects count as lost unless past retention."""
    ledger = Ledger(spark, data_dir, store_dir)
    objects = raw_objects(with_fingerprint(ledger.read("raw_pages")))
    return verify_checksums(objects, ledger.read("raw_manifest"), now, retention)


def verify_landed_content(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile each raw object's records with its landed rows, comparing every field.

    Row counts alone cannot detect changed values. This counts distinct records that match
    (``faithful``), exist only in the raw object (``not_landed``), or exist only in the landing table
    (``not_in_bytes``, e.g. after a retry overwrites the raw object). Only digests are shuffled.
    """
    ledger = Ledger(spark, data_dir, store_dir)

    def hash_record(record: Column) -> Column:
        return unhex(sha2(to_json(record), 256))

    digest_dfs = []
    for spec, source_pages in split_by_source(ledger.read("raw_pages")):
        raw_pages = repartition_if_small(source_pages, "raw_uri")
        parsed = parse_bodies(spec, raw_pages).withColumn(
            "digests", transform("records", hash_record)
        )
        raw_digests = raw_objects(parsed).select(
            "raw_uri", explode_outer("digests").alias("digest"), lit(1).alias("stored")
        )
        landed_digests = repartition_if_small(
            ledger.landing(spec).read(), "_raw_uri"
        ).select(
            col("_raw_uri").alias("raw_uri"),
            hash_record(struct(*spec.landing_names)).alias("digest"),
            lit(1).alias("landed"),
        )
        digest_dfs += [raw_digests, landed_digests]
    return (
        sum_by_key(["raw_uri", "digest"], *digest_dfs)
        .groupBy("raw_uri")
        .agg(
            expr("count_if(stored > 0 AND landed > 0) AS faithful"),
            expr("count_if(landed = 0 AND digest IS NOT NULL) AS not_landed"),
            expr("count_if(stored = 0) AS not_in_bytes"),
            expr("max(stored) > 0 AS has_object"),
        )
        .filter("has_object")
        .drop("has_object")
    )
