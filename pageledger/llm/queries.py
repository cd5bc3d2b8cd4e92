"""Queries that run each operator on a data directory with production parameters.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding).
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    log1p,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from pageledger.functions.binding import prevent_inlining
from pageledger.llm.byte_pairs import BytePairCodec
from pageledger.llm.columns import WORD_PATTERN, assign_fold, sanitize_text, word_count
from pageledger.llm.compression_quality import (
    CompressionModel,
    fit_classifier,
    score_quality,
)
from pageledger.llm.host_rules import apply_host_rules
from pageledger.llm.jaccard_join import group_near_duplicates
from pageledger.llm.language_profiles import fit_profiles, identify_languages
from pageledger.llm.license_scan import scan_licenses
from pageledger.llm.merkle_manifest import (
    LEAF_FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_hash,
    proof_hash,
)
from pageledger.llm.mixing import MixtureConfig, mix_sources
from pageledger.llm.personal_data import find_personal_data
from pageledger.llm.sharding import assign_shards
from pageledger.llm.substring_dedup import remove_duplicate_spans
from pageledger.llm.top_k import quantize, search_top_k
from pageledger.llm.vector_codes import compress_vectors
from pageledger.operators.keyed import join_skewed_with_aggregate
from pageledger.scratch import stage
from pageledger.session import apply_preferred_settings

RANK_FILE = "byte_bpe_50k.tiktoken"
BASE_KINDS = ("email", "ip", "card", "phone")

# Maps each domain to its sources. Unlisted or null sources fall back to the default domain.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}
DEFAULT_DOMAIN = "web"

# 50% web, 30% reference and 20% news. Within each domain, English has three times the weight of any
# other language, and all sources are weighted equally.
TRAINING_MIX = MixtureConfig(
    levels=("domain", "lang", "source"),
    weights={
        **{("web",): 5, ("reference",): 3, ("news",): 2},
        **{(name, "en"): 3 for name in (DEFAULT_DOMAIN, *DOMAIN_SOURCES)},
    },
    share=0.8,
    max_epochs=2,
    seed=1,
)


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host."""
    evaluated = apply_host_rules(
        read_table(spark, data_dir, "documents"), col("source")
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (col("too_short") | col("repeats_words")).alias("base_failed"),
        *("kept", "host", "host_failure_rate", "host_blocked"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on all but the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    profiles = fit_profiles(docs.filter(assign_fold() != 0))
    predictions = identify_languages(docs, profiles)
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score", "margin")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality_model(docs, data_dir))
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, find the top 20 others by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return search_top_k(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ``TRAINING_MIX``, returning one row per document and epoch. Words count as tokens."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select(
        "doc_id",
        domain().alias("domain"),
        "lang",
        "source",
        word_count().alias("n_tokens"),
    )
    return mix_sources(stage(doc_sizes), TRAINING_MIX, col("n_tokens"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return tokenize(docs, tokenizer_dir).drop("token_ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for ``BASE_KINDS``."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*pii_types))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted)

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels.

    ``base_labels`` uses name mentions only, while ``labels`` also includes matched notices.
    ``score`` is the containment of the best match, or 0 if there is no match.
    """
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").cast("long").alias("first_word"),
        array_max("mentions.start").cast("long").alias("last_word"),
        concat_ws(",", sort_array(array_distinct("mentions.label"))).alias(
            "base_labels"
        ),
        concat_ws(",", "labels").alias("labels"),
        zeroifnull(array_max("matches.containment")).alias("score"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards, partitioned by language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    sharded = assign_shards(
        docs, ["lang", "source", log1p(octet_length("text"))], shards=8
    )
    return sharded.select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 20 words and summarize the result per document.

    Return the original word count, the removed word count and the SHA-256 of the remaining words.
    """
    docs = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 20
    )
    return docs.withColumn(
        "kept",
        prevent_inlining(regexp_extract_all(sanitize_text(), lit(WORD_PATTERN), 0)),
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode embeddings in four bytes, with per-vector and per-label error and a codebook digest."""
    vectors = quantize(
        read_table(spark, data_dir, "embeddings"), scale=1024, keep=["label"]
    )
    compression = compress_vectors(vectors, parts=4, entries=256, rounds=4)
    codebooks = ",".join(map(str, compression.codebooks.ravel()))

    encoded = compression.rows.withColumn("labelled", struct("label"))
    label_errors = encoded.groupBy("labelled").agg(F.sum("error").alias("label_error"))
    return join_skewed_with_aggregate(encoded, label_errors, ["labelled"]).select(
        "vec_id",
        array_join(transform("codes", lambda c: format_string("%02x", c)), "").alias(
            "code"
        ),
        "error",
        "label_error",
        lit(hashlib.sha256(codebooks.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def manifest_verdicts(docs: DataFrame, text_col: str) -> DataFrame:
    """Return each document's manifest entry and verify ``text_col`` against its Merkle proof."""
    claimed_hash = leaf_hash(
        [text_col if name == "text" else name for name in LEAF_FIELDS]
    )
    manifest = build_manifest(docs, keep=[claimed_hash.alias("claimed")])
    return manifest.select(
        *("doc_id", "leaf", "subroot", "root"),
        proof_hash().alias("proof_sha256"),
        compute_root_from_proof("claimed").alias("folded_root"),
    ).withColumn("verified", col("folded_root") == col("root"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the preferred session settings and read a Parquet table from ``data_dir``."""
    apply_preferred_settings(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fit_quality_model(docs: DataFrame, data_dir: str) -> CompressionModel:
    """Fit the quality classifier on the labelled rows of ``docs`` that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_classifier(docs, labels.filter(assign_fold() != 0))


def domain() -> Column:
    """Map a document's ``source`` to its domain using ``DOMAIN_SOURCES``."""
    cases = (
        when(col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*cases, lit(DEFAULT_DOMAIN))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and digests to verify the round trip.

    ``RANK_FILE`` is read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment
    variable.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    codec = BytePairCodec(docs.sparkSession, rank_file)
    return docs.select("doc_id", codec.round_trip().alias("trip")).select(
        "doc_id",
        size("trip.token_ids").cast("long").alias("n_tokens"),
        sha2("trip.packed", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.token_ids",
    )


def _is_held_out() -> Column:
    return assign_fold().eqNullSafe(0).alias("held_out")
