"""Five-stage pipeline that turns collected documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name, and empty input gives empty output.
Texts are never truncated.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from pageledger import files
from pageledger.llm import queries
from pageledger.llm.columns import word_count
from pageledger.llm.compression_quality import score_quality
from pageledger.llm.jaccard_join import drop_near_duplicates
from pageledger.llm.mixing import mix_sources
from pageledger.llm.personal_data import mask_personal_data
from pageledger.scratch import new_scratch_path
from pageledger.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and empty texts.

    The classifier is trained on the ``labels`` table in ``sf_dir``; without labels it accepts all
    non-empty texts. The threshold is inclusive, and duplicate rows get the same prediction.
    """
    scored = score_quality(
        _pack_rows(docs, "text"), queries.fit_quality_model(docs, sf_dir)
    )
    return scored.filter("predicted = 1").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group.

    Null ids sort last. Texts with no words are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed.

    All rows are preserved, including duplicates, and null texts stay null.
    """
    masked = mask_personal_data(_pack_rows(docs, "text"))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("text") != col("row.text"), updated_row).otherwise(col("row"))
    return masked.select(inline(array(row)))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Emit each document once per epoch in which the training mixture includes it.

    A null language or source counts as a distinct value, a null text has zero tokens, and rows
    with the same id are sampled together.
    """
    packed = _pack_rows(docs, "doc_id", "text", "lang", "source").withColumn(
        "domain", queries.domain()
    )
    return mix_sources(packed, queries.TRAINING_MIX, word_count()).select("row.*")


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and round-trip digests per row. Null and empty texts have no tokens."""
    return queries.tokenize(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("personal_data", mask_personal_details),
    ("source_mixing", mix_to_target_weights),
    ("byte_pair_encoding", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each stage is checkpointed as Parquet under ``work_dir``, so losing an executor never recomputes
    an earlier stage. Pass the same ``work_dir`` to resume an interrupted run after its last
    completed stage; use a different one for different input. It defaults to a new directory on
    shared storage.
    """
    work_dir = (work_dir or new_scratch_path(spark, "corpus")).rstrip("/")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        output_path = _find_completed_attempt(spark, f"{work_dir}/{name}")
        if not output_path:
            output_path = f"{work_dir}/{name}/attempt-{uuid.uuid4().hex}"
            apply_stage(spark, docs, sf_dir).write.parquet(output_path)
            files.touch(spark, f"{output_path}/_finished")
        docs = spark.read.parquet(output_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the directory containing the token ids."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "work_dir", help="takes each stage's result; give it again to resume"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    run(spark, options.data_dir, options.work_dir)
    print(
        _find_completed_attempt(
            spark, f"{options.work_dir.rstrip('/')}/{STAGES[-1][0]}"
        )
    )


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """Find an attempt with a ``_finished`` marker. Interrupted ones stay on disk without it."""
    attempts = (
        f"{stage_dir}/{name}" for name in files.list_directory(spark, stage_dir)
    )
    return next(
        (path for path in attempts if files.exists(spark, f"{path}/_finished")), None
    )


def _pack_rows(docs: DataFrame, *needed: str) -> DataFrame:
    """Select ``needed`` plus a ``row`` struct of all columns, nested to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *needed)


if __name__ == "__main__":
    main()
