"""Models that help prioritize data collection, evaluated with a time-based train/test split."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bround,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    to_json,
    transform,
    when,
    zeroifnull,
)

from pageledger.functions.binding import let
from pageledger.functions.times import seconds_between
from pageledger.policy import DEFAULT_NOW
from pageledger.scratch import repartition_if_small, stage
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import JSON_LINES

TRAIN_BEFORE = datetime(2025, 3, 15, tzinfo=UTC)

# Regularization strength in equivalent training rows, so its effect decreases as the data grows.
PRIOR_ROWS = 12.0
NUM_BREACH_FEATURES = 2**12
NUM_SUBJECT_FEATURES = 2**16


def predict_deadline_breach(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Predict each incident's deadline breach ``risk`` from features available when it was opened.

    Trains a logistic regression on labeled incidents due before ``train_before`` and scores the
    rest. The ROC AUC on labeled holdout incidents due before ``now`` is published as
    ``breach_model_quality``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    label = col("label")
    deadline = col("resolution_deadline")
    features = _features_at_opening()
    incidents = ledger.read("incidents").select(
        "id",
        deadline,
        col("resolution_deadline_breach").cast("double").alias("label"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    is_training = label.isNotNull() & (deadline < train_before).eqNullSafe(True)
    train_df = incidents.filter(is_training)
    holdout_df = incidents.filter(~is_training)
    predictions = _predict_breach_risks(train_df, holdout_df, list(features))
    risks = ledger.publish(
        "breach_risks", predictions.select("id", "risk", label, deadline)
    )

    eval_df = risks.filter(label.isNotNull() & (deadline < now))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(eval_df)
    metrics = eval_df.agg(
        count("*").alias("incidents"),
        when(F.min(label) < F.max(label), auc).alias("area_under_roc"),
    )
    ledger.publish("breach_model_quality", metrics, file_format=JSON_LINES)
    return risks.select("id", "risk")


def _features_at_opening() -> dict[str, Column]:
    """Build non-null numeric features and string categorical features, with null as a category."""
    hours_to_deadline = seconds_between("created_at", "resolution_deadline") / 3600
    numeric_features = {
        "score": col("incident_score").cast("double"),
        "log_hours": bround(log1p(when(hours_to_deadline >= 0, hours_to_deadline)), 1),
    }
    categorical_features = {
        "issue": col("issue_id"),
        "issue_family": col("issue_parent_id"),
        "team": col("queue"),
        "channel": col("source"),
        "untracked": col("tracking_id").isNull(),
        **{
            f"no_{name}": feature.isNull() for name, feature in numeric_features.items()
        },
    }
    return {
        **{name: zeroifnull(feature) for name, feature in numeric_features.items()},
        **{
            name: to_json(array(feature))
            for name, feature in categorical_features.items()
        },
    }


def _predict_breach_risks(
    train_df: DataFrame, holdout_df: DataFrame, feature_cols: list[str]
) -> DataFrame:
    """Fit on count-weighted rows, as the features have low cardinality, and score the holdout."""
    counts = stage(train_df.groupBy("label", *feature_cols).count())
    (num_rows,) = counts.agg(F.sum("count")).first()
    if not num_rows:
        return holdout_df.withColumn("risk", lit(0.5))
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_BREACH_FEATURES
    )
    classifier = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=PRIOR_ROWS / num_rows,
        maxIter=25,
        tol=1e-4,
    )
    predictions = (
        Pipeline(stages=[hasher, classifier]).fit(counts).transform(holdout_df)
    )
    return predictions.withColumn("risk", bround(vector_to_array("probability")[1], 6))


def suggest_issue_from_subject(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Suggest an issue type for each incident from its subject alone.

    Trains a Naive Bayes model on unigrams and bigrams from labeled incidents opened before
    ``train_before`` and scores the rest. The accuracy on holdout incidents that have both a subject
    and an issue is published as ``issue_model_quality``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    incidents = repartition_if_small(ledger.read("incidents"), "id").select(
        "id",
        "created_at",
        when(col("subject").isNotNull(), col("issue_id")).alias("known_issue_id"),
        _subject_terms().alias("terms"),
    )
    label = col("known_issue_id")
    is_training = label.isNotNull() & (col("created_at") < train_before).eqNullSafe(
        True
    )
    predictions = _suggest_issues(
        incidents.filter(is_training), incidents.filter(~is_training)
    )
    suggestions = ledger.publish(
        "issue_suggestions", predictions.select("id", "suggested_issue_id", label)
    )

    is_correct = (col("suggested_issue_id") == label).cast("double")
    metrics = suggestions.agg(
        count(label).alias("incidents"), avg(is_correct).alias("accuracy")
    )
    ledger.publish("issue_model_quality", metrics, file_format=JSON_LINES)
    return suggestions.select("id", "suggested_issue_id")


def _subject_terms() -> Column:
    """Tokenize the full subject into lowercase unigrams and bigrams, in any Unicode script."""
    text = lower(coalesce("subject", lit("")))
    unigrams = regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0)

    def append_bigrams(tokens: Column) -> Column:
        bigrams = transform(
            tokens, lambda token, i: concat(token, lit(" "), get(tokens, i + 1))
        )
        return concat(tokens, array_compact(bigrams))

    return let(unigrams, append_bigrams)


def _suggest_issues(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    indexer = StringIndexer(inputCol="known_issue_id", outputCol="label").fit(train_df)
    if not indexer.labels:
        return holdout_df.withColumn("suggested_issue_id", lit(None).cast("bigint"))
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=NUM_SUBJECT_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=0.1),
            IndexToString(
                inputCol="prediction", outputCol="suggestion", labels=indexer.labels
            ),
        ]
    )
    predictions = pipeline.fit(indexer.transform(train_df)).transform(holdout_df)
    return predictions.withColumn(
        "suggested_issue_id", col("suggestion").cast("bigint")
    )
