"""Test model quality on held-out incidents and check for label leakage."""

from bisect import bisect_left, bisect_right

import pytest

from pageledger.plans.models import (
    TRAIN_BEFORE,
    predict_deadline_breach,
    suggest_issue_from_subject,
)
from tests.compare import run_sql, values
from tests.tables import NOW, ago, incident


@pytest.fixture(scope="module")
def incidents(sample_dir):
    return run_sql("FROM incidents", sample_dir).to_pylist()


def test_breach_model_meets_holdout_auc_without_label_leakage(
    spark, export, store, published_json, sample_dir, incidents
):
    risks = dict(values(predict_deadline_breach(spark, sample_dir, store)))
    assert all(0 <= risk <= 1 for risk in risks.values())

    due = [
        i
        for i in incidents
        if i["id"] in risks and (i["resolution_deadline"] or NOW) < NOW
    ]
    positives, negatives = (
        sorted(risks[i["id"]] for i in due if i["resolution_deadline_breach"] is label)
        for label in (True, False)
    )
    u_stat = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    auc = u_stat / (len(positives) * len(negatives))
    assert auc >= 0.72
    assert published_json("breach_model_quality")[0]["area_under_roc"] == pytest.approx(
        auc
    )

    null_outcomes = dict.fromkeys(
        ["resolution_deadline_breach", "status_status", "updated_on", "aging_score"]
    )
    masked = [{**i, **null_outcomes} if i["id"] in risks else i for i in incidents]
    assert (
        dict(values(predict_deadline_breach(spark, export(incidents=masked)))) == risks
    )


def test_issue_model_meets_accuracy_threshold_and_ignores_case_and_labels(
    spark, export, store, published_json, sample_dir, incidents
):
    predictions = dict(values(suggest_issue_from_subject(spark, sample_dir, store)))
    is_correct = [
        predictions[i["id"]] == i["issue_id"]
        for i in incidents
        if i["id"] in predictions and None not in (i["subject"], i["issue_id"])
    ]
    accuracy = sum(is_correct) / len(is_correct)
    assert accuracy >= 0.7
    assert published_json("issue_model_quality")[0]["accuracy"] == pytest.approx(
        accuracy
    )

    def mask_and_perturb(row: dict) -> dict:
        upper_subject = (row["subject"] or "").encode().upper().decode()
        return {**row, "issue_id": None, "subject": f"  {upper_subject} "}

    masked = [mask_and_perturb(i) if i["id"] in predictions else i for i in incidents]
    assert (
        dict(values(suggest_issue_from_subject(spark, export(incidents=masked))))
        == predictions
    )


def test_models_return_defaults_without_training_data(spark, export):
    data_dir = export(incidents=[incident("A")])
    assert values(predict_deadline_breach(spark, data_dir)) == [("A", 0.5)]
    assert values(suggest_issue_from_subject(spark, data_dir)) == [("A", None)]


@pytest.mark.parametrize("breached", [False, True])
def test_models_trained_on_single_class_predict_that_class(spark, export, breached):
    training_time = min(TRAIN_BEFORE, ago(days=200))
    train_row = incident(
        "old",
        subject="",
        issue_id=2**53 + 1,
        created_at=training_time,
        resolution_deadline=training_time,
        resolution_deadline_breach=breached,
    )
    data_dir = export(incidents=[train_row, incident("A", subject="新しい")])
    assert values(predict_deadline_breach(spark, data_dir)) == [("A", float(breached))]
    assert values(suggest_issue_from_subject(spark, data_dir)) == [("A", 2**53 + 1)]
