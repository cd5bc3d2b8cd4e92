"""Tests for raw body validation and parsing. All bodies, valid or malformed, are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from pageledger.operators.bodies import landing_records, parse_bodies, with_exact_ids
from pageledger.plans.raw_checks import export_field_drift
from pageledger.sources.helpdesk import HELPDESK, REQUIRED_NAMES
from pageledger.storage.ledger import Ledger
from tests.compare import values
from tests.tables import NOW, body, make_raw_write

EXPECTED_VALIDATION_RESULTS = {
    b'{"incidents": [{"id": "caf\xe9"}]}': "not_utf8",
    b"": "malformed",
    b"null": "malformed",
    b"<html></html>": "malformed",
    b'[{"id": "A"}]': "malformed",
    b'{"incidents": [{"id": "A"}]': "malformed",
    b'{"incidents": []} {"incidents": []}': "malformed",
    b'{"incidents": []}, {"incidents": []}': "malformed",
    b'{"incidents":[{"id":"A"}]}],"x":[1': "malformed",
    b'{"incidents":[{"id":"A"}]},null],"x":[1': "malformed",
    b'{"incidents":[{"id":"A"}]}]}': "malformed",
    b"{'incidents': []}": "malformed",
    b'{"incidents": [], "count": NaN}': "malformed",
    b'{"incidents": {"id": "A"}}': "malformed",
    b'{"incidents": ""}': "malformed",
    b'{"incidents": [{"id": "A"}, null]}': "malformed",
    b'{"incidents": [{"id": "A"}, []]}': "malformed",
    b'{"incidents": [{"id": "A"}, ""]}': "malformed",
    b"{}": "empty",
    b' {"incidents": null}\n': "empty",
    body(): "empty",
    body({"id": "A"}, {}): "missing_id",
    body({"id": None, "mood": 1}): "missing_id",
    body({"id": "A", "mood": None}): "unknown_field",
    body({"id": "A", "orderId": "o"}, {"id": "B", "orderid": "o"}): "unknown_field",
    body({"id": "A", "issue_name": "x", "agingScore": "x"}): "unknown_field",
    body({"id": 7}): "bad_value",
    body({"id": "A", "subject": -1.5}): "bad_value",
    body({"id": "A", "subject": False}): "bad_value",
    body({"id": "A", "subject": ["x"]}): "bad_value",
    body({"id": "A", "subject": {}}): "bad_value",
    body({"id": "A", "agingScore": "12"}): "bad_value",
    body({"id": "A", "agingScore": ""}): "bad_value",
    body({"id": "A", "agingScore": 1.5}): "bad_value",
    body({"id": "A", "agingScore": 2**63}): "bad_value",
    body({"id": "A", "agingScore": True}): "bad_value",
    body({"id": "A", "orderItemId": "NaN"}): "bad_value",
    body({"id": "A", "orderItemId": "1"}): "bad_value",
    body({"id": "A", "threads.systemThread": 1}): "bad_value",
    body({"id": "A", "threads.systemThread": "true"}): "bad_value",
    body({"id": "A", "updatedOn": 1700000000}): "bad_value",
    body({"id": "A", "updatedOn": ""}): "bad_value",
    body({"id": "A", "updatedOn": "2025-01-01T00:00:00"}): "bad_value",
    body({"id": "A", "updatedOn": "2025-02-30T00:00:00Z"}): "bad_value",
    body({"id": ""}): "ok",
    body({"id": "7", "subject": "[1]", "queue": "true", "orderId": "{}"}): "ok",
    body({"id": "A", "orderItemId": 1.5, "agingScore": -(2**63)}): "ok",
    body({"id": "A", "updatedOn": "2025-01-01T00:00-03:30"}): "ok",
}


@pytest.fixture
def parse(spark, export):
    def parse_payloads(*payloads: bytes):
        writes = [make_raw_write(str(n), payload) for n, payload in enumerate(payloads)]
        return parse_bodies(
            HELPDESK, Ledger(spark, export(raw_pages=writes)).read("raw_pages")
        )

    return parse_payloads


def test_classifies_bodies_and_parses_only_valid_ones(parse):
    parsed_df = parse(*EXPECTED_VALIDATION_RESULTS)
    assert dict(values(parsed_df, "body", "verdict")) == EXPECTED_VALIDATION_RESULTS
    assert set(values(parsed_df.filter(col("records").isNotNull()), "verdict")) == {
        "ok"
    }


def test_flags_count_mismatch_without_rejecting_body(parse):
    template = b'{"incidents": [{"id": "A"}]%s}'
    counts = {
        b', "count": 1': True,
        b', "count": 2': False,
        b', "count": "1"': False,
        b"": False,
    }
    parsed_df = parse(*(template % count for count in counts))
    assert dict(values(parsed_df, "body", "count_matches")) == {
        template % c: m for c, m in counts.items()
    }
    assert set(values(parsed_df, "verdict", "record_count")) == {("ok", 1)}


def test_flattening_preserves_record_order_and_duplicates(parse):
    first_record = {
        "id": "A",
        "issue.name": " x\n",
        "threads.createdAt": "2025-01-01T05:30:00.000001+05:30",
    }
    landing_df = landing_records(
        parse(body(first_record, {"id": "B"}, {"id": "B"})), lit(NOW)
    )
    assert landing_df.columns == [*HELPDESK.landing_schema.names, "record_no"]
    assert values(landing_df, "record_no", "id", "issue_name", "threads_createdat") == [
        (0, "A", " x\n", datetime(2025, 1, 1, 0, 0, 0, 1, tzinfo=UTC)),
        (1, "B", None, None),
        (2, "B", None, None),
    ]


def test_only_exact_mapping_preserves_large_id_precision(parse):
    parsed_df = parse(body({"id": "A", "orderItemId": 2**53 + 1}))
    for bodies_df, expected_id in (
        (parsed_df, 2**53),
        (with_exact_ids(HELPDESK, parsed_df), 2**53 + 1),
    ):
        assert values(landing_records(bodies_df, lit(NOW)), "orderitemid") == [
            expected_id
        ]


def test_drift_counts_records_and_objects(spark, export):
    complete = dict.fromkeys(REQUIRED_NAMES)
    incomplete = {name: None for name in REQUIRED_NAMES if name != "agingScore"}
    writes = [
        make_raw_write(
            "a",
            body(complete, incomplete, incomplete, {**incomplete, "issue_name": "x"}),
        ),
        make_raw_write("b", body(incomplete)),
        make_raw_write("c", b'{"incidents": [{}, null]}'),
    ]
    drift_df = export_field_drift(spark, export(raw_pages=writes))
    assert values(drift_df, "problem", "field_name", "records", "objects") == [
        ("collision", "issue_name", 1, 1),
        ("missing", "agingScore", 4, 2),
        ("unknown", "issue_name", 1, 1),
    ]
