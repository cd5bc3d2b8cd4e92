"""Fuzz tests comparing JSON parsing in Spark with Python's parser. All inputs are synthetic."""

import json
import re
from datetime import datetime
from random import Random

import pyarrow as pa

from pageledger.functions.keys import key_lists
from pageledger.operators.bodies import parse_bodies
from pageledger.schemas import BIGINT, BOOLEAN, DOUBLE, TIMESTAMP, TEXT
from pageledger.sources.helpdesk import HELPDESK
from tests.compare import values
from tests.tables import body

NUM_CASES = 4000
MUTATION_FRAGMENTS = [
    *(bytes([byte]) for byte in b'{}[]":,\\ \n0-.\xff'),
    b"",
    b"null",
    b"true",
    b"[]",
    b"{}",
]
RECORD = {
    "id": "A",
    "issue.id": 12,
    "orderItemId": 5,
    "subject": "é",
    "threads.systemThread": True,
    "updatedOn": "2025-03-01T10:00:00+00:00",
}
TOKEN_PATTERN = re.compile(rb'"[^"]*"|\w+|\S')


def generate_mutations(text: bytes, count: int) -> set[bytes]:
    """Return variants of ``text`` with up to three token replacements, deletions or insertions."""
    rng, mutations = Random(7), set()
    for _ in range(count):
        tokens = TOKEN_PATTERN.findall(text)
        for index in rng.sample(range(len(tokens)), rng.choice([1, 1, 2, 3])):
            old = tokens[index]
            new = rng.choice(MUTATION_FRAGMENTS + tokens)
            tokens[index] = rng.choice([new, new, old + new, new + old])
        mutations.add(b"".join(tokens))
    return mutations


class DuplicateKeyError(Exception):
    """Raised for duplicate keys. JSON leaves their meaning undefined, so the case is skipped."""


def parse_strict_object(text: str) -> dict | None:
    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise DuplicateKeyError
        return dict(pairs)

    try:
        document = json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def matches_type(value, data_type) -> bool:
    if data_type == TIMESTAMP:
        try:
            return datetime.fromisoformat(value).tzinfo is not None
        except (TypeError, ValueError):
            return False
    return (
        type(value)
        in {TEXT: [str], BIGINT: [int], DOUBLE: [int, float], BOOLEAN: [bool]}[
            data_type
        ]
    )


def verdict_by_hand(content: bytes) -> str:
    try:
        document = parse_strict_object(content.decode())
    except UnicodeDecodeError:
        return "not_utf8"
    if document is None:
        return "malformed"
    records = document.get("incidents")
    if records in (None, []):
        return "empty"
    if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
        return "malformed"
    if any(record.get("id") is None for record in records):
        return "missing_id"
    field_types = {field.export_name: field.landing_type for field in HELPDESK.fields}
    members = [member for record in records for member in record.items()]
    if any(name not in field_types for name, _ in members):
        return "unknown_field"
    return (
        "ok"
        if all(v is None or matches_type(v, field_types[name]) for name, v in members)
        else "bad_value"
    )


def list_sizes_by_hand(text: str) -> tuple[int, ...]:
    lists = [(parse_strict_object(text) or {}).get(name) for name in HELPDESK.key_lists]
    return tuple(len(keys) if isinstance(keys, list) else 0 for keys in lists)


def get_unambiguous_results(reference_fn, cases) -> dict:
    expected = {}
    for case in cases:
        try:
            expected[case] = reference_fn(case)
        except DuplicateKeyError:
            continue
    return expected


def test_validation_results_match_python_reference(spark):
    expected = get_unambiguous_results(
        verdict_by_hand, generate_mutations(body(RECORD, {"id": "B"}), NUM_CASES)
    )
    assert len(set(expected.values())) == 7
    parsed_df = parse_bodies(
        HELPDESK, spark.createDataFrame(pa.table({"body": list(expected)}))
    )
    assert dict(values(parsed_df, "body", "verdict")) == expected


def test_key_list_sizes_match_python_reference(spark):
    texts = {
        mutation.decode("latin-1")
        for incident_ids in (b'["A",null,7]', b'"A"', b'{"a":[1]}')
        for mutation in generate_mutations(
            b'{"incident_ids":%s,"order_ids":["O"],"note":1}' % incident_ids, NUM_CASES
        )
    }
    expected = get_unambiguous_results(list_sizes_by_hand, texts)
    sizes_df = (
        spark.createDataFrame(pa.table({"text": list(expected)}))
        .withColumn("lists", key_lists("text", HELPDESK.key_lists))
        .selectExpr("text", "size(lists.incident_ids)", "size(lists.order_ids)")
    )
    assert {row[0]: row[1:] for row in values(sizes_df)} == expected
