"""Tests for bulk page capture and load optimizations. All bodies are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from pageledger.operators import bodies
from pageledger.operators.landing import count_by_page
from pageledger.operators.lookup import build_page_responses
from pageledger.schemas import BOOLEAN, TIMESTAMP, TIMESTAMP_NTZ, TEXT
from pageledger.sources.helpdesk import HELPDESK
from pageledger.sources.storefront import STOREFRONT
from pageledger.storage.ledger import Ledger
from tests.compare import values
from tests.tables import NOW, incident, threads

VALID_JSON_BY_TYPE = {
    TEXT: '"7 é\\"\\n"',
    BOOLEAN: "true",
    TIMESTAMP: '"2025-01-31T10:20:30.000004+05:30"',
    TIMESTAMP_NTZ: '"2025-01-31T10:20:30.5"',
}
TIMESTAMP_LITERALS = [
    f'"{day}T{time}{zone}"'
    for day in ("0000-01-01", "1582-10-10", "2024-02-29", "2025-02-29")
    for time in ("23:59:59.1", "24:00:00", "23:59:60")
    for zone in ("", "Z", "-00:00", "+18:00", "+18:01", "-03:60")
]
EDGE_CASE_LITERALS = [
    *("null", "false", "-0", "01", "1.5", "1.", "1e999", "1-2", "NaN", "[]", "{}"),
    *(
        '""',
        '"12"',
        '"\\x"',
        '"\\ud800"',
        '"\t"',
        '"\ufffd"',
        str(2**31),
        str(2**63),
        "9" * 1001,
    ),
]


def record(spec, override_field=None, override_value="") -> str:
    literals = (
        override_value if f is override_field else VALID_JSON_BY_TYPE.get(f.type, "12")
        for f in spec.fields
    )
    members = zip(spec.export_names, literals, strict=True)
    return "{" + ", ".join(f'"{name}": {literal}' for name, literal in members) + "}"


def page(spec, *records: str, end: str = ', "count": 1}') -> bytes:
    return f'{{"{spec.entity}": [{",".join(records)}]{end}'.encode()


def get_validation_findings(spark, spec, payloads):
    raw_df = spark.createDataFrame(
        pa.table({"n": range(len(payloads)), "body": payloads})
    )
    return raw_df.select("n", inline(array(bodies._validate_body.__wrapped__(spec))))


def get_shuffled_columns(df, capsys) -> list[str]:
    df.explain("formatted")
    return re.findall(r"\) Exchange\nInput(.*)", capsys.readouterr().out)


@pytest.mark.parametrize("spec", [HELPDESK, STOREFRONT], ids=lambda spec: spec.name)
def test_regular_body_uses_fast_path(spark, monkeypatch, spec):
    failing_expr = when(
        assert_true(col("n") < 0).isNull(), bodies._outline_envelope(spec)
    )
    monkeypatch.setattr(bodies, "_outline_envelope", lambda _: failing_expr)
    text_field = next(field for field in spec.fields if field.type == TEXT)
    escaped_record = record(spec, text_field, '"' + "a\\n" * 50_000 + '"')
    findings_df = get_validation_findings(
        spark, spec, [page(spec, escaped_record), page(spec, *[record(spec)] * 10_000)]
    )
    assert values(findings_df, "n", "verdict", "record_count", "count_matches") == [
        (0, "ok", 1, True),
        (1, "ok", 10_000, False),
    ]


@pytest.mark.parametrize("spec", [HELPDESK, STOREFRONT], ids=lambda spec: spec.name)
def test_fast_path_matches_full_validation(spark, monkeypatch, spec):
    fields = [
        spec.id_field,
        *{field.landing_type: field for field in spec.fields}.values(),
    ]
    payloads = [
        page(spec, record(spec, field, literal))
        for field in fields
        for literal in EDGE_CASE_LITERALS + TIMESTAMP_LITERALS
    ]
    suffixes = [
        "}",
        "}\n",
        "}\v",
        "}{}",
        ",}",
        "",
        *(f', "count": {literal}}}' for literal in EDGE_CASE_LITERALS),
    ]
    payloads += [page(spec, record(spec), end=suffix) for suffix in suffixes]
    payloads += [page(spec), page(spec, record(spec) * 2), page(spec, record(spec), "")]
    valid_body = page(spec, record(spec))
    rng = random.Random(1)
    for offset in range(len(valid_body)):
        for byte in (b"", b"\xff", bytes([rng.choice(b'"\\,:{}[] \v09e')])):
            payloads.append(valid_body[:offset] + byte + valid_body[offset + 1 :])

    def collect_findings_as_json():
        return values(
            get_validation_findings(spark, spec, payloads).select(
                "n", to_json(struct("*"))
            )
        )

    fast_path_findings = collect_findings_as_json()
    monkeypatch.setattr(bodies, "_regular_findings", lambda _: lit(None))
    assert fast_path_findings == collect_findings_as_json()


def test_builds_one_response_per_page_key(spark, export):
    data_dir = export(
        incidents=[incident("A"), incident("B")], incident_threads=threads("A", 2)
    )
    pages_df = spark.sql(
        "VALUES (0, 'A'), (0, 'A'), (0, 'B'), (1, 'A'), (2, 'gone')"
    ).selectExpr(
        "col1 AS page_no",
        """concat('{"incident_ids": ["', col2, '"]}') AS page_payload""",
        "string(NULL) AS raw_uri",
        "'helpdesk' AS source",
        "'r' AS request_id",
    )
    responses_df = build_page_responses(
        HELPDESK, pages_df, *Ledger(spark, data_dir).source_tables(HELPDESK), NOW
    )
    parsed_df = bodies.parse_bodies(HELPDESK, responses_df)
    assert values(parsed_df, "page_no", "record_count") == [(0, 3), (1, 2), (2, 0)]


def test_counts_entities_without_shuffling_record_no(spark, capsys):
    landing_df = spark.sql(
        "VALUES (1, 0), (1, 0), (1, 1), (NULL, 2), (NULL, NULL)"
    ).selectExpr(
        "'r' AS _request_id",
        "0 AS _page_no",
        "7 AS o_orderkey",
        "col1 AS l_linenumber",
        "col2 AS record_no",
    )
    counts_df = count_by_page(STOREFRONT, landing_df)
    assert values(counts_df, "landed_rows", "records", "entities") == [(5, 4, 2)]
    shuffle_inputs = get_shuffled_columns(counts_df.drop("records"), capsys)
    assert len(shuffle_inputs) == 2 and not any(
        "record_no" in columns for columns in shuffle_inputs
    )
