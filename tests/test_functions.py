"""Tests for column expressions: key lists, derived identifiers and time arithmetic."""

import uuid
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from pageledger.functions import identity, times
from pageledger.functions.keys import first_non_empty_list, key_lists
from pageledger.functions.states import is_unloaded
from tests.tables import NOW


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, **columns):
        df = spark.range(1).withColumns({name: lit(v) for name, v in columns.items()})
        return df.select(expression).toArrow().column(0)[0].as_py()

    return evaluate_expression


# The malformed JSON inputs are synthetic.
@pytest.mark.parametrize(
    ("text", "first", "second"),
    [
        ('{"a": ["x", " x", "x", null]}', ["x", " x", "x", None], []),
        ('{"a": [7, true, {"k": [1]}], "other": 1}', ["7", "true", '{"k":[1]}'], []),
        ('{"a": "x", "b": ["y"]}', [], ["y"]),
        ('{"a": null, "b": ["y"]}', [], ["y"]),
        ('{"a": ["x"], "b": ["y', [], []),
        ('{"a": ["x"]} trailing', [], []),
        ('{"a": ["x"]}, {"a": ["y"]}', [], []),
        ('[{"a": ["x"]}]', [], []),
        ('{"A": ["x"]}', [], []),
        ("", [], []),
    ],
)
def test_key_lists(evaluate, text, first, second):
    assert evaluate(key_lists("text", "ab"), text=text) == [("a", first), ("b", second)]


def test_selects_first_non_empty_key_list(evaluate):
    key_list = first_non_empty_list(key_lists("text", "ab"))
    assert evaluate(key_list, text='{"b": ["y"], "a": ["x"]}') == {
        "key": "a",
        "value": ["x"],
    }
    assert evaluate(key_list, text='{"a": [], "b": ["y"]}') == {
        "key": "b",
        "value": ["y"],
    }
    assert evaluate(key_list.isNull(), text="{}")


@pytest.mark.parametrize(("page_no", "name"), [(7, "00007"), (123456, "123456")])
def test_page_uri_uses_utc_date_and_untruncated_page_number(evaluate, page_no, name):
    late_evening = datetime(2025, 1, 31, 23, 59, tzinfo=UTC)
    path = evaluate(
        identity.page_uri(),
        source="s",
        created_at=late_evening,
        request_id="r",
        page_no=page_no,
    )
    assert path == f"raw/source=s/dt=2025-01-31/request=r/page={name}.json"


@pytest.mark.parametrize(
    ("thread", "key"), [("T1", "A::T1"), ("", "A::none"), (None, "A::none")]
)
def test_record_key(evaluate, thread, key):
    assert (
        evaluate(identity.record_key("parent", "child"), parent="A", child=thread)
        == key
    )


def test_deterministic_uuid_is_stable_and_delimits_inputs(evaluate):
    uuid_col = identity.deterministic_uuid("a", "b")
    assert uuid.UUID(evaluate(uuid_col, a="r1", b=12)) == uuid.UUID(
        evaluate(uuid_col, a="r1", b=12)
    )
    assert evaluate(uuid_col, a="r1", b=12) != evaluate(uuid_col, a="r11", b=2)


def test_pre_epoch_timestamps_are_floored_to_date_and_hour(evaluate):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    assert evaluate(times.to_utc_date("t"), t=timestamp) == date(1969, 12, 31)
    hour = evaluate(times.floor_timestamp("t", times.HOUR), t=timestamp)
    assert hour == datetime(1969, 12, 31, 23, tzinfo=UTC)


def test_rejects_negative_grace_period():
    with pytest.raises(ValueError, match="negative"):
        is_unloaded(NOW, timedelta(minutes=-1))
