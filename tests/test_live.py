"""Tests for live source fetching. Sources and failures are simulated; no socket is opened."""

import json
import sys
import time
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from pageledger.operators.bodies import parse_bodies
from pageledger.plans.recovery import switch_source
from pageledger.sources.data_source import LivePagesDataSource
from pageledger.sources.endpoint import RateLimitedClient, Endpoint, StoredKillSwitch
from pageledger.sources.helpdesk import HELPDESK
from tests.compare import values
from tests.tables import job, source

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATIC_RESPONSE_URL = 'data:application/json,{"incidents":[{"id":"{source}"}]}'


@dataclass(frozen=True)
class ScriptedEndpoint(Endpoint):
    """Fake endpoint whose behavior is selected by the first incident ID in the payload."""

    backoff_s: float = 0.02
    call_times: list = field(default_factory=list)

    def post(self, source, payload):
        self.call_times.append(time.monotonic())
        key = json.loads(payload)["incident_ids"][0]
        if key == "down" or (key == "flaky" and len(self.call_times) < 3):
            raise TimeoutError("x" * 5000)
        if key == "forbidden":
            raise HTTPError(self.url, 403, "Forbidden", None, None)
        if key == "garbled":
            return b"<html>", "text/html"
        if key == "pause":
            commit_dir = Path(self.url) / "commit=00000001-replace--00000000"
            commit_dir.mkdir(parents=True)
            pq.write_table(
                pa.table({"source": [source], "paused": [True]}),
                commit_dir / "0.parquet",
            )
            (Path(self.url) / "_commits").mkdir()
            (
                Path(self.url) / "_commits" / commit_dir.name.removeprefix("commit=")
            ).touch()
        return json.dumps({"incidents": [{"id": key}]}).encode(), "application/json"


def fetch(client: RateLimitedClient, key: str, min_interval_s: float = 0.0) -> dict:
    return client.fetch("helpdesk", json.dumps({"incident_ids": [key]}), min_interval_s)


def test_enforces_min_interval_between_calls():
    client = RateLimitedClient(ScriptedEndpoint(""))
    for _ in range(4):
        fetch(client, "A", min_interval_s=0.05)
    assert min(b - a for a, b in pairwise(client.endpoint.call_times)) >= 0.049


def test_retries_timeouts_with_backoff_but_not_http_403():
    client = RateLimitedClient(ScriptedEndpoint(""))
    assert fetch(client, "flaky")["outcome"] == "answered"
    first, second, third = client.endpoint.call_times
    assert second - first >= 0.02 and third - second >= 0.04
    assert (fetch(client, "down")["tries"], fetch(client, "forbidden")["tries"]) == (
        3,
        1,
    )


def test_stored_kill_switch_reflects_source_registry(spark, export, store):
    is_paused = StoredKillSwitch(f"{store}/source_registry")
    assert not is_paused("helpdesk")
    switch_source(spark, export(), store, source="helpdesk", paused=True)
    assert is_paused("helpdesk") and not is_paused("other")


def test_data_source_reads_one_row_per_page(spark):
    spark.dataSource.register(LivePagesDataSource)

    def read_pages(**options):
        defaults = {
            "source": "helpdesk",
            "url": STATIC_RESPONSE_URL,
            "min_interval_s": 0,
        }
        return spark.read.format("live_pages").load(**{**defaults, **options})

    keys = json.dumps([f"K{n}" for n in range(101)])
    parsed_df = parse_bodies(HELPDESK, read_pages(incident_ids=keys))
    assert values(parsed_df, "page_no", "records.id") == [
        (n, ["helpdesk"]) for n in range(3)
    ]
    assert values(read_pages(order_ids=keys, page_no=2), "page_payload") == [
        '{"order_ids": ["K100"]}'
    ]
    with pytest.raises(Exception, match="choose from helpdesk, storefront"):
        read_pages(source="nowhere", incident_ids=keys).collect()
    with pytest.raises(Exception, match="only be read by key"):
        read_pages().collect()
