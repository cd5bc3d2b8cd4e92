"""Check physical plans for scalability problems that small test tables would not expose."""

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from pageledger.catalog import jobs
from pageledger.operators import deadlines, results
from pageledger.operators.keyed import join_skewed_with_aggregate
from pageledger.operators.lookup import build_source_records
from pageledger.policy import LEASE
from pageledger.sources.helpdesk import HELPDESK
from pageledger.storage.keyed_table import KeyedTable
from pageledger.storage.ledger import Ledger
from tests.compare import values
from tests.tables import NOW, append_export_file, event, incident, landed, threads


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_name: str) -> str:
        jobs()[job_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "current_incident_rows",
        "open_incident_backlog",
        "lease_watchlist",
        "list_raw_objects",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["list_raw_objects", "verify_raw_checksums"])
def test_body_column_is_not_shuffled(plan_of, name):
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(name))
    assert exchange_inputs and not any(
        "body#" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize("name", ["current_row_lineage", "request_conservation_audit"])
def test_audits_prune_body_and_subject_columns(plan_of, name):
    assert not re.search(r"ReadSchema:.*\b(body|subject):", plan_of(name))


def test_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters:.*LessThan\(_ingested_at", plan_of("current_rows_as_of")
    )
    assert re.search(
        r"PushedFilters:.*event_type,claimed", plan_of("claims_during_pause")
    )


@pytest.mark.parametrize(
    "name", ["submit_requests", "fetch_page_rows", "recovery_sweep"]
)
def test_plans_contain_no_global_sort(plan_of, monkeypatch, name):
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    plans = plan_of(name)
    assert plans.count("== Physical Plan ==") > 1 and "rangepartitioning" not in plans


def test_hot_job_time_slots_are_partially_aggregated_before_shuffle(
    spark, export, capsys
):
    event_types = ("claimed", "raw_written", "loaded")
    events = [event(n, "hot", event_types[n % 3], NOW) for n in range(10_000)]
    df = Ledger(spark, export(job_events=events)).read("job_events")
    for slots_df in (deadlines.lease_slots(df, LEASE), deadlines.load_slots(df, LEASE)):
        slots_df.explain()
        assert "partial_max" in capsys.readouterr().out
        assert slots_df.count() == 2 and "array" not in slots_df.schema.simpleString()


@pytest.fixture
def hot_source(spark, export):
    """Return source tables with all threads on one incident and a 4 KB skew join threshold."""
    data_dir = export(incidents=[incident("hot"), incident("threadless")])
    hot_threads = threads("hot", 8000)
    for file_index in range(8):
        append_export_file(data_dir, "incident_threads", hot_threads[file_index::8])

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return Ledger(session, data_dir).source_tables(HELPDESK)


def test_hot_incident_threads_use_skew_join(hot_source, capsys):
    records_df = build_source_records(HELPDESK, *hot_source)
    assert len(records_df.collect()) == 8001
    records_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_joining_hot_key_with_its_aggregate_uses_skew_join(hot_source, capsys):
    _, df = hot_source
    joined_df = join_skewed_with_aggregate(
        df, df.groupBy("incident_id").count(), ["incident_id"], "left"
    )
    assert {row["count"] for row in joined_df.collect()} == {8000}
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_hot_bucket_is_split_across_tasks_without_aqe(hot_source, store):
    _, df = hot_source
    session = df.sparkSession
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(
        session, store, df.schema, key=["thread_id"], looked_up_by=["incident_id"]
    )
    stored_df = table.upsert(df.repartition("incident_id"))
    assert stored_df.count() == 8000 and len(stored_df.inputFiles()) == 8


def test_result_rows_are_shuffled_once_by_record_identity(spark, export, capsys):
    rows = [landed("hot", f"t{n % 2}", f"load{n:03d}") for n in range(200)]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    landing_df = Ledger(session, export(landing_rows=rows * 2)).read("landing_rows")
    requests_df = session.sql(
        """SELECT 'r' AS request_id, '{"incident_ids": ["hot"]}' AS query_spec, true AS complete"""
    )
    df = results.join_landing_rows(
        HELPDESK,
        results.select_result_keys(HELPDESK, requests_df, landing_df),
        landing_df,
    )
    assert values(df, "_raw_uri") == [row["_raw_uri"] for row in rows[-2:]]

    df.explain("formatted")
    plan = capsys.readouterr().out
    shuffle_keys = re.findall(r"\) Exchange\nInput.*subject#.*\nArguments: (.*)", plan)
    assert len(shuffle_keys) == 1 and "identity" in shuffle_keys[0]
