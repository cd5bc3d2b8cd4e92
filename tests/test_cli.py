"""Tests for the command-line interface."""

from datetime import UTC, datetime, timedelta

import pytest

from pageledger import cli
from pageledger.catalog import jobs, load_reference_queries
from pageledger.streaming.runner import TriggerConfig
from tests.compare import values
from tests.tables import NOW, ago, job


def parse(command_line: str) -> dict:
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_help_lists_all_jobs_and_every_reference_query_has_a_job():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in jobs())
    assert set(load_reference_queries()) <= set(jobs())


def test_options_are_converted_to_parameter_types():
    options = parse(
        "stream_lease_expiry tables --now 2025-04-15T12:00 --lease 90 --pace 1minute"
    )
    assert options["now"] == NOW
    assert options["lease"] == timedelta(seconds=90)
    assert options["pace"] == TriggerConfig("1minute")
    assert "max_attempts" not in options


def test_now_defaults_to_current_time():
    assert datetime.now(UTC) - parse("recovery_sweep tables")["now"] < timedelta(
        minutes=1
    )


def test_parameter_without_default_is_required():
    assert parse("switch_source tables --source s --no-paused")["paused"] is False
    with pytest.raises(SystemExit):
        parse("switch_source tables --source s")


def test_runs_job_and_writes_result(spark, export, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = export(
        page_jobs=[job("j", "in_progress", lease_expires_at=ago(seconds=-30))]
    )
    output_dir = str(tmp_path / "out")
    cli.main(
        ["lease_watchlist", data_dir, "--now", NOW.isoformat(), "--out", output_dir]
    )
    assert values(spark.read.parquet(output_dir), "remaining_seconds") == [30.0]
