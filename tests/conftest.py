"""Fixtures shared by all tests."""

import json
import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from pageledger.session import build_session
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import Table
from tests.messy import generate_messy_tables
from tests.tables import write_export


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose code that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic export of all tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def store(tmp_path) -> str:
    """Return the path to an empty store for jobs to write to."""
    return str(tmp_path / "store")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return the path to an export consisting mostly of edge cases."""
    return write_export(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def export(tmp_path):
    """Return a function that writes the given tables as an export and returns its directory."""
    return partial(write_export, tmp_path / "export")


@pytest.fixture
def published(spark, store):
    """Return a function that reads the latest version of a published report as plain Parquet."""
    return lambda name: spark.read.parquet(
        Ledger(spark, store, store).published_path(name)
    )


@pytest.fixture
def published_json(spark, store):
    """Return a function that parses the latest version of a JSON report with Python's ``json``."""

    def read_report(name: str) -> list[dict]:
        lines = spark.read.text(
            Ledger(spark, store, store).published_path(name)
        ).collect()
        return [json.loads(line.value) for line in lines]

    return read_report


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that crashes a job just before its ``nth`` write to a table."""

    @contextmanager
    def crash_before_write(table_name: str, nth: int = 1):
        original_write, attempted_writes = Table.write, []

        def write_or_crash(table, *args, **kwargs):
            if table.path.endswith(f"/{table_name}"):
                attempted_writes.append(table.path)
                if len(attempted_writes) == nth:
                    raise SimulatedCrash("killed by the test")
            return original_write(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="killed by the test"
        ):
            patch.setattr(Table, "write", write_or_crash)
            yield

    return crash_before_write
