"""Fixtures for the training-data operator tests."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.llm.corpus import table


@pytest.fixture
def documents(spark):
    """Return a function that builds a documents DataFrame from texts and optional columns."""
    return lambda *texts, **columns: spark.createDataFrame(table(*texts, **columns))


@pytest.fixture
def plans_of(monkeypatch, capsys):
    """Return a function that runs an operator and captures its staged and final query plans."""

    def capture_plans(operator) -> str:
        original_write = DataFrameWriter.parquet

        def explain_and_write(writer, *args):
            writer._df.explain()
            original_write(writer, *args)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", explain_and_write)
            result = operator()
        result.explain()
        return result, capsys.readouterr().out

    return capture_plans
