"""Registry of runnable jobs and their reference SQL queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable
from string import Template

from pyspark.sql import DataFrame

from pageledger import plans, streaming

Job = Callable[..., DataFrame]

_PACKAGES = (plans, streaming)


def jobs() -> dict[str, Job]:
    """Discover the functions in ``plans`` and ``streaming`` taking ``(spark, data_dir, ...)``."""
    jobs_by_name = {}
    for package in _PACKAGES:
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = function
    return jobs_by_name


def load_reference_queries() -> dict[str, str]:
    """Load the DuckDB reference query over the exported tables for each job that has one.

    The queries are written independently of the Spark code, and the tests compare their results.
    """
    return {
        name: expand_fragments(sql)
        for package in _PACKAGES
        for name, sql in _read_sql_files(resources.files(package) / "sql").items()
    }


def expand_fragments(statement: str) -> str:
    """Recursively replace each ``${name}`` with the SQL in ``plans/sql/fragments/name.sql``."""
    fragments = _read_sql_files(resources.files(plans) / "sql" / "fragments")
    while (expanded := Template(statement).safe_substitute(fragments)) != statement:
        statement = expanded
    return statement


def _read_sql_files(sql_dir: Traversable) -> dict[str, str]:
    files = sorted(
        (f for f in sql_dir.iterdir() if f.name.endswith(".sql")), key=lambda f: f.name
    )
    return {
        f.name.removesuffix(".sql"): f.read_text(encoding="utf-8").strip()
        for f in files
    }
