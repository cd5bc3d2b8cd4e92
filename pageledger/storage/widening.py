"""Schema evolution for landing tables: add columns without rewriting existing files.

The evolved schema is the merged schema of the commits that added columns. It is stored nowhere
else, so new columns and their rows appear atomically, and older files read null for those columns.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from pageledger.schemas import TEXT, extend_schema
from pageledger.storage.table import Table

_TAG = "widened"
# Suffix for the stored name of a column that collides with a partition column.
_ESCAPE = "$"


def read_with_evolved_schema(landing: Table) -> DataFrame:
    """Read all landing rows, with the added columns after the declared ones."""
    paths = [commit.path for commit in landing.commits() if commit.tag.startswith(_TAG)]
    if not paths:
        return landing.read()
    merged = landing.spark.read.parquet(
        *paths, mergeSchema=True, recursiveFileLookup=True
    )
    new_columns = sorted(set(merged.columns) - set(landing.schema.names))
    df = _with_text_columns(landing, new_columns).read()
    return df.toDF(*(name.removesuffix(_ESCAPE) for name in df.columns))


def append_with_new_columns(
    landing: Table, df: DataFrame, new_columns: Mapping[str, Column]
) -> None:
    """Append landing rows, adding ``new_columns`` as string columns."""
    reserved = {"commit", *landing.folders}
    escaped = {
        name + _ESCAPE * (name in reserved): expr for name, expr in new_columns.items()
    }
    evolved_table = _with_text_columns(landing, list(escaped))
    evolved_table.write(df.withColumns(escaped), landing.next_tag(_TAG))


def _with_text_columns(table: Table, names: list[str]) -> Table:
    return replace(
        table, schema=extend_schema(table.schema, **dict.fromkeys(names, TEXT))
    )
