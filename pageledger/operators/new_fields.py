"""Detect schema drift by finding newly added export fields in a source's raw responses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    exists,
    flatten,
    lit,
    map_entries,
    size,
    struct,
    transform,
    translate,
    when,
)

from pageledger.functions.binding import prevent_inlining
from pageledger.functions.json_text import unquote_numbers
from pageledger.operators.bodies import parse_with_unknown_fields, parse_raw_records
from pageledger.sources.spec import SourceSpec


def with_new_fields(spec: SourceSpec, objects: DataFrame) -> DataFrame:
    """Return the objects that fail to load only because they contain undeclared fields.

    Adds ``records``; ``new_fields``, which lists the ``column_name`` and ``value_text`` of each
    record's undeclared fields; and ``refusal``. The latter is null if every field can become a
    column, otherwise the first applicable reason: column_taken, name_repeated or name_unusable.
    """

    def extract_new_fields(record: Column) -> Column:
        def normalize_field(entry: Column) -> Column:
            name = translate(entry.key, f"{ascii_uppercase}.", f"{ascii_lowercase}_")
            value = unquote_numbers(entry.value)
            return struct(name.alias("column_name"), value.alias("value_text"))

        undeclared = F.filter(
            map_entries(record), lambda entry: ~entry.key.isin(spec.export_names)
        )
        return transform(undeclared, normalize_field)

    column_names = flatten("new_fields").column_name
    has_name_collision = arrays_overlap(column_names, lit(spec.landing_schema.names))
    has_duplicate_names = exists(
        "new_fields",
        lambda fields: size(array_distinct(fields.column_name)) < size(fields),
    )
    rejection_reason = (
        when(has_name_collision, "column_taken")
        .when(has_duplicate_names, "name_repeated")
        .when(
            exists(column_names, lambda name: ~name.rlike(r"\A[a-z0-9_]+\z")),
            "name_unusable",
        )
    )
    return (
        parse_with_unknown_fields(spec, objects)
        .withColumn(
            "new_fields",
            prevent_inlining(transform(parse_raw_records(spec), extract_new_fields)),
        )
        .withColumn("refusal", rejection_reason)
    )
