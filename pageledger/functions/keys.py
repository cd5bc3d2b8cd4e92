"""Key lists: JSON objects, such as ``{"incident_ids": [...]}``, that specify what to fetch."""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    create_map,
    explode,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_values,
    size,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from pageledger.functions.binding import let
from pageledger.functions.json_text import READ_OPTIONS, parse_object
from pageledger.schemas import TEXT, struct_of

_KEYS = ArrayType(TEXT)


def key_lists(text: str, names: Iterable[str]) -> Column:
    """Parse column ``text`` into a map from each of ``names`` to its keys, preserving order.

    A list is empty if the text is not a JSON object, or the field is missing or not an array.
    Duplicate and null keys are kept, and non-string keys are represented by their JSON text.
    """
    return _parse_key_lists(text, tuple(names))


@cache
def _parse_key_lists(text: str, names: tuple[str, ...]) -> Column:
    schema = struct_of(**dict.fromkeys(names, _KEYS))
    # In the rare case that strict parsing fails, parse permissively to keep any valid lists.
    is_object = parse_object(col(text), struct_of()).isNotNull()
    parsed = coalesce(
        parse_object(col(text), schema),
        when(is_object, from_json(text, schema, READ_OPTIONS)),
    )

    def to_map(fields: Column) -> Column:
        lists = [coalesce(fields[name], array().cast(_KEYS)) for name in schema.names]
        return map_from_arrays(lit(schema.names), array(*lists))

    return let(parsed, to_map)


def concat_keys(key_map: Column) -> Column:
    """Concatenate all key lists into a single array."""
    return flatten(map_values(key_map))


def first_non_empty_list(key_map: Column) -> Column:
    """Return the first non-empty list as a ``(key, value)`` entry, or null if all are empty."""
    return get(
        F.filter(map_entries(key_map), lambda entry: size(entry["value"]) > 0), 0
    )


def distinct_non_null_keys(keys: Column) -> Column:
    """Deduplicate the keys and drop nulls, which can never match."""
    return array_except(keys, array(lit(None).cast(TEXT)))


def explode_row_keys(key_columns: Mapping[str, str]) -> Column:
    """Explode a row into one (``key_field``, ``key_text``) pair per list name and key column."""
    key_values = array(*(col(column).cast("string") for column in key_columns.values()))
    return explode(map_from_arrays(lit(list(key_columns)), key_values)).alias(
        "key_field", "key_text"
    )


def build_payload_json(name: Column, keys: Column) -> Column:
    """Serialize a named key list to JSON."""
    return to_json(create_map(name, keys))
