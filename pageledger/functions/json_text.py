"""Strict JSON parsing and lossless serialization."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from pageledger.functions.binding import let
from pageledger.functions.times import ISO_READ_OPTIONS, ISO_WRITE_OPTIONS
from pageledger.schemas import BOOLEAN, TEXT, extend_schema, struct_of

WRITE_OPTIONS = {**ISO_WRITE_OPTIONS, "ignoreNullFields": "false"}
READ_OPTIONS = {
    **ISO_READ_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Randomized so that external input cannot collide with it or spoof it.
_NUMBER_MARKER = f"seal_{uuid.uuid4().hex}"
# Captures everything before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-\d][-+.\deE]*+)'


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text``, returning null unless it is a single JSON object matching ``schema``."""

    def extract_fields(envelope: Column) -> Column:
        parsed = unwrap_envelope(envelope)
        return when(
            parsed.isNotNull(), struct(*(parsed[n].alias(n) for n in schema.names))
        )

    return let(parse_in_envelope(text, schema), extract_fields)


def parse_in_envelope(text: Column, schema: StructType) -> Column:
    """Run the parsing step of ``parse_object``, for callers that bind a large result themselves.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed
    input, so corruption would look like missing data. Wrapping the text in an array with a sentinel
    detects both: the sentinel is the second element only after exactly one complete value.
    """
    pair_type = ArrayType(extend_schema(schema, **{_NUMBER_MARKER: BOOLEAN}))
    return from_json(
        concat(
            lit(f'{{"{_NUMBER_MARKER}":['),
            text,
            lit(f',{{"{_NUMBER_MARKER}":true}}]}}'),
        ),
        struct_of(**{_NUMBER_MARKER: pair_type}, damage=TEXT),
        {**READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "damage"},
    )


def unwrap_envelope(envelope: Column) -> Column:
    """Return the object in a parsed envelope, or null if the record is corrupt."""
    pair = envelope[_NUMBER_MARKER]
    return when(get(pair, 1)[_NUMBER_MARKER] & envelope["damage"].isNull(), pair[0])


def quote_numbers(text: Column) -> Column:
    """Convert each number in valid JSON text to a marker-prefixed string.

    Spark parses numbers as doubles or 38-digit decimals. Quoting preserves their full precision.
    """
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unquote_numbers(value: Column) -> Column:
    """Restore the original number literals in a string extracted from ``quote_numbers`` output."""
    return regexp_replace(value, f'"{_NUMBER_MARKER}([^"]*)"|^{_NUMBER_MARKER}', "$1")


def to_json(value: Column) -> Column:
    """Serialize to JSON with explicit nulls and microsecond-precision ISO 8601 timestamps."""
    return F.to_json(value, WRITE_OPTIONS)
