"""Parse raw response bodies into records. Parsing depends only on the bytes, so it is replayable.

Parsing with the declared schema validates numbers, booleans and timestamps, but it ignores unknown
fields and coerces any value in a string field. External bodies are therefore parsed a second time
as an *outline*, with each record as a plain map, to expose the field names actually sent. That
pass is skipped when a regex confirms that the body has only the declared fields and value types.
"""

import json
import re
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    forall,
    from_json,
    inline,
    is_valid_utf8,
    isnotnull,
    length,
    lit,
    map_filter,
    map_keys,
    posexplode,
    regexp_extract,
    replace,
    rtrim,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from pageledger.functions.binding import let, prevent_inlining
from pageledger.functions.json_text import (
    READ_OPTIONS,
    unwrap_envelope,
    unquote_numbers,
    parse_in_envelope,
    quote_numbers,
)
from pageledger.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    INT,
    TIMESTAMP_NTZ,
    TEXT,
    struct_of,
)
from pageledger.sources.registry import by_source
from pageledger.sources.spec import SourceSpec

# Matches the start of a JSON number, array, object or boolean in a string of NUL-prefixed values.
_MAYBE_UNQUOTED_PATTERN = r"\x00(?:[-\d\[{]|true|false)"
_NUMBER_PARTS = r"(\d+)\.?(\d*)[eE]?(.*)"
_ISO_TIME = r"\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?+"

# The usual JSON literal for each type. The parser validates the rest, such as the value's range.
_LITERAL_PATTERNS = {
    # The regex engine sees invalid UTF-8 bytes as U+FFFD.
    TEXT: r'"[^"\\\uFFFD]*(?:\\.[^"\\\uFFFD]*)*+"',
    INT: r"-?\d+",
    BIGINT: r"-?\d+",
    DOUBLE: r"-?\d[-+.0-9eE]*",
    BOOLEAN: "true|false",
    TIMESTAMP: rf'"{_ISO_TIME}(?:Z|[-+]\d\d:\d\d)"',
    TIMESTAMP_NTZ: f'"{_ISO_TIME}"',
}


def is_loadable() -> Column:
    """Return whether a parsed body can be loaded. Bodies with no records are loadable."""
    return col("verdict").isin("ok", "empty")


def parse_bodies(spec: SourceSpec, objects: DataFrame) -> DataFrame:
    """Validate and parse each ``body``.

    Adds ``verdict``, the first match among not_utf8, malformed, empty, missing_id, unknown_field,
    bad_value and ok; ``record_count`` and ``count_matches``, null for the first two verdicts; and
    ``records`` in the landing schema, null unless the verdict is ok. One invalid record fails the
    whole body, and a corrupt body is never reported as empty.
    """
    return objects.select("*", inline(array(_validate_body(spec)))).withColumn(
        "records", when(col("verdict") == "ok", _flatten_records(spec, col("records")))
    )


def inspect_bodies(objects: DataFrame) -> DataFrame:
    """Validate each body against its ``source``, like ``parse_bodies`` but without ``records``."""
    validation = by_source(
        lambda spec: let(
            _validate_body(spec), lambda result: result.dropFields("records")
        )
    )
    return objects.select("*", inline(array(validation)))


def parse_with_unknown_fields(spec: SourceSpec, objects: DataFrame) -> DataFrame:
    """Return objects that fail only on unknown fields, with the declared fields in ``records``."""
    return (
        objects.select("*", inline(array(_validate_body(spec, names_last=True))))
        .filter(col("verdict") == "unknown_field")
        .withColumn("records", _flatten_records(spec, col("records")))
    )


def parse_raw_records(spec: SourceSpec) -> Column:
    """Parse each record of a valid ``body`` as a map. Read its values with ``unquote_numbers``."""
    map_schema = _body_schema(spec, MapType(TEXT, TEXT))
    return from_json(quote_numbers(_body_text()), map_schema)[spec.entity]


def with_exact_ids(spec: SourceSpec, parsed: DataFrame) -> DataFrame:
    """Replace the ids in ``records`` that land as doubles with exact integers.

    Ids are reparsed from their JSON literals, so ``12.0`` and ``1.2E7`` also count as integers. An
    id with any fractional part, or one that overflows its type, becomes null; the record is kept.
    """
    lossy_fields = [field for field in spec.fields if field.landed_as]
    if not lossy_fields:
        return parsed

    def restore_ids(record: Column, raw_record: Column) -> Column:
        values = {name: record[name] for name in spec.landing_names}
        for field in lossy_fields:
            exact_id = let(
                unquote_numbers(raw_record[field.export_name]), _parse_exact_integer
            )
            values[field.landing_name] = exact_id.try_cast(field.type)
        return struct(*(value.alias(name) for name, value in values.items()))

    exact_records = zip_with("records", parse_raw_records(spec), restore_ids)
    return parsed.withColumn("records", prevent_inlining(exact_records))


def _parse_exact_integer(literal: Column) -> Column:
    """Parse a JSON number as a decimal if it is integral after applying the exponent, else null."""
    integer_part, fraction_part, exponent = (
        regexp_extract(literal, _NUMBER_PARTS, n) for n in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(integer_part, fraction_part), lit("0")))
    point_position = length(integer_part) + zeroifnull(exponent.try_cast("double"))
    return (
        when(literal.try_cast("bigint").isNotNull(), literal.try_cast("decimal(38,0)"))
        .when(num_digits == 0, 0)
        .when(point_position.between(num_digits, 38), literal.try_cast("decimal(38,0)"))
    )


def parse_own_bodies(spec: SourceSpec, objects: DataFrame) -> DataFrame:
    """Add ``records`` for trusted bodies produced by ``build_page_responses``.

    Skipping validation makes this much cheaper. A corrupt body still fails the read.
    """
    body = from_json(
        _body_text(), _body_schema(spec, spec.export_schema), {"mode": "FAILFAST"}
    )
    return objects.withColumn(
        "records", prevent_inlining(_flatten_records(spec, body[spec.entity]))
    )


def landing_records(parsed: DataFrame, ingested_at: Column) -> DataFrame:
    """Explode loadable bodies into one row per record, with ingestion metadata and ``record_no``."""
    metadata_columns = {
        "_request_id": col("request_id"),
        "_page_no": col("page_no").cast("bigint"),
        "_raw_uri": col("raw_uri"),
        "_ingested_at": ingested_at,
    }
    return (
        parsed.withColumns(metadata_columns)
        .select(posexplode("records").alias("record_no", "record"), *metadata_columns)
        .select("record.*", *metadata_columns, "record_no")
    )


def with_schema_drift(
    spec: SourceSpec, objects: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Add ``problems``: each body's (problem, field_name) pairs with affected record counts.

    A field is missing if it is ``required`` and absent, unknown if the export does not declare it,
    and a collision if its name equals another after dots are replaced with underscores.
    """

    def label_fields(problem: str, names: Column) -> Column:
        return transform(
            names,
            lambda name: struct(
                lit(problem).alias("problem"), name.alias("field_name")
            ),
        )

    def find_duplicates(names: Column) -> Column:
        return array_distinct(
            F.filter(names, lambda n, i: array_position(names, n) <= i)
        )

    def find_problems(names: Column) -> Column:
        flattened = transform(names, lambda name: replace(name, lit("."), lit("_")))
        return concat(
            label_fields("missing", array_except(lit(list(required)), names)),
            label_fields(
                "unknown", F.filter(names, lambda name: ~name.isin(spec.export_names))
            ),
            label_fields("collision", let(flattened, find_duplicates)),
        )

    # Records in a body nearly always have the same fields, so check each distinct layout once.
    def check_layouts(layouts: Column) -> Column:
        def check_layout(names: Column) -> Column:
            record_count = size(F.filter(layouts, lambda other: other == names))
            problems = let(array_distinct(names), find_problems)
            return transform(
                problems, lambda problem: problem.withField("records", record_count)
            )

        return flatten(transform(array_distinct(layouts), check_layout))

    def check_body(envelope: Column) -> Column:
        return let(
            _field_names_by_record(unwrap_envelope(envelope)[spec.entity]),
            check_layouts,
        )

    return objects.withColumn(
        "problems", prevent_inlining(let(_outline_envelope(spec), check_body))
    )


def _body_text() -> Column:
    return col("body").cast("string")


def _body_schema(spec: SourceSpec, record_type: DataType) -> StructType:
    return struct_of(**{spec.entity: ArrayType(record_type)})


def _flatten_records(spec: SourceSpec, records: Column) -> Column:
    return records.cast(ArrayType(spec.record_schema))


def _outline_envelope(spec: SourceSpec) -> Column:
    schema = _body_schema(spec, MapType(TEXT, TEXT)).add("count", VariantType())
    return when(is_valid_utf8(_body_text()), parse_in_envelope(_body_text(), schema))


def _field_names_by_record(records: Column) -> Column:
    return transform(records, lambda record: map_keys(record))


@cache
def _validate_body(spec: SourceSpec, names_last: bool = False) -> Column:
    """Return the validation struct. Expand it with a generator so filters cannot repeat the parse."""

    def build_result(envelopes: Column) -> Column:
        outline = unwrap_envelope(envelopes["outline"])
        typed_records = unwrap_envelope(envelopes["declared"])[spec.entity]
        raw_records = outline[spec.entity]
        count = zeroifnull(array_size(raw_records))
        is_well_formed = outline.isNotNull() & (
            (count == 0) | forall(raw_records, isnotnull)
        )
        verdict = (
            when(
                ~is_well_formed,
                when(is_valid_utf8(_body_text()), "malformed").otherwise("not_utf8"),
            )
            .when(count == 0, "empty")
            .otherwise(_validate_records(spec, raw_records, typed_records, names_last))
        )
        return struct(
            verdict.alias("verdict"),
            when(is_well_formed, count).alias("record_count"),
            when(
                is_well_formed, _parse_double(outline["count"]).eqNullSafe(count)
            ).alias("count_matches"),
            typed_records.alias("records"),
        )

    parsed_envelopes = struct(
        _outline_envelope(spec).alias("outline"),
        parse_in_envelope(_body_text(), _body_schema(spec, spec.export_schema)).alias(
            "declared"
        ),
    )
    return coalesce(_regular_findings(spec), let(parsed_envelopes, build_result))


def _regular_findings(spec: SourceSpec) -> Column:
    """Return the single-parse result for a valid body matching ``_canonical_body_pattern``, or null."""
    schema = (
        _body_schema(spec, spec.export_schema).add("count", BIGINT).add("damage", TEXT)
    )
    # The regex already checks the timestamp format, so Spark's faster, more lenient parser is safe.
    options = {
        name: value
        for name, value in READ_OPTIONS.items()
        if not name.endswith("Format")
    }
    parsed = from_json(
        _body_text(), schema, {**options, "columnNameOfCorruptRecord": "damage"}
    )

    def build_result(body: Column) -> Column:
        count = array_size(body[spec.entity])
        result = struct(
            lit("ok").alias("verdict"),
            count.alias("record_count"),
            body["count"].eqNullSafe(count).alias("count_matches"),
            body[spec.entity].alias("records"),
        )
        return when(body["damage"].isNull(), result)

    return when(
        _body_text().rlike(_canonical_body_pattern(spec)), let(parsed, build_result)
    )


def _canonical_body_pattern(spec: SourceSpec) -> str:
    """Build a regex for bodies whose records all have an id and just the declared fields, in order."""

    def member_pattern(name: str, value: str) -> str:
        return rf"\s*{re.escape(json.dumps(name, ensure_ascii=False))}:\s*(?:{value})"

    members = []
    for field in spec.fields:
        literal = _LITERAL_PATTERNS.get(field.landing_type, "(?!)")
        value = literal if field is spec.id_field else f"{literal}|null"
        members.append(member_pattern(field.export_name, value))
    # A possessive quantifier keeps stack usage constant regardless of the number of records.
    records = member_pattern(
        spec.entity, rf"\[(?:\s*\{{{','.join(members)}\s*\}},?)++\s*\]"
    )
    count = member_pattern("count", _LITERAL_PATTERNS[BIGINT])
    return rf"\A\{{{records}(?:,{count})?\s*\}}[ \t\r\n]*\z"


def _validate_records(
    spec: SourceSpec, raw_records: Column, typed_records: Column, names_last: bool
) -> Column:
    declared_names = lit(spec.export_names)

    def has_unknown_field(record: Column) -> Column:
        names = map_keys(record)
        return (names != declared_names) & (
            size(array_except(names, declared_names)) > 0
        )

    missing_id = when(
        exists(raw_records, lambda r: r[spec.id_field.export_name].isNull()),
        "missing_id",
    )
    unknown_field = when(exists(raw_records, has_unknown_field), "unknown_field")
    has_type_mismatch = (
        typed_records.isNull()
        | _has_numeric_time(spec, raw_records)
        | _has_unquoted_text(spec, typed_records)
    )
    bad_value = when(has_type_mismatch, "bad_value")
    field_checks = (
        (bad_value, unknown_field) if names_last else (unknown_field, bad_value)
    )
    return coalesce(missing_id, *field_checks, lit("ok"))


def _has_numeric_time(spec: SourceSpec, raw_records: Column) -> Column:
    """Return whether any timestamp is a number, which the typed parse treats as epoch seconds."""
    names = [field.export_name for field in spec.fields if field.type == TIMESTAMP]
    return exists(
        raw_records, lambda record: _any(~record[name].contains("T") for name in names)
    )


def _has_unquoted_text(spec: SourceSpec, typed_records: Column) -> Column:
    """Return whether a text field holds a non-string JSON value.

    Neither parse distinguishes 7 from "7". Only bodies with such an ambiguous value are parsed a
    third time, as variants, which preserve each value's type.
    """
    names = [field.export_name for field in spec.fields if field.type == TEXT]

    def is_ambiguous(record: Column) -> Column:
        joined_text = concat_ws("\0", lit(""), *(record[name] for name in names))
        return joined_text.rlike(_MAYBE_UNQUOTED_PATTERN)

    def is_unquoted(name: Column, value: Column) -> Column:
        return name.isin(names) & ~schema_of_variant(value).isin("STRING", "VOID")

    variant_records = from_json(
        _body_text(), _body_schema(spec, MapType(TEXT, VariantType()))
    )[spec.entity]
    has_unquoted = exists(
        variant_records, lambda record: size(map_filter(record, is_unquoted)) > 0
    )
    return when(exists(typed_records, is_ambiguous), has_unquoted)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def _parse_double(value: Column) -> Column:
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(is_number, value.try_cast("double"))
