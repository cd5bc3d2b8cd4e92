"""Read and write CSV exports, for sources that offer file downloads but no API."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    btrim,
    coalesce,
    col,
    element_at,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    split,
    transform,
    try_to_timestamp,
    when,
)

from pageledger.functions.times import ISO_READ_OPTIONS, ISO_WRITE_OPTIONS
from pageledger.schemas import TIMESTAMP, TEXT, struct_of
from pageledger.scratch import broadcast_if_small
from pageledger.sources.spec import Field, SourceSpec

# RFC 4180 with a header line. An empty field is null, and a quoted empty field is an empty string.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable across tasks, so limit their size.
RECORDS_PER_FILE = 250_000


def write_download(records: DataFrame, output_dir: str) -> None:
    """Write records that use export column names as CSV files in a new directory."""
    options = {
        **_CSV_OPTIONS,
        **ISO_WRITE_OPTIONS,
        "maxRecordsPerFile": RECORDS_PER_FILE,
    }
    records.write.options(**options).csv(output_dir)


def inspect_headers(spark: SparkSession, spec: SourceSpec, input_dir: str) -> DataFrame:
    """Return each ``file`` with its ``header`` and any ``missing`` or ``unknown`` column names."""
    lines = (
        spark.read.text(input_dir)
        .filter(col("_metadata.file_block_start") == 0)
        .select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("line")
        )
    )
    first_line = min_by("value", "line")
    header = transform(split(first_line, ","), lambda name: btrim(name, lit('"')))
    expected_cols = lit(spec.export_names)
    return (
        lines.groupBy(col("file_path").alias("file"))
        .agg(header.alias("header"))
        .withColumns(
            {
                "missing": array_except(expected_cols, "header"),
                "unknown": array_except("header", expected_cols),
                "accepted": sort_array("header") == sort_array(expected_cols),
            }
        )
    )


def read_download(spec: SourceSpec, input_dir: str, headers: DataFrame) -> DataFrame:
    """Read accepted files using landing column names and types, plus a source ``file`` column.

    Cells are read by position and joined with their file's header, so one scan handles any column
    order. The read fails if a row has too few or too many cells, or if a value cannot be cast to
    its declared type.
    """
    cell_cols = [f"cell_{index}" for index in range(len(spec.fields))]
    # Use a random nullValue, since the default makes Spark read empty strings as null.
    read_options = {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": "bad",
    }
    raw_rows = (
        headers.sparkSession.read.options(**_CSV_OPTIONS, **read_options)
        .csv(input_dir, struct_of(**dict.fromkeys(cell_cols, TEXT), bad=TEXT))
        .select(
            col("_metadata.file_path").alias("file"),
            array(*cell_cols).alias("cells"),
            "bad",
        )
    )
    positions = transform(
        lit(spec.export_names), lambda name: array_position("header", name)
    )
    layouts = (
        broadcast_if_small(headers)
        .filter("accepted")
        .select("file", positions.alias("places"))
    )
    typed_cols = (
        _cast_to_declared_type(
            field, element_at("cells", col("places")[index].cast("int"))
        )
        for index, field in enumerate(spec.fields)
    )
    return raw_rows.join(layouts, "file").select(*typed_cols, "file")


def _cast_to_declared_type(field: Field, cell: Column) -> Column:
    if field.landing_type == TIMESTAMP:
        value = try_to_timestamp(cell, lit(ISO_READ_OPTIONS["timestampFormat"]))
    else:
        value = cell.try_cast(field.landing_type)
    is_valid = col("bad").isNull() & (value.isNotNull() | cell.isNull())
    error = format_string("%s cannot be read at: %s", "file", coalesce("bad", cell))
    return when(is_valid, value).otherwise(raise_error(error)).alias(field.landing_name)
