"""Column expressions shared by the operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 * 1024**2


def sanitize_text(text_col: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def text_bytes(text_col: str = "text") -> Column:
    """Return the result of ``sanitize_text`` as UTF-8 bytes."""
    return sanitize_text(text_col).cast("binary")


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(sanitize_text(text_col), lit(WORD_PATTERN)).cast("long")


def assign_fold(id_col: str = "doc_id") -> Column:
    """Hash ids into ``NUM_FOLDS`` stable folds, with fold 0 held out. Null ids give null."""
    return crc32(col(id_col).cast("string").cast("binary")) % NUM_FOLDS


def limit_arrow_batch_size() -> None:
    """Cap the bytes per Arrow batch, unless the session already configures a limit.

    Spark's default suits short rows. A batch of full texts is copied several times, off-heap and
    in the Python worker, and neither releases that memory.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _MAX_BATCH_BYTES)


def apply_elementwise(func: Callable, column: Column, result_ddl: str) -> Column:
    """Apply ``func`` to each value of ``column`` using an Arrow UDF.

    ``func`` must be pure. The UDF is marked nondeterministic only to stop the optimizer from
    re-evaluating it for every filter and field that uses the result.
    """
    limit_arrow_batch_size()
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], arrow_type)

    return arrow_udf(apply, result_type).asNondeterministic()(column)


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    new_columns = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(new_columns).drop(temp_col)
