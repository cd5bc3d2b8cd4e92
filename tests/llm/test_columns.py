"""Tests for the column helpers shared by the operators."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from pageledger.llm.columns import limit_arrow_batch_size


def test_limits_arrow_batch_size_for_long_texts(spark):
    limit_arrow_batch_size()
    texts = spark.range(100, numPartitions=1).select(repeat(lit("word "), 50_000))
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    max_batch_rows, total_rows = batch_sizes.agg(F.max("rows"), F.sum("rows")).first()
    assert max_batch_rows <= 10 and total_rows == 100
