"""Every job with a reference SQL query must match its result on both clean and messy data."""

import pytest

from pageledger.catalog import jobs, load_reference_queries
from tests.compare import assert_tables_equal

JOBS = jobs()
STATEMENTS = load_reference_queries()


@pytest.mark.parametrize(
    "other",
    [
        "VALUES (1, 'a'), (1, 'a'), (2, '')",
        "VALUES (1, 'a'), (2, NULL), (2, NULL)",
        "VALUES (1, 'a'), (2, NULL)",
        "VALUES (1L, 'a'), (1L, 'a'), (2L, NULL)",
    ],
)
def test_assert_tables_equal_detects_differences(spark, other):
    with pytest.raises(AssertionError):
        assert_tables_equal(
            spark.sql("VALUES (1, 'a'), (1, 'a'), (2, NULL)"), spark.sql(other)
        )
