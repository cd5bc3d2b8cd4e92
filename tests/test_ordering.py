"""Test distributed row numbers, running aggregates and connected components against Python."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, when

from pageledger.operators.components import group_linked_rows
from pageledger.operators.ordering import (
    Running,
    with_row_number,
    with_running_aggregates,
)
from tests.compare import values


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs still cross partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    rng = Random(5)
    pairs = [(rng.choice("hhhhab"), n) for n in rng.sample(range(-500, 500), 300)]
    pairs.append(("single", 0))
    return pairs, spark.createDataFrame(pa.table(list(zip(*pairs)), ["team", "n"]))


def test_rows_are_numbered_across_partitions(skewed):
    pairs, df = skewed
    result_df = with_row_number(df, "place", [desc("n"), "team"])
    expected = sorted(pairs, key=lambda pair: (-pair[1], pair[0]))
    assert values(result_df, "place", "team", "n") == [
        (i, *p) for i, p in enumerate(expected, 1)
    ]


def test_row_numbers_restart_for_each_group(skewed):
    pairs, df = skewed
    result_df = with_row_number(df, "place", ["n"], within=["team"], start=0)
    expected = [
        (t, n, sum(t == other and m < n for other, m in pairs))
        for t, n in sorted(pairs)
    ]
    assert values(result_df) == expected


def test_row_number_handles_empty_input(skewed):
    assert with_row_number(skewed[1].limit(0), "place", ["n"]).isEmpty()


@pytest.mark.parametrize("stretch_length", [1, 40, 10_000])
def test_running_aggregates_are_independent_of_range_bucket_size(
    skewed, stretch_length
):
    pairs, df = skewed
    n = F.col("n")
    result_df = with_running_aggregates(
        df,
        within=["team"],
        order=["n"],
        stretch=floor(n / stretch_length),
        earlier={
            "sum": Running.total(n),
            "last_even": Running.greatest(when(n % 2 == 0, n)),
        },
        later={"next": Running.least(n)},
    )

    def compute_expected_row(team: str, value: int) -> tuple:
        preceding = [m for t, m in pairs if t == team and m < value]
        following = [m for t, m in pairs if t == team and m > value]
        last_even = max((m for m in preceding if m % 2 == 0), default=None)
        return team, value, sum(preceding), last_even, min(following, default=None)

    assert values(result_df) == [compute_expected_row(*pair) for pair in sorted(pairs)]


def test_connected_components_handle_long_chains_and_large_hubs(spark):
    rng = Random(3)
    chain_links = [(f"o{n // 2}", f"p{(n + 1) // 2}") for n in range(120)]
    hub_links = [("hub", rng.choice([None, "", f"q{n}"])) for n in range(150)]
    random_links = [
        (rng.choice([None, "", f"x{n % 9}"]), f"x{rng.randrange(60)}")
        for n in range(60)
    ]
    links = chain_links + hub_links + random_links
    ids = [f"i{n:03d}" for n in rng.sample(range(len(links)), len(links))]

    labels = {node: node for node in ids}
    for col in (0, 1):
        first_node = {}
        for node, link in zip(ids, links):
            if link[col]:
                low, high = sorted(
                    [labels[node], labels[first_node.setdefault(link[col], node)]]
                )
                labels = {
                    n: low if label == high else label for n, label in labels.items()
                }
    component_sizes = Counter(labels.values())

    df = spark.createDataFrame(
        pa.table([ids, *zip(*links)], ["id", "order_id", "parcel"])
    )
    actual = values(group_linked_rows(df, "id", ["order_id", "parcel"]))
    assert actual == [
        (node, labels[node], component_sizes[labels[node]]) for node in sorted(ids)
    ]
