"""A stateful streaming operator that emits a per-key changelog of retractions and additions.

A streaming aggregation emits only a key's new value, so anything derived from the old value must
be looked up in a stored table. This operator emits both. Spark looks up state by key, so a batch's
cost depends on its own keys rather than the length of the history, and late rows are never dropped.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import batched
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, inline, posexplode, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

_ARROW_BATCHES_PER_REDUCE = 32


def compute_changelog(
    stream: DataFrame, key: Sequence[str], rank: Sequence[str], slot: Sequence[str] = ()
) -> DataFrame:
    """For each ``key`` a batch changes, emit its old rows with ``sign`` -1 and its new rows with 1.

    The state keeps the row with the highest ``rank`` per key and ``slot``. Ties, such as
    redeliveries, change nothing, and rows with a null slot or rank are dropped. Columns must be
    strings or integers. All rows kept for a key share one state value, so choose keys with a bounded
    number of slots. Input rows per key may be unbounded, as they are deduplicated before the shuffle.
    """
    deduplicated = _deduplicate_within_partitions(
        stream.dropna(subset=[*slot, *rank]), [*key, *slot], rank
    )
    get_slot = itemgetter(*key, *slot)
    get_rank = itemgetter(*rank)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        (before,) = state.getOption or ("[]",)
        latest_by_slot = {get_slot(row): row for row in json.loads(before)}
        for batch in batches:
            for row in map(json.loads, batch["row"].to_numpy()):
                if get_rank(row) > get_rank(
                    latest_by_slot.setdefault(get_slot(row), row)
                ):
                    latest_by_slot[get_slot(row)] = row
        if (after := json.dumps(list(latest_by_slot.values()))) != before:
            state.update((after,))
            yield pd.DataFrame({"editions": [f"[{before},{after}]"]})

    # Each column of each group becomes a pandas object, so pass key and row as one JSON string each.
    json_options = {"ignoreNullFields": "false"}
    serialized = deduplicated.select(
        to_json(struct(*key), json_options), to_json(struct("*"), json_options)
    )
    changes = (
        serialized.toDF("key", "row")
        .groupBy("key")
        .applyInPandasWithState(
            update_state,
            "editions string",
            "winners string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    snapshots = from_json("editions", ArrayType(ArrayType(deduplicated.schema)))
    sign = (2 * col("pos") - 1).alias("sign")
    return changes.select(posexplode(snapshots)).select(inline("col"), sign)


def _deduplicate_within_partitions(
    df: DataFrame, group_cols: list[str], rank: Sequence[str]
) -> DataFrame:
    """Pre-reduce hot keys in Arrow, since Spark allows no aggregation before the stateful operator."""
    sort_keys = [(name, "descending") for name in rank]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _ARROW_BATCHES_PER_REDUCE):
            ranked = pa.Table.from_batches(chunk).sort_by(sort_keys)
            indexed = ranked.select(group_cols).append_column(
                "#place", [np.arange(len(ranked))]
            )
            first_indices = indexed.group_by(group_cols, use_threads=False).aggregate(
                [("#place", "min")]
            )
            yield from ranked.take(first_indices["#place_min"]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
