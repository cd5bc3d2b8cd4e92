"""Sample a corpus to target mixture weights using hierarchical token budgets.

Each level of the hierarchy is a column, such as domain, language or source. Each node splits its
token budget among its children by weight. If a child cannot fill its share, the shortfall is
redistributed to its siblings, and only moves up a level once all of them are at capacity. Each leaf
then samples its documents in seeded random order, epoch by epoch, until it reaches its budget.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pageledger.llm.columns import temp_column_name
from pageledger.operators.keyed import join_skewed_with_aggregate
from pageledger.operators.ordering import Running, with_running_aggregates
from pageledger.scratch import broadcast_if_small, stage


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a mixture.

    ``weights`` maps a node's path, such as ``("web", "en")``, to its weight relative to its
    siblings. Unlisted nodes default to 1, and a weight of 0 excludes a node. The budget is
    ``total_tokens`` if set, otherwise the fraction ``share`` of the corpus. No leaf is sampled for
    more than ``max_epochs`` epochs, even if that leaves the budget unmet.
    """

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        amounts = (
            *self.weights.values(),
            self.total_tokens or 0,
            self.share,
            self.max_epochs,
        )
        if min(amounts) < 0 or not self.levels:
            raise ValueError(
                "a recipe needs a level, and none of its amounts may be negative"
            )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    """Sample ``docs`` into a mixture, returning each row once per ``epoch`` (0-based) it is in.

    ``token_count`` is the document size. Documents are never truncated, so a leaf can exceed its
    budget by less than the size of its last document. A null level value forms its own group. Null
    or negative sizes count as 0; those documents are still sampled with their epoch, but a leaf
    with no tokens produces no rows. Within a leaf, rows with the same ``doc_id`` (including null)
    all count toward the budget and are selected or dropped together. An existing ``epoch`` column
    is overwritten and other columns are preserved. Empty input produces empty output.
    """
    path_col = temp_column_name()
    plan_col = temp_column_name()
    plans = broadcast_if_small(plan_mixture(docs, config, token_count)).select(
        col("path").alias(path_col), struct("full_epochs", "last_draw").alias(plan_col)
    )
    full_epochs = col(plan_col).full_epochs
    cutoff_key = col(plan_col).last_draw
    num_epochs = full_epochs + when(
        _sampling_key(config, full_epochs) <= cutoff_key, 1
    ).otherwise(0)
    return (
        docs.join(plans, _leaf_path(config) == col(path_col))
        .filter(num_epochs > 0)
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .drop(path_col, plan_col)
    )


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    """Compute the available ``tokens``, ``budget`` and sampling cutoff for each leaf ``path``.

    Sampling covers ``full_epochs`` complete epochs, then stops at the sampling key ``last_draw``.
    To find that cutoff, a leaf of n documents is split by sampling key into about sqrt(n) range
    buckets, so no task has to sort an entire leaf.
    """
    size = greatest(token_count.cast("long"), lit(0))
    row_sizes = docs.select(
        _leaf_path(config).alias("path"), "doc_id", size.alias("size")
    )
    doc_sizes = stage(
        row_sizes.groupBy("path", "doc_id").agg(F.sum("size").alias("size"))
    )
    leaves = stage(
        doc_sizes.groupBy("path").agg(
            F.sum("size").alias("tokens"), count("*").alias("documents")
        )
    )
    budgets = stage(
        leaves.join(allocate_budget(leaves, config), "path").withColumn(
            "full_epochs", expr("budget div tokens").cast("int")
        )
    )
    keyed_docs = doc_sizes.join(broadcast_if_small(budgets), "path").withColumn(
        "draw", _sampling_key(config, col("full_epochs"))
    )
    running_totals = with_running_aggregates(
        keyed_docs,
        within=["path"],
        order=["draw"],
        stretch=floor(col("draw") / 2.0**64 * sqrt("documents")),
        earlier={"spent": Running.total(col("size"))},
    )
    partial_epoch = running_totals.filter(col("spent") < col("budget") % col("tokens"))
    cutoffs = partial_epoch.groupBy("path").agg(F.max("draw").alias("last_draw"))
    return stage(budgets.join(cutoffs, "path", "left"))


def allocate_budget(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate an integer token ``budget`` to each leaf ``path`` with nonzero ``tokens`` and weight.

    A node's capacity is the total capacity of its leaves, so no node is allocated more than it can
    distribute. As a result, siblings absorb a shortfall as long as any of them has spare capacity.
    """
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = config.share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    ancestors = [
        F.slice("path", 1, depth) for depth in range(1, len(config.levels) + 1)
    ]
    eligible_leaves = leaves.withColumn(
        "capacity", col("tokens") * float(config.max_epochs)
    ).filter(
        least("capacity", *(_node_weight(config, node_path) for node_path in ancestors))
        > 0
    )

    budgets = None
    for depth, node_path in enumerate(ancestors):
        nodes = eligible_leaves.groupBy(node_path.alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": _node_weight(config, col("path")),
            }
        )
        saturation_points = _compute_saturation_points(nodes)
        if budgets is None:
            saturation_points = saturation_points.withColumn(
                "to_divide", lit(float(total_budget))
            )
        else:
            saturation_points = saturation_points.join(
                budgets.toDF("parent", "to_divide"), "parent"
            )
        budgets = _allocate_sibling_budgets(nodes, saturation_points)
    return budgets.select("path", F.round("budget").cast("long").alias("budget"))


def _compute_saturation_points(nodes: DataFrame) -> DataFrame:
    """Compute the points at which siblings reach capacity as their allocation grows.

    At each point, ``drained`` is the total capacity of the siblings that saturated earlier, and
    ``weight_left`` is the total weight of the rest.

    Siblings that saturate at the same point are aggregated before the shuffle. Sizes summing to n
    tokens have fewer than sqrt(2 n) distinct values, so even millions of small sources produce few
    saturation points.
    """
    saturation_points = nodes.groupBy(
        "parent", (col("capacity") / col("weight")).alias("dry_at")
    ).agg(F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight"))
    sibling_window = Window.partitionBy("parent")
    preceding_window = sibling_window.orderBy("dry_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return saturation_points.select(
        "parent",
        zeroifnull(F.sum("capacity").over(preceding_window)).alias("drained"),
        F.sum("weight")
        .over(sibling_window.orderBy(desc("dry_at")))
        .alias("weight_left"),
    )


def _allocate_sibling_budgets(
    nodes: DataFrame, saturation_points: DataFrame
) -> DataFrame:
    """Allocate the same number of tokens per unit of weight to each sibling, capped at capacity.

    Each saturation point gives a candidate rate, which assumes that exactly the siblings before it
    are saturated. The actual rate is the maximum candidate.
    """
    candidate_rate = (col("to_divide") - col("drained")) / col("weight_left")
    rates = saturation_points.groupBy("parent").agg(F.max(candidate_rate).alias("rate"))
    budget = least("capacity", col("weight") * col("rate"))
    return join_skewed_with_aggregate(nodes, rates, ["parent"]).select(
        "path", budget.alias("budget")
    )


def _leaf_path(config: MixtureConfig) -> Column:
    return array(*(col(level).cast("string") for level in config.levels))


def _node_weight(config: MixtureConfig, path: Column) -> Column:
    configured_weights = (
        when(path == lit(list(node_path)).cast("array<string>"), float(weight))
        for node_path, weight in config.weights.items()
    )
    return coalesce(*configured_weights, lit(1.0))


def _sampling_key(config: MixtureConfig, epoch: Column) -> Column:
    """Return a seeded hash that orders documents randomly within an epoch."""
    return xxhash64(lit(config.seed), epoch, "doc_id")
