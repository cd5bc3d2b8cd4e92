"""A Merkle manifest: one root hash for a dataset and a short inclusion proof for each row.

Each group has its own tree with rows as leaves, and the groups' *subroots* are the leaves of a
top-level tree. Each level is built as a pivot: conditional aggregates put a parent's children into
one column per slot. Hashing those columns in order gives the parent's digest, and excluding a
child's own slot gives its siblings. Levels are materialized bottom-up and joined top-down, always
keyed by parent, so no task processes a whole group and no text is shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from pageledger.llm.columns import temp_column_name
from pageledger.operators.ordering import with_row_number
from pageledger.scratch import stage

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = LEAF_FIELDS,
    group_by: str = "lang",
    fanout: int = 8,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns and ``leaf, subroot, root, proof`` for each row.

    Leaves are sorted within each group by ``doc_id``, with nulls last and ties broken by leaf hash,
    so each duplicate row gets its own leaf. Every ``fanout`` consecutive nodes, and any remainder,
    are hashed into a parent until one node is left. Subroots are sorted by the group's string
    value, nulls first. A ``proof`` lists the siblings ``before`` and ``after`` each node on the
    path from leaf to root. Other columns are ignored, and empty input gives empty output.
    """
    if fanout < 2:
        raise ValueError("a node needs room for at least two children")
    group_key = coalesce(concat(lit("="), col(group_by).cast("string")), lit(""))
    leaves = docs.select(
        group_key.alias("tree"),
        col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        leaf_hash(fields).alias("digest"),
        struct("doc_id", *keep).alias("kept"),
    )
    sort_cols = ["has_no_id", "doc_id", "digest"]
    # Materialize, or the first pivot would reuse the row numbering's partitioning by tree alone.
    numbered_leaves = stage(
        with_row_number(stage(leaves), "place", sort_cols, within=["tree"], start=0)
    )

    def init_root_proof(root_node: DataFrame) -> DataFrame:
        empty_proof = array().cast("array<struct<before string, after string>>")
        proof_state = struct(col("digest").alias("root"), empty_proof.alias("proof"))
        return root_node.withColumn("up", proof_state)

    def init_subroot_proofs(subroots: DataFrame) -> DataFrame:
        groups = subroots.select(
            lit("").alias("tree"), col("tree").alias("name"), "digest"
        )
        proofs = _with_proofs(
            with_row_number(groups, "place", ["name"], start=0), fanout, init_root_proof
        )
        proof_state = col("up").withField("subroot", col("digest"))
        return subroots.join(
            proofs.select(col("name").alias("tree"), proof_state.alias("up")), "tree"
        )

    return _with_proofs(numbered_leaves, fanout, init_subroot_proofs).select(
        "kept.*", col("digest").alias("leaf"), "up.subroot", "up.root", "up.proof"
    )


def leaf_hash(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, null as ``-``.

    This distinguishes null from the empty string and makes field boundaries unambiguous.
    """
    texts = ((col(f) if isinstance(f, str) else f).cast("string") for f in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _hash(*(coalesce(field, lit("-")) for field in length_prefixed))


def compute_root_from_proof(
    leaf: Column | str = "leaf", proof: Column | str = "proof"
) -> Column:
    """Recompute the root. It matches the manifest's only if the leaf and proof are unmodified."""
    return aggregate(proof, leaf, lambda acc, step: _hash(step.before, acc, step.after))


def proof_hash(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of all siblings in a proof, level by level and from left to right."""
    return _hash(transform(proof, lambda step: concat(step.before, step.after)))


def verify_rows(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[Column | str] = LEAF_FIELDS,
) -> DataFrame:
    """Add ``verified`` to ``docs``: whether ``manifest`` proves the row's inclusion under ``root``.

    Only the root must come from a trusted source, and ``docs`` may be any subset of the dataset, in
    any order. Duplicate rows get the same result. An existing ``verified`` column is overwritten.
    """
    leaf_col = temp_column_name()
    valid_leaves = (
        manifest.filter(compute_root_from_proof() == root)
        .select(col("leaf").alias(leaf_col))
        .distinct()
    )
    joined = docs.join(stage(valid_leaves), leaf_hash(fields) == col(leaf_col), "left")
    return joined.withColumn("verified", col(leaf_col).isNotNull()).drop(leaf_col)


def _hash(*cols: Column | str) -> Column:
    return sha2(concat_ws("", *cols), 256)


def _with_proofs(
    nodes: DataFrame, fanout: int, init_proofs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``up`` to each leaf: its root's state from ``init_proofs``, plus the proof up to that root.

    Each node has a ``tree``, a contiguous index ``place`` within its level, and a ``digest``.
    """
    slots = [f"slot_{i}" for i in range(fanout)]
    levels = [nodes]
    (max_index,) = nodes.agg(F.max("place")).first()
    while max_index:
        levels.append(stage(_build_parent_level(levels[-1], slots)))
        max_index //= fanout
    nodes_with_proofs = init_proofs(levels.pop())
    while levels:
        nodes_with_proofs = _propagate_proofs(nodes_with_proofs, levels.pop(), slots)
    return nodes_with_proofs


def _build_parent_level(nodes: DataFrame, slots: Sequence[str]) -> DataFrame:
    """Build the parent level with children pivoted into ``slots``. Roots are not hashed again."""
    slot_index = col("place") % len(slots)
    children = (
        F.max(when(slot_index == i, col("digest"))).alias(s)
        for i, s in enumerate(slots)
    )
    is_finished = (col("place") == 0) & col(slots[1]).isNull()
    return (
        nodes.groupBy("tree", _parent_index(slots).alias("parent"))
        .agg(*children)
        .withColumnRenamed("parent", "place")
        .withColumn("is_finished", is_finished)
        .withColumn("digest", when(is_finished, col(slots[0])).otherwise(_hash(*slots)))
    )


def _propagate_proofs(
    parents: DataFrame, nodes: DataFrame, slots: Sequence[str]
) -> DataFrame:
    """Add the parent's ``up`` to each node, prepending the node's siblings to the proof."""
    slot_index = col("place") % len(slots)
    parent_state = col("run.up")

    def concat_siblings(include_slot: Callable[[int], Column]) -> Column:
        digests = (
            when(include_slot(i), col("run")[slot]) for i, slot in enumerate(slots)
        )
        return concat_ws("", *digests)

    before = concat_siblings(lambda i: slot_index > i)
    after = concat_siblings(lambda i: slot_index < i)
    step = struct(before.alias("before"), after.alias("after"))
    child_state = parent_state.withField(
        "proof", concat(array(step), parent_state.proof)
    )
    parent_lookup = parents.select(
        "tree",
        col("place").alias("parent"),
        struct(*slots, "is_finished", "up").alias("run"),
    )
    return (
        nodes.withColumn("parent", _parent_index(slots))
        .join(parent_lookup, ["tree", "parent"], "left")
        .select(
            *nodes.columns,
            when(col("run.is_finished"), parent_state)
            .otherwise(child_state)
            .alias("up"),
        )
    )


def _parent_index(slots: Sequence[str]) -> Column:
    return expr(f"place div {len(slots)}")
