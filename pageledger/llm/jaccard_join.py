"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

A text that shares too few shingles with the rest of the corpus cannot match any other text, so it
is pruned before the join. This eliminates most of a corpus. The remaining texts are deduplicated
into one node per distinct text, and ``set_links`` joins the nodes using count-vector R-trees.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from pageledger.llm.columns import apply_elementwise, text_bytes, temp_column_name
from pageledger.llm.set_links import CHUNK_SHINGLES, cluster_similar_sets, ceil_fraction
from pageledger.llm.shingles import count_shingles, shingle_set
from pageledger.operators.keyed import join_skewed_with_aggregate
from pageledger.scratch import broadcast_if_small, stage


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.75,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, text_hash, n_shingles, component_id, component_size`` for each input row.

    Documents are linked if the Jaccard similarity of their ``shingle_set`` is at least
    ``similarity``, and ``component_id`` is the smallest ``doc_id`` in the connected component. The
    result is exact except for 64-bit hash collisions. ``chunk_shingles`` only affects task size.

    Text that is null or has no words is never linked. Text is never truncated. Rows are
    distinguished by their text, so duplicate rows and ids are all returned. A row with a null id is
    linked normally, but ``component_id`` is null only if every id in the component is. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
    """
    labelled = _assign_components(docs, width, similarity, chunk_shingles)
    return labelled.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.75,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``group_near_duplicates`` component.

    If that row is itself duplicated, one copy is kept. Rows without words are never grouped and
    are all kept. All columns are preserved.
    """
    labelled = _assign_components(docs, width, similarity, chunk_shingles)
    duplicate_col = temp_column_name()
    row_col = temp_column_name()
    member_counts = (
        labelled.filter("component_size > 1")
        .groupBy("doc_id", "text_hash", (col("leader") == _identity()).alias("leads"))
        .agg(count("*").alias("repeats"))
    )
    # Singletons and leaders that occur only once are kept as is, so leave them out of the lookup.
    duplicates = stage(
        member_counts.filter("NOT leads OR repeats > 1").select(
            struct("*").alias(duplicate_col)
        )
    )
    same_id = col("doc_id").eqNullSafe(col(duplicate_col).doc_id)
    join_condition = same_id & (_text_hash() == col(duplicate_col).text_hash)
    retained_docs = docs.join(
        broadcast_if_small(duplicates), join_condition, "left_anti"
    )

    duplicate_leaders = duplicates.filter(col(duplicate_col).leads)
    if duplicate_leaders.isEmpty():
        return retained_docs
    leader_rows = docs.select(struct("*").alias(row_col), "doc_id", "text").join(
        duplicate_leaders, join_condition
    )
    deduped_leaders = leader_rows.groupBy(duplicate_col).agg(
        min_by(row_col, to_json(row_col)).alias(row_col)
    )
    return retained_docs.union(deduped_leaders.select(f"{row_col}.*"))


def _assign_components(
    docs: DataFrame, width: int, similarity: float, chunk_shingles: int
) -> DataFrame:
    """Label each row with its component's ``leader`` (an ``_identity`` struct) and size."""
    if not 0 < similarity <= 1 or min(width, chunk_shingles) < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and the sizes positive"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = docs.select(
        "doc_id", text_bytes().alias("text"), _text_hash().alias("text_hash")
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))

    doc_metadata = stage(texts.withColumn("bytes", length("text")).drop("text"))
    total_bytes = doc_metadata.agg(zeroifnull(F.sum("bytes"))).first()[0]
    shingle_counts = count_shingles(
        texts.withColumnRenamed("text_hash", "owner"), width, total_bytes
    )
    shingle_counts = stage(shingle_counts.withColumnRenamed("owner", "text_hash"))
    nodes = _build_candidate_sets(texts, shingle_counts, width, threshold)
    star_edges = cluster_similar_sets(nodes, threshold, chunk_shingles)
    roots = nodes.join(star_edges, col("node") == col("high"), "left").select(
        "digest", coalesce("low", "node").alias("root")
    )

    # Group pruned texts by digest. The keys cannot collide: a root is 8 bytes and a digest is 32.
    group_key = coalesce(unhex(lpad(F.hex("root"), 16, "0")), "digest")
    members = stage(
        doc_metadata.join(shingle_counts, "text_hash")
        .join(roots, "digest", "left")
        .withColumn("group", when(col("n_shingles") > 0, group_key))
        .select("doc_id", "text_hash", "n_shingles", "group")
    )
    components = members.groupBy("group").agg(
        F.min(_identity()).alias("leader"), count("*").alias("component_size")
    )
    return join_skewed_with_aggregate(
        members, components.filter("component_size > 1"), ["group"], "left"
    ).withColumns(
        {
            "leader": coalesce("leader", _identity()),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def _build_candidate_sets(
    texts: DataFrame, shingle_counts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build one ``node`` per distinct text with enough shared shingles to be a join candidate."""
    min_overlap = greatest(ceil_fraction(col("n_shingles"), threshold), lit(1))
    candidate_hashes = stage(
        shingle_counts.filter(col("n_shared") >= min_overlap).select("text_hash")
    )
    candidates = texts.join(
        broadcast_if_small(candidate_hashes), "text_hash", "left_semi"
    )
    shingles = apply_elementwise(
        lambda text: shingle_set(text, width), col("text"), "array<long>"
    )
    return stage(
        candidates.dropDuplicates(["digest"]).select(
            monotonically_increasing_id().alias("node"),
            "digest",
            shingles.alias("shingles"),
        )
    )


def _text_hash() -> Column:
    return xxhash64(text_bytes())


def _identity() -> Column:
    """Return the key that identifies a row within its component. Null ids sort last."""
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
