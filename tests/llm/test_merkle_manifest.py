"""Tests for the Merkle manifest against an in-memory reference implementation."""

import hashlib
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import lower

from pageledger.llm.merkle_manifest import (
    LEAF_FIELDS,
    build_manifest,
    compute_root_from_proof,
    verify_rows,
)
from pageledger.llm.queries import manifest_verdicts
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, prose


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(row) -> str:
    fields = (row[name] for name in LEAF_FIELDS)
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
    ]
    root, proofs = tree([sha256_hex(*siblings) for siblings in sibling_groups], fanout)
    return root, [
        [
            {
                "before": "".join(siblings[:index]),
                "after": "".join(siblings[index + 1 :]),
            },
            *proof,
        ]
        for siblings, proof in zip(sibling_groups, proofs)
        for index in range(len(siblings))
    ]


def build_expected_manifest(docs, fanout: int) -> list[tuple]:
    sorted_rows = sorted(
        (
            (r.lang is not None, (r.lang or "").encode()),
            r.doc_id is None,
            r.doc_id or 0,
            compute_leaf_hash(r),
        )
        for r in docs.collect()
    )
    groups = [
        [row[-1] for row in rows]
        for _, rows in groupby(sorted_rows, lambda row: row[0])
    ]
    subtrees = [tree(leaves, fanout) for leaves in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (leaf, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for leaf, proof in zip(leaves, proofs)
    ]


def assert_manifest_matches_reference(docs, fanout: int = 8) -> None:
    manifest = build_manifest(docs, fanout=fanout).withColumn(
        "folded", compute_root_from_proof()
    )
    rows = values(manifest, "leaf", "subroot", "root", "proof", "folded")
    assert sorted((row[:4] for row in rows), key=str) == sorted(
        build_expected_manifest(docs, fanout), key=str
    )
    assert all(root == recomputed_root for _, _, root, _, recomputed_root in rows)


@pytest.mark.parametrize(
    ("sizes", "fanout"),
    [([1], 8), ([9], 8), ([1, 2, 7, 8, 9, 64, 65, 73, 1], 8), ([3, 1, 4], 2)],
)
def test_manifest_matches_reference_across_tree_shapes(documents, sizes, fanout):
    lang_codes = [None, "", "en", "EN", "é", "￮", "😀", "=", "z"]
    langs = [lang for lang, size in zip(lang_codes, sizes) for _ in range(size)]
    ids = [n * 7919 % 1009 - 500 for n in range(len(langs))]
    assert_manifest_matches_reference(
        documents([prose(n, 5) for n in ids], doc_id=ids, lang=langs), fanout
    )


def test_builds_one_leaf_per_edge_case_row(documents):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "same id"]
    ids = [None, None, *range(len(EDGE_CASE_TEXTS) - 2), 99, 99, 99]
    conflicting_columns = dict.fromkeys(
        ["tree", "place", "digest", "up", "kept", "leaf", "slot_0"], texts
    )
    assert_manifest_matches_reference(
        documents(texts, doc_id=ids, source=[None] * len(texts), **conflicting_columns)
    )
    assert build_manifest(documents([], clashing=True)).isEmpty()
    with pytest.raises(ValueError, match="two children"):
        build_manifest(documents([]), fanout=1)


def test_verifies_only_unchanged_rows_with_valid_proof(documents):
    manifest = build_manifest(documents(["a", "", "c", "d"]))
    root = manifest.first().root
    # Simulate a tampered copy: one text is nulled, one is modified and one is added.
    tampered_docs = documents(["a", None, "C", "d", "e"], clashing=True)
    result = verify_rows(
        tampered_docs, manifest.union(build_manifest(tampered_docs)), root
    )
    assert result.columns == [*tampered_docs.columns, "verified"]
    assert values(result, "doc_id", "verified") == [(n, n in (0, 3)) for n in range(5)]


def test_verifies_candidate_text_without_shuffling_text_column(documents, plans_of):
    docs = documents(["Aa", "bb", None], lang=["de", "en", "en"])
    result, plans = plans_of(
        lambda: manifest_verdicts(docs.withColumn("p", lower("text")), "p")
    )
    assert not re.search("Python|Window|NestedLoop|Exchange.*text#", plans)

    proof_hashes = (
        sha256_hex(*(step["before"] + step["after"] for step in row[-1]))
        for row in build_expected_manifest(docs, 8)
    )
    expected = list(zip(range(3), proof_hashes, [False, True, True]))
    assert values(result, "doc_id", "proof_sha256", "verified") == expected
