"""Product quantization tests, checked against a brute-force k-means reference."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pageledger.llm.queries import embedding_codes
from pageledger.llm.vector_codes import compress_vectors, reassign, search
from tests.compare import values
from tests.llm.corpus import write_tables


def compute_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((points[:, None] - codebook) ** 2).sum(axis=2)


def reference_k_means(
    vectors, num_subspaces: int, num_centroids: int, num_iterations: int
) -> tuple[list, list, list]:
    """Run k-means per subspace and return the codes, per-vector squared errors and codebooks."""
    codes, errors, codebooks = [], 0, []
    for points in np.hsplit(np.array(vectors, np.int64), num_subspaces):
        codebook = points[:num_centroids].copy()
        for _ in range(num_iterations):
            nearest = compute_squared_distances(points, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codes.append(compute_squared_distances(points, codebook).argmin(axis=1))
        errors = errors + compute_squared_distances(points, codebook).min(axis=1)
        codebooks.append(codebook.tolist())
    return np.transpose(codes).tolist(), errors.tolist(), codebooks


@pytest.fixture
def frame(spark):
    def build(vectors, **columns):
        ids = pa.array(columns.pop("vec_id", range(len(vectors))), pa.int64())
        vector_array = pa.array(list(vectors), pa.list_(pa.int64()))
        return spark.createDataFrame(
            pa.table({"vec_id": ids, "vector": vector_array, **columns})
        )

    return build


@pytest.mark.parametrize("size", [3, 40, 10**8])
def test_reassign_keeps_bounds_valid_and_picks_first_nearest_centroid(size):
    rng = np.random.default_rng(size)
    points = rng.integers(-size, size, (500, 3))
    codebook = rng.integers(-size, size, (30, 3))
    bounds = search(points, codebook, 29)
    for num_tracked in (29, 12, 12, 5, 5, 1, 0, 0):
        step = (
            rng.integers(-1, 2, codebook.shape)
            * rng.integers(0, 2, (30, 1))
            * (size // 40 + 1)
        )
        codebook = codebook + step
        centroid_shifts = np.ceil(np.linalg.norm(step, axis=1)).astype(np.int64)
        bounds = reassign(points, codebook, centroid_shifts, bounds, num_tracked)

        sq_distances = compute_squared_distances(points, codebook)
        assert (bounds.code[:, 0] == sq_distances.argmin(axis=1)).all()
        assert (bounds.upper[:, 0] ** 2 >= sq_distances.min(axis=1)).all()
        assert (
            bounds.lower.clip(0) ** 2
            <= np.take_along_axis(sq_distances, bounds.near, 1)
        ).all()
        assert (
            bounds.lower.shape[1] == num_tracked and (np.diff(bounds.lower) >= 0).all()
        )
        np.put_along_axis(sq_distances, np.hstack([bounds.code, bounds.near]), 2**62, 1)
        assert (bounds.outer.clip(0) ** 2 <= sq_distances).all()


def test_adaptive_bounds_prune_most_searches_without_changing_codes(frame):
    rng = np.random.default_rng(1)
    centres = rng.integers(-3000, 3000, (40, 4))
    vectors = centres[np.arange(2000) % 40] + rng.integers(-99, 99, (2000, 4))
    result = compress_vectors(
        frame(vectors).repartition(3), parts=2, entries=40, rounds=4
    )

    codes, errors, codebooks = reference_k_means(vectors, 2, 40, 4)
    assert values(result.rows) == list(zip(range(2000), codes, errors))
    assert result.codebooks.tolist() == codebooks
    first_stats, *_, last_stats = result.efforts
    assert first_stats.depths == {-1: 4000} and last_stats.depths.get(-1, 0) < 400
    assert last_stats.tracked < first_stats.tracked

    decoded = [
        vector for _, vector in values(result.rows.select("vec_id", result.decode()))
    ]
    assert ((vectors - decoded) ** 2).sum(axis=1).tolist() == errors


@pytest.mark.parametrize("entries", [1, 3, 256])
def test_pads_short_vectors_and_drops_vectors_with_nulls(frame, entries):
    vectors = [[-3, 1, 2], [5], [5], [], [-8, 0, 1], None, [1, None, 3]]
    extra_columns = dict.fromkeys(
        ["row", "bounds", "found", "codes", "pos", "a.b"], ["theirs"] * 7
    )
    df = frame(vectors, vec_id=[1, 1, 1, 2, None, 3, 4], **extra_columns)
    result = compress_vectors(df, parts=2, entries=entries, rounds=2)

    padded = [vector + [0] * (4 - len(vector)) for vector in vectors[:5]]
    codes, errors, codebooks = reference_k_means(padded, 2, entries, 2)
    assert values(result.rows, "codes", "error") == sorted(zip(codes, errors))
    assert result.codebooks.tolist() == codebooks
    assert result.rows.columns == ["vec_id", *extra_columns, "error"]


def test_handles_empty_input_and_rejects_oversized_components(frame):
    assert compress_vectors(frame([])).rows.isEmpty()
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(frame([[2**31]]))


def test_query_encodes_every_finite_embedding(spark, sample_dir, tmp_path):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    rows = [{**row, "label": row["label"] or None} for row in embeddings.to_pylist()]
    invalid_vectors = [None, [None] * 64, [math.nan] * 64, [-math.inf] * 64]
    invalid_rows = [
        {"vec_id": -n, "embedding": vector, "label": 1}
        for n, vector in enumerate(invalid_vectors, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        embeddings=pa.Table.from_pylist(invalid_rows + rows, embeddings.schema),
    )

    vectors = [[math.floor(1024 * x) for x in row["embedding"]] for row in rows]
    codes, errors, codebooks = reference_k_means(vectors, 4, 256, 4)
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    assert values(embedding_codes(spark, data_dir)) == [
        (row["vec_id"], bytes(code).hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
