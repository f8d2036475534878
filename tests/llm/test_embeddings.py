import numpy as np
import pytest

from cohortmap.frames import create_small_dataframe
from cohortmap.llm import binary_codes, jobs
from cohortmap.llm.embeddings import assign_cells, find_near_duplicate_vectors
from tests.llm.corpus import find_connected_components, with_colliding_columns
from tests.support.compare import rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = binary_codes.l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.98])
def test_inner_product_estimates_are_unbiased_and_within_error_bounds(cosine):
    basis_vector = np.eye(1, 32)
    pair = np.r_[
        basis_vector,
        generate_vectors_at_cosine(basis_vector, cosine, np.random.default_rng(0)),
    ]
    errors, bounds = [], []
    for seed in range(1_500):
        codes = binary_codes.encode(
            pair @ binary_codes.random_rotation_matrix(32, seed), seed
        )
        errors.append(binary_codes.estimate_inner_products(codes, codes)[0, 1] - cosine)
        bounds.append(binary_codes.error_bound(codes, codes, cosine, 4)[0])
    assert abs(np.mean(errors)) < 4 * np.std(errors) / np.sqrt(len(errors))
    assert (np.abs(errors) <= bounds).all() and np.mean(bounds) < 6 * np.std(errors)


@pytest.mark.parametrize("cell_count", [10, 1_000, 20_000])
def test_pairs_at_similarity_threshold_share_a_cell(cell_count):
    rng = np.random.default_rng(1)
    vectors = binary_codes.l2_normalize(rng.normal(size=(3_000, 64)))
    neighbors = generate_vectors_at_cosine(vectors, 0.98, rng)
    vector_cells, neighbor_cells = (
        assign_cells(batch, cell_count, 0.98, 0).to_pylist()
        for batch in (vectors, neighbors)
    )
    assert (
        np.mean(
            [
                bool(set(left) & set(right))
                for left, right in zip(vector_cells, neighbor_cells)
            ]
        )
        >= 0.999
    )
    assert np.mean(list(map(len, vector_cells))) < np.sqrt(cell_count)


@pytest.mark.parametrize(
    "threshold, cell_size, block_size",
    [(0.98, 512, 2048), (0.98, 30, 40), (0.9, 100, 2048)],
)
def test_link_counts_and_components_match_brute_force(
    spark, without_broadcast, threshold, cell_size, block_size
):
    rng = np.random.default_rng(2)
    centroids = binary_codes.l2_normalize(rng.normal(size=(300, 24)))
    cluster_ids = np.r_[rng.integers(300, size=700), np.zeros(400, int)]
    vectors = generate_vectors_at_cosine(
        centroids[cluster_ids], np.sqrt(threshold), rng
    ) * rng.uniform(0.1, 9, (1_100, 1))
    vectors = np.r_[vectors, vectors[[3] * 50 + [800] * 3]]
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])

    normalized = binary_codes.l2_normalize(vectors)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    input_df = create_small_dataframe(
        spark,
        list(zip(range(len(normalized)), vectors.tolist(), labels.tolist())),
        VECTOR_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(input_df, threshold, cell_size, block_size)
    assert rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n]) for n in range(len(normalized))
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    invalid_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (33, [1e-310, 2e-310], 1),
    ]
    unmatched_rows = [
        (40, [1.0, 2.0, 0.0], 1),
        (41, [1.0, 2.0], 2),
        (42, [-1.0, -2.0], 1),
        (43, [-3.0], 1),
    ]
    input_df = create_small_dataframe(
        spark,
        [
            *invalid_rows,
            *duplicate_rows,
            *unmatched_rows,
            (50, [2.0], 1),
            (51, [5.0], 1),
        ],
        VECTOR_SCHEMA,
    )
    expected = [
        (None, 3, 30),
        *((row[0], 0, row[0]) for row in invalid_rows),
        (30, 3, 30),
        (30, 3, 30),
        (33, 3, 30),
    ]
    expected += [
        *((row[0], 0, row[0]) for row in unmatched_rows),
        (50, 1, 50),
        (51, 1, 50),
    ]
    assert (
        rows(find_near_duplicate_vectors(with_colliding_columns(input_df))) == expected
    )


def test_job_keeps_dissimilar_vectors(spark, tiny):
    result_df = jobs.embedding_dedup(spark, tiny)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert (
        result_df.filter("kept AND n_links = 0").count()
        == spark.read.parquet(f"{tiny}/embeddings.parquet").count()
    )
