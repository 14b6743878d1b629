"""Tests for near-duplicate embedding detection, checked against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from rulewatch.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from tests.compare import assert_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(3)
    )


def make_clustered_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return test vectors and their ground-truth adjacency matrix.

    Includes isolated vectors, small clusters near the threshold, one large dense cluster and exact duplicates.
    """
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((400, 48))
    borderline = (
        centres[rng.integers(0, 100, 400)] + rng.standard_normal((400, 48)) * 0.23
    )
    dense_cluster = centres[-1] + rng.standard_normal((400, 48)) * rng.uniform(
        0.02, 0.3, (400, 1)
    )
    vectors = rng.permutation(
        np.vstack(
            [
                centres,
                borderline * 7,
                dense_cluster,
                dense_cluster[:5],
                dense_cluster[:5],
                centres[:9],
            ]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors, (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


@pytest.mark.parametrize("sweeps_per_pass", [5, 100])
def test_counts_each_pair_once_across_cells_and_tiles(spark, sweeps_per_pass):
    vectors, adjacency = make_clustered_vectors()
    config = SearchConfig(
        recall=1 - 1e-7, cell_vectors=80, sweeps_per_pass=sweeps_per_pass
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))), config
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert_rows(
        result_df,
        [
            (vec_id, int(adjacency[vec_id].sum()), min_id, vec_id == min_id)
            for vec_id, min_id in components.items()
        ],
    )


def test_recall_matches_calibration_with_no_false_positives(spark):
    rng = np.random.default_rng(7)
    planes = np.linalg.qr(rng.standard_normal((1000, 64, 2)))[0]
    cosines = np.repeat([0.950001, 0.949999], [800, 200])[:, None]
    vectors = np.vstack(
        [
            planes[:, :, 0],
            cosines * planes[:, :, 0] + np.sqrt(1 - cosines**2) * planes[:, :, 1],
        ]
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))),
        SearchConfig(recall=0.95, cell_vectors=100),
    )
    n_links = np.array(
        [row.n_links for row in result_df.orderBy("vec_id").collect()]
    ).reshape(2, -1)
    assert n_links.max() == 1 and not n_links[:, 800:].any()
    assert n_links[:, :800].mean() > 0.93


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        *[[1.0, float(x)] for x in ("nan", "nan", "inf", "-inf")],
    ]
    duplicate_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (22, None),
        (23, [1.0, 1.0]),
    ]
    dissimilar_rows = [(24, [-1.0, -1.0]), (25, [1.0, 1.0, 0.0])]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(
            spark,
            [
                *enumerate(invalid_vectors),
                *duplicate_rows,
                *dissimilar_rows,
                (None, [1.0, 1.0]),
            ],
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 24, 25)
    ]
    assert_rows(
        result_df,
        singletons + [(vec_id, 3, 20, vec_id == 20) for vec_id in range(20, 24)],
    )


def test_handles_empty_input(spark):
    assert_rows(find_near_duplicate_vectors(make_embeddings_df(spark, [])), [])


def test_sweep_count_grows_sublinearly_with_input_size():
    assert [SearchConfig().layout(size) for size in (0, 50_000, 10**9)] == [
        (4, 1),
        (8, 5),
        (50, 19),
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        SearchConfig(threshold=1.0)
