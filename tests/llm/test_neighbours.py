"""Test collision-counting nearest-neighbour search against exhaustive search."""

import numpy as np
import pytest

from tiercast.llm.neighbours import CollisionIndex, SearchSettings, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, length string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "given") for row in rows], SCHEMA)


def make_vector_datasets():
    rng = np.random.default_rng(0)
    gaussian = rng.standard_normal((3_000, 32))
    return {
        "isotropic": gaussian,
        "mixed_norms": gaussian * rng.lognormal(0, 1, (3_000, 1)),
        "clustered": gaussian[rng.integers(0, 12, 3_000)] + 0.05 * gaussian,
    }


@pytest.mark.parametrize("shape", make_vector_datasets())
def test_meets_recall_target_with_exact_scores(spark, shape):
    matrix = make_vector_datasets()[shape]
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    settings = SearchSettings(k=10, vectors_per_block=2_000, queries_per_block=40)
    actual = nearest_neighbours(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, settings
    ).collect()

    inner_products = matrix @ matrix.T
    np.fill_diagonal(inner_products, -np.inf)
    expected = {
        (q, v) for q in range(0, 3_000, 50) for v in np.argsort(-inner_products[q])[:10]
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.95 * len(
        expected
    )
    assert [row.score for row in actual] == pytest.approx(
        [inner_products[r.query_id, r.vec_id] for r in actual]
    )


def test_most_vectors_are_below_collision_threshold():
    matrix = np.random.default_rng(0).standard_normal((10_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = CollisionIndex(matrix, SearchSettings())
    queries = matrix[:20]
    radii = np.sqrt(2 - 2 * np.sort(queries @ matrix.T)[:, -21])
    collision_counts = np.array(
        [*index._collisions(index.directions[:, :-1] @ queries.T, radii)]
    )
    assert np.mean(collision_counts >= index.threshold) < 0.15


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1e300, 0.0]),
    ]
    rows += [(4, [9.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = table(spark, rows)
    actual = nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id > 3"), vectors_df
    ).collect()
    assert sorted(actual) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1e300)]


def test_breaks_ties_by_lowest_id_among_many_identical_vectors(spark):
    vectors_df = table(spark, [(k, [0.1, 0.7, -0.3]) for k in range(900)])
    settings = SearchSettings(k=3, vectors_per_block=200)
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, settings
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 2, 3]


def test_empty_input_returns_no_rows(spark):
    assert nearest_neighbours(table(spark, []), table(spark, [])).collect() == []
