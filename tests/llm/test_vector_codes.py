"""Tests for product quantization with distance-bound pruning against standard Lloyd's algorithm."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from tests.llm import brute_force
from tiercast.llm.vector_codes import (
    DistanceBounds,
    QuantizationSettings,
    compress_vectors,
    update_assignments,
)

CONFLICTING_COLUMNS = ("id", "parts", "entry", "tally", "Error", "_given_0", "a.b`c")


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.select("*", *(lit("given").alias(name) for name in CONFLICTING_COLUMNS))


def assert_matches_lloyd(result, vectors, settings):
    params = settings.n_parts, settings.n_entries, settings.iterations
    codes, errors, codebooks = brute_force.product_quantize(vectors, *params)
    rows = result.rows.orderBy(asc_nulls_last("vec_id")).collect()
    assert [(bytes(row.code), row.error) for row in rows] == list(zip(codes, errors))
    assert result.codebooks.entries.tolist() == codebooks.tolist()


def test_bounds_prune_most_scans_without_changing_codes(spark):
    vectors = np.random.default_rng(1).normal(size=(1_500, 6)).tolist()
    settings = QuantizationSettings(n_parts=3, n_entries=20, iterations=12)
    result = compress_vectors(
        create_embeddings_df(spark, list(enumerate(vectors))[::-1]), settings
    )
    assert_matches_lloyd(result, vectors, settings)
    assert result.rescans[0] == 4_500 and result.rescans[-1] < 4_500 / 3

    decoded = result.rows.withColumn(
        "decoded", result.codebooks.decode(col("code"))
    ).collect()
    for row in decoded:
        reconstruction_error = math.dist(row.decoded, vectors[row.vec_id])
        assert reconstruction_error == pytest.approx(
            math.sqrt(row.error) / 4096, abs=1e-3
        )


def test_ties_use_lowest_index_and_unused_centroids_are_unchanged(spark):
    vectors = (np.random.default_rng(2).integers(-2, 2, (300, 4)) / 4096).tolist()
    vectors[:100] = [vectors[0]] * 3 + vectors[3:7] + [vectors[0]] * 93
    settings = QuantizationSettings(n_parts=2, n_entries=8, iterations=4)
    result = compress_vectors(
        create_embeddings_df(spark, list(enumerate(vectors))), settings
    )
    assert_matches_lloyd(result, vectors, settings)


def test_skips_rescan_when_centroids_return_to_original_positions():
    shifted, original = [[[40], [60]]], [[[0], [100]]]
    subvectors = np.array([[[10]]])
    history = np.array([original, shifted, original])

    def make_initial_bounds():
        return DistanceBounds(*np.array([0, 10**2, 0, 90**2, 0]).reshape(5, 1, 1))

    bounds = make_initial_bounds()
    assert (
        update_assignments(subvectors, bounds, history) == 0
        and bounds.own_stamp == bounds.rival_stamp == 0
    )
    bounds = make_initial_bounds()
    assert (
        update_assignments(subvectors, bounds, np.array([original, [[[60], [40]]]]))
        == 1
        and bounds.entry == 1
    )


@pytest.mark.parametrize("n_entries", [1, 16])
def test_handles_edge_case_rows(spark, n_entries):
    valid_rows = [
        (1, [0.5, -0.3, 0.1]),
        (2, [0.0]),
        (3, [-1e-9]),
        (3, [-1e-9]),
        (4, []),
        (None, [2.0]),
    ]
    invalid_rows = [(0, None), (5, [None, 1.0]), (6, [math.nan]), (7, [-math.inf] * 9)]
    settings = QuantizationSettings(n_parts=2, n_entries=n_entries, iterations=2)
    result = compress_vectors(
        create_embeddings_df(spark, invalid_rows + valid_rows), settings
    )
    assert_matches_lloyd(
        result, [(vector + [0] * 4)[:4] for _, vector in valid_rows], settings
    )
    assert {(row.id, row.parts, row["a.b`c"]) for row in result.rows.collect()} == {
        ("given",) * 3
    }


def test_handles_input_with_no_valid_vectors(spark):
    result = compress_vectors(create_embeddings_df(spark, [(1, None)]))
    assert result.rows.collect() == [] and result.codebooks.entries.size == 0


def test_rejects_components_whose_errors_could_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(create_embeddings_df(spark, [(1, [-1e12])]))
