from __future__ import annotations

import math

import numpy as np
import pytest

from fleetgauge.llm import binary_codes, embedding_dedup
from fleetgauge.llm.embedding_dedup import BLOCK_VECTORS, embedding_groups
from fleetgauge.session import configured
from tests.llm import plain
from tests.llm.corpora import assert_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_inner_product_estimates_are_unbiased_and_match_error_bound():
    pair = np.zeros((2, 8))
    pair[0, 0], pair[1, :2] = 1, (0.93, math.sqrt(1 - 0.93**2))
    errors = []
    for seed in range(3000):
        rotated = pair @ binary_codes.random_rotation(8, seed)
        codes, corrections = binary_codes.encode(rotated[:1])
        error = (
            binary_codes.estimate_inner_products(codes, corrections, rotated[1:])[0, 0]
            - 0.93
        )
        errors.append(error / binary_codes.error_bound(corrections, 64, 0.93, 1)[0])
    assert np.mean(errors) == pytest.approx(0, abs=0.06)
    assert np.std(errors) == pytest.approx(1, abs=0.06)
    assert np.abs(errors).max() < 5


def test_false_negative_rate_at_threshold_is_within_bound():
    rng = np.random.default_rng(0)
    base, orthogonal = np.linalg.qr(rng.normal(size=(20_000, 256, 2)))[0].transpose(
        2, 0, 1
    )
    pair = base, 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    left_signs, right_signs = (
        binary_codes.unpack_signs(binary_codes.encode(side)[0]) for side in pair
    )
    agreements = (left_signs * right_signs).sum(axis=1)
    for max_miss_rate in (0.1, 0.01, 1e-6):
        assert (
            np.mean(agreements < binary_codes.least_agreement(256, 0.93, max_miss_rate))
            <= max_miss_rate
        )


def test_only_candidate_vectors_are_shuffled_to_tiles(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(600, 64))
    vectors[1] = vectors[0] + 0.1 * vectors[1]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    candidate_counts = []
    find_candidates = embedding_dedup._suspects

    def find_candidates_spy(*args):
        candidate_counts.append(find_candidates(*args).count())
        return find_candidates(*args)

    monkeypatch.setattr(embedding_dedup, "_suspects", find_candidates_spy)
    with configured(spark, {BLOCK_VECTORS.key: "100"}):
        result = embedding_groups(spark.createDataFrame(rows, SCHEMA))
    assert_rows(result.filter("n_links > 0"), [(0, 1, 0, True), (1, 1, 0, False)])
    assert candidate_counts == [2]


@pytest.mark.parametrize("block", [2048, 100, 12], ids=["one tile", "blocks", "cells"])
def test_clusters_near_threshold_match_brute_force(spark, block):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 24))[np.minimum(rng.integers(0, 60, 500), 39)]
    vectors = (centroids + 0.27 * rng.normal(size=centroids.shape)).tolist()
    vectors += vectors[:1] * 30 + vectors[1:20]
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    expected = plain.cluster_embeddings(rows, 0.93)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 300
    with configured(spark, {BLOCK_VECTORS.key: str(block)}):
        assert_rows(embedding_groups(spark.createDataFrame(rows, SCHEMA)), expected)


def test_handles_edge_cases_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    rows += [
        (30, [1.0, 0.0], 1),
        (31, [5.0, 0.1], 1),
        (31, [5.0, 0.1], 1),
        (32, [1.0, 0.0], 2),
    ]
    rows += [
        (33, [1.0, 0.0, 0.0], 1),
        (34, [-1.0, 0.0], 1),
        (35, [2.0], 1),
        (36, [3.0], 1),
    ]
    rows += [(40, [1.0] * 300, 1), (41, [1.0] * 299 + [2.0], 1)]
    result = embedding_groups(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert_rows(result, plain.cluster_embeddings(rows, 0.93))


def test_extreme_magnitudes_do_not_overflow(spark):
    rows = [(1, [1e300, 1e300], 1), (2, [1e-300, 1.1e-300], 1)]
    assert_rows(
        embedding_groups(spark.createDataFrame(rows, SCHEMA)),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_handles_empty_input(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).collect() == []
