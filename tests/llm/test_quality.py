from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_isotonic_curve,
    train_quality_model,
    with_quality,
)
from fleetgauge.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.corpora import (
    assert_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def example(key: int) -> tuple[int, str]:
    """Return a row with prose for even IDs and synthetic low-quality text for odd IDs."""
    text = generate_text(key, 40 + key % 90)
    low_quality_texts = [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        f"{text[:30]}\n" * 12,
    ]
    return key, low_quality_texts[key % 3] if key % 2 else text


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(240)]
    labels += [(0, 1), (1, None), (2, 7), (None, 0), (999, 1)]
    df = with_conflicting_columns(
        documents(spark, [*map(example, range(300)), (None, None)])
    )
    return train_quality_model(df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_text_statistics_match_hand_computed_values():
    values = text_statistics(pa.array([b"", b"Ab ab\nAb ab\n#1"]))
    stats = dict(zip(STATISTIC_NAMES, values[1]))
    assert np.isfinite(values).all()
    assert (stats["upper_case_share"], stats["symbol_share"]) == (2 / 14, 1 / 14)
    assert (stats["repeated_word_share"], stats["repeated_line_share"]) == (
        3 / 5,
        1 / 3,
    )


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 5))
    features = FourierFeatures.draw(np.zeros(5), np.ones(5), 20_000, 2.0, seed=0)(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_aggregated_normal_equations_match_direct_ridge_solution(model):
    texts = pa.array([example(doc_id)[1].encode() for doc_id in range(240)])
    features = model.features(text_statistics(texts))
    targets = 0.5 - np.arange(240) % 2
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(512), features.T @ targets
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_isotonic_calibration_pools_adjacent_violators():
    curve = fit_isotonic_curve(
        np.arange(4.0), np.array([0, 3, 1, 2]), np.array([2, 4, 4, 2])
    )
    assert np.interp([-1, 0.5, 1, 2, 9], *curve).tolist() == [0, 0.25, 0.5, 0.5, 1]


def test_classifies_unseen_texts(spark, model):
    df = with_conflicting_columns(
        documents(spark, list(map(example, range(1000, 1100))))
    )
    predictions = with_quality(df, model).select("doc_id", "predicted")
    assert_rows(predictions, [(doc_id, 1 - doc_id % 2) for doc_id in range(1000, 1100)])
    assert_rows(drop_low_quality(df, model), df.filter("doc_id % 2 = 0").collect())


def test_edge_case_scores_are_probabilities_that_depend_only_on_text(spark, model):
    rows = with_quality(documents(spark, make_edge_case_rows()), model).collect()
    score_by_text = {row.text or "": row.score for row in rows}
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert row.score == pytest.approx(score_by_text[row.text or ""])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_handles_empty_or_single_class_labels(spark, labels, score):
    df = documents(spark, [(1, "a b"), (2, None)])
    model = train_quality_model(df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert_rows(with_quality(df, model).select("score"), [(score,), (score,)])


def test_handles_empty_input(spark):
    df = documents(spark, [])
    model = train_quality_model(df, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
    assert with_quality(df, model).collect() == []
