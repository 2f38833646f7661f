"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a linear model
of fixed dimension. Each partition accumulates its own normal equations, so training uses every
labelled row and only the sum is collected to the driver. The equations are tracked per fold to
produce out-of-fold scores, which are used to fit the calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    greatest,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from fleetgauge.llm import arrays
from fleetgauge.llm.frames import store, text_bytes
from fleetgauge.llm.text_statistics import STATISTIC_NAMES, text_statistics
from fleetgauge.sources.scratch import scratch_scope

_NUM_FOLDS = 5
_ROWS_PER_PRODUCT = 2048

# For calibration, ridge scores are clipped to this range and binned to the nearest 0.001.
_BINS_PER_UNIT = 1000
_LOWEST_SCORE, _HIGHEST_SCORE = -2.0, 2.0

# Floor the standard deviation so near-constant statistics do not turn small deviations into outliers.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel over standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        num_features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(mean), num_features // 2)
        )
        return cls(mean, normal_samples / (bandwidth * stddev[:, None]))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the isotonic curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    num_features: int = 512,
    bandwidth: float = 10.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on every document whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Scores depend only on the text. `bandwidth` is the kernel bandwidth in standard deviations. Null,
    non-binary and unmatched labels are ignored, and multiple labels for one ID are averaged.
    Duplicate documents are counted each time. With no training examples, every score is 0.5.
    """
    valid_labels = labels.filter(col("quality").cast("double").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("target")
    )
    # Assign folds by text hash so that duplicates cannot leak across folds.
    document_stats = documents.select(
        "doc_id",
        pmod(xxhash64(text_bytes()), lit(_NUM_FOLDS)).alias("fold"),
        arrow_udf(_extract_statistics, "array<double>")(text_bytes()).alias(
            "statistics"
        ),
    )
    with scratch_scope(documents.sparkSession):
        examples = store(document_stats.join(targets, "doc_id"))
        feature_map = FourierFeatures.draw(
            *_compute_moments(examples), num_features, bandwidth, seed
        )
        fold_equations = _build_normal_equations(examples, feature_map)
        total = fold_equations.sum(axis=0)
        out_of_fold_weights = np.array(
            [_solve_ridge(total - held_out, l2_penalty) for held_out in fold_equations]
        )
        calibration_curve = fit_isotonic_curve(
            *_out_of_fold_histogram(examples, feature_map, out_of_fold_weights)
        )
    return QualityModel(
        feature_map, _solve_ridge(total, l2_penalty), *calibration_curve
    )


def with_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if `score >= threshold`, else 0).

    Null texts are scored as empty, and long texts are not truncated. Rows are scored independently,
    so null IDs, duplicate IDs and duplicate rows do not affect scores. Empty input produces empty
    output. Other columns are preserved, unless an added column has the same name.
    """
    scored = documents.withColumn("score", _score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows for which `with_quality` predicts 1, with their columns unchanged."""
    return documents.filter(_score(model) >= threshold)


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of positive rate on sorted scores; return knots and probabilities."""
    pools: list[tuple[float, float, float, float]] = []
    for score, num_positives, count in zip(scores, positives, counts):
        min_score = score
        while pools and pools[-1][2] * count >= num_positives * pools[-1][3]:
            min_score, _, prev_positives, prev_count = pools.pop()
            num_positives = num_positives + prev_positives
            count = count + prev_count
        pools.append((min_score, score, num_positives, count))
    pool_stats = np.array(pools or [(0.0, 0.0, 1.0, 2.0)])
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)


def _score(model: QualityModel) -> Column:
    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        statistics = text_statistics(column)
        chunks = np.array_split(statistics, len(statistics) // _ROWS_PER_PRODUCT + 1)
        return pa.array(np.concatenate([model.score(chunk) for chunk in chunks]))

    return score(text_bytes())


def _extract_statistics(column: pa.Array) -> pa.Array:
    return arrays.matrix_to_list_array(text_statistics(column))


def _compute_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    mean, stddev = examples.agg(
        array(*(zeroifnull(avg(column)) for column in columns)),
        array(*(greatest(stddev_pop(column), lit(_MIN_STDDEV)) for column in columns)),
    ).first()
    return np.array(mean), np.array(stddev)


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (folds, features, targets) in chunks of at most `_ROWS_PER_PRODUCT` examples."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_PRODUCT):
            chunk = batch[start : start + _ROWS_PER_PRODUCT]
            features = feature_map(arrays.as_matrix(chunk["statistics"]))
            yield chunk["fold"].to_numpy(), features, chunk["target"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return each fold's normal equations as the augmented Gram matrix `[X^T X | X^T y]`.

    Targets are mean-centred so that out-of-distribution texts score as average, not as low quality.
    """
    num_features = 2 * feature_map.frequencies.shape[1]
    target_mean = examples.agg(avg("target")).first()[0]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS, num_features, num_features + 1))
        for folds, features, targets in _iter_feature_batches(batches, feature_map):
            for fold in range(_NUM_FOLDS):
                fold_features = features[folds == fold]
                sums[fold] += fold_features.T @ np.column_stack(
                    [fold_features, targets[folds == fold] - target_mean]
                )
        equations = arrays.matrix_to_list_array(sums.reshape(-1, num_features + 1))
        yield pa.record_batch(
            {"equation": np.arange(len(equations)), "terms": equations}
        )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        terms = arrays.as_matrix(group["terms"].combine_chunks()).sum(
            axis=0, keepdims=True
        )
        return pa.table(
            {
                "equation": group["equation"][:1],
                "terms": arrays.matrix_to_list_array(terms),
            }
        )

    # One partial sum per core bounds the group size in `merge_partial_sums`, regardless of input size.
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    schema = "equation long, terms array<double>"
    partial_sums = examples.coalesce(num_cores).mapInArrow(aggregate_partition, schema)
    totals = (
        partial_sums.groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    equations = np.zeros((_NUM_FOLDS * num_features, num_features + 1))
    if len(totals):
        terms = arrays.as_matrix(totals["terms"].combine_chunks())
        equations[totals["equation"].to_numpy()] = terms
    return equations.reshape(_NUM_FOLDS, num_features, num_features + 1)


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _out_of_fold_histogram(
    examples: DataFrame, feature_map: FourierFeatures, out_of_fold_weights: np.ndarray
) -> list[np.ndarray]:
    """Return a histogram of out-of-fold ridge scores as bin values, positive counts and row counts."""

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for folds, features, targets in _iter_feature_batches(batches, feature_map):
            scores = (
                (features * out_of_fold_weights[folds])
                .sum(axis=1)
                .clip(_LOWEST_SCORE, _HIGHEST_SCORE)
            )
            yield pa.record_batch({"score": scores, "target": targets})

    score_bin = (F.round(col("score") * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("step")
    scored = examples.mapInArrow(score_out_of_fold, "score double, target double")
    histogram = scored.groupBy(score_bin).agg(F.sum("target"), F.count("*")).toArrow()
    return [column.to_numpy() for column in histogram.sort_by("step").columns]
