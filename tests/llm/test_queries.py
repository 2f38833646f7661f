"""Test the corpus queries on the sample tables against SQL, brute force or held-out labels."""

from __future__ import annotations

import struct
import zlib
from statistics import mean

import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.definitions import sql_definition
from fleetgauge.llm.license_notices import NOTICES
from fleetgauge.llm.vocabulary import read_ranks
from tests.llm import plain
from tests.llm.corpora import assert_rows
from tests.support import assert_same_rows, get_data_dir, run_sql


@pytest.fixture(scope="module")
def samples():
    return get_data_dir("sf0.01")


def rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_documents", "benchmark_contamination", "repeated_passage_removal"],
)
def test_queries_match_reference_sql(spark, samples, name):
    result = getattr(queries, name)(spark, samples)
    expected = run_sql(samples, sql_definition(name))
    assert (
        result.columns == expected.column_names
        and len(set(expected[2].to_pylist())) > 1
    )
    assert_same_rows(result, expected)


def test_repeated_byte_removal(spark, samples):
    expected = plain.repeated_bytes(rows(samples, "documents", "doc_id", "text"), 200)
    digests = [(*counts, plain.sha256(kept_bytes)) for *counts, kept_bytes in expected]
    assert_rows(queries.repeated_byte_removal(spark, samples), digests)


def test_language_model_scores(spark, samples):
    documents = sorted(rows(samples, "documents", "doc_id", "text"))
    train_texts = [text for doc_id, text in documents if assign_fold(doc_id, 10)]
    expected = plain.compute_unigram_scores(
        train_texts, [text for _, text in documents]
    )
    result = sorted(queries.language_model_scores(spark, samples).collect())
    for row, (doc_id, _), baseline in zip(result, documents, expected, strict=True):
        assert row[:2] == (doc_id, assign_fold(doc_id, 10) == 0) and row[
            2:6
        ] == pytest.approx(baseline)
    assert mean(row.bits_per_byte for row in result if row.held_out) < 3


def test_token_round_trip(spark, samples):
    encode = plain.build_reference_encoder(read_ranks())
    expected = []
    for doc_id, text in rows(samples, "documents", "doc_id", "text"):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (doc_id, len(ids), plain.sha256(packed), plain.sha256(plain.utf8(text)))
        )
    assert_rows(queries.token_round_trip(spark, samples), expected)


def test_quality_scores_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    labels = dict(rows(data_dir, "labels", "doc_id", "quality"))
    result = queries.quality_scores(spark, data_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in result)
    test_set = [
        (row, labels[row.doc_id])
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    for target_class in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row, label in test_set
                if label == target_class
            )
            > 0.95
        )
    assert mean((row.score - label) ** 2 for row, label in test_set) < 0.02


def test_license_findings(spark, samples):
    matches = plain.license_matches(
        rows(samples, "documents", "doc_id", "text"), NOTICES, 0.85
    )
    expected = [
        (doc_id, len(names), ",".join(names), max(scores, default=None))
        for doc_id, names, scores in matches
    ]
    assert len({row[2] for row in expected}) > 3
    assert_rows(queries.license_findings(spark, samples), expected)


def test_near_duplicate_embeddings(spark, samples):
    """The sample vectors have low pairwise similarity, so only a low threshold yields matches."""
    vectors = rows(samples, "embeddings", "vec_id", "embedding", "label")
    for threshold in (0.93, 0.35):
        expected = plain.cluster_embeddings(vectors, threshold)
        assert_rows(
            queries.near_duplicate_embeddings(spark, samples, threshold), expected
        )
    assert any(n_links for _, n_links, _, _ in expected)
