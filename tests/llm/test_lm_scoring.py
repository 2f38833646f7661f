from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.llm.lm_scoring import (
    MAX_BROADCAST_ENTRIES,
    score_texts,
    train_language_model,
)
from fleetgauge.session import configured
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("depth", "broadcast"), [(2, 500_000), (3, 20), (4, 0)])
def test_scores_match_reference_context_tree_at_any_broadcast_limit(
    spark, depth, broadcast
):
    train_texts = [generate_text(0, 25), "Abab abab ABAB", "Abab abab ABAB", "", None]
    texts = [*train_texts, generate_text(1, 12), "zq \U0001f600", "x" * 40]
    model = train_language_model(documents(spark, list(enumerate(train_texts))), depth)
    with configured(spark, {MAX_BROADCAST_ENTRIES.key: str(broadcast)}):
        rows = sorted(
            score_texts(documents(spark, list(enumerate(texts))), model).collect()
        )

    expected = plain.compute_context_tree_scores(train_texts, texts, depth)
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)
    for row, text, baseline in zip(
        rows, texts, plain.compute_unigram_scores(train_texts, texts)
    ):
        assert (
            row.n_tokens,
            row.n_known,
            model.tokens,
            row.base_score,
        ) == pytest.approx(baseline)
        bits = -row.score * math.log2(10)
        assert row.bits_per_byte == pytest.approx(bits / (len(plain.utf8(text)) + 1))


def test_next_byte_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark):
    model = train_language_model(documents(spark, [(1, generate_text(0, 400))]))
    contexts = [
        int.from_bytes(context, "little") for context in (b"tio", b"#ka", b"###")
    ]
    ngrams = [(byte << 24 | context,) for context in contexts for byte in range(256)]
    scores = model.tree.log10_probabilities(spark.createDataFrame(ngrams, "unit long"))
    sums = scores.groupBy(col("unit") % 2**24).agg(F.sum(F.pow(10, "score"))).collect()
    assert [total for _, total in sums] == pytest.approx([1, 1, 1])


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    df = with_conflicting_columns(documents(spark, rows))
    texts = [text for _, text in rows]
    result = score_texts(df, train_language_model(df)).collect()
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 4))
        for row in result
    ]
    expected = [
        (doc_id, n_tokens, n_known, round(score, 4))
        for (doc_id, _), (n_tokens, n_known, _, score) in zip(
            rows, plain.compute_unigram_scores(texts, texts)
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(-math.inf < row.score < 0 for row in result)


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(documents(spark, []))
    row = score_texts(documents(spark, [(1, "two words")]), model).first()
    assert (row.bits_per_byte, row.n_tokens, row.n_known) == (pytest.approx(8), 3, 0)
    assert score_texts(documents(spark, []), model).collect() == []
