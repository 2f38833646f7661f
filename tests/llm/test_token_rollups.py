from __future__ import annotations

import pytest

from fleetgauge.llm.token_rollups import (
    TokenRollup,
    bpe_tokenizer,
    count_words,
    deletion_deltas,
    update_deltas,
    token_counts,
)
from fleetgauge.llm.vocabulary import read_ranks
from tests.llm.corpora import assert_rows, with_conflicting_columns

WORD_COUNTERS = {"words": count_words}


def counts(spark, *rows, tokenizers=WORD_COUNTERS):
    df = spark.createDataFrame(
        list(rows), "doc_id long, text string, source string, lang string"
    )
    return token_counts(with_conflicting_columns(df), tokenizers)


def test_counts_tokens_per_tokenizer_version(spark):
    tokenizers = {"words": count_words, "bpe": bpe_tokenizer(read_ranks())}
    result = counts(spark, (1, "Hello, world!", "web", "en"), tokenizers=tokenizers)
    assert_rows(
        result, [(1, "web", "en", "words", 1, 13, 2), (1, "web", "en", "bpe", 1, 13, 4)]
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    first = (1, "a b", "web", "en")
    second = (2, "c", "web", "en")
    third = (3, "d", "books", "de")
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(counts(spark, first, second, third), 0)
    rollup.commit(
        update_deltas(counts(spark, second), counts(spark, (2, "c é e", "web", "fr"))),
        1,
    )
    rollup.commit(deletion_deltas(counts(spark, third)), 2)
    assert_rows(
        rollup.totals(),
        [("web", "en", "words", 1, 3, 2), ("web", "fr", "words", 1, 6, 3)],
    )
    assert_rows(
        rollup.totals(0),
        [("web", "en", "words", 2, 4, 3), ("books", "de", "words", 1, 1, 1)],
    )


def test_commit_is_idempotent_per_batch(spark, tmp_path):
    deltas = counts(spark, (1, "a b", "web", "en"))
    commit_results = [
        TokenRollup(spark, str(tmp_path)).commit(deltas, batch_id)
        for batch_id in (0, 0, 1, 0, 1)
    ]
    assert commit_results == [True, False, True, False, False]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/batch=1"), [("web", "en", "words", 2, 6, 4)]
    )


def test_conflicting_concurrent_commit_is_a_no_op(spark, tmp_path, monkeypatch):
    TokenRollup(spark, str(tmp_path)).commit(counts(spark, (1, "a", "web", "en")), 0)
    stale_writer = TokenRollup(spark, str(tmp_path))
    monkeypatch.setattr(stale_writer, "last_batch", iter([-1, 0]).__next__)
    assert not stale_writer.commit(counts(spark, (2, "b c", "web", "en")), 0)
    assert_rows(stale_writer.totals(0), [("web", "en", "words", 1, 1, 1)])


def test_rejected_batch_leaves_no_files(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    deltas = counts(spark, (1, "a", "web", "en"))
    with pytest.raises(ValueError, match="not there"):
        rollup.commit(deletion_deltas(deltas), 0)
    with pytest.raises(ValueError, match="before batch 1"):
        rollup.commit(deltas, 1)
    assert list(tmp_path.iterdir()) == []


def test_commit_works_as_foreach_batch_sink(spark, tmp_path):
    deltas = counts(spark, (1, "a", "web", "en"))
    rollup = TokenRollup(spark, f"{tmp_path}/totals")
    for _ in range(2):
        deltas.write.parquet(f"{tmp_path}/changes", mode="append")
        stream = (
            spark.readStream.schema(deltas.schema)
            .parquet(f"{tmp_path}/changes")
            .writeStream
        )
        writer = stream.foreachBatch(rollup.commit).trigger(availableNow=True)
        writer.start(checkpointLocation=f"{tmp_path}/state").awaitTermination()
    assert_rows(rollup.totals(), [("web", "en", "words", 2, 2, 2)])


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit(counts(spark), 0) and rollup.totals().collect() == []
    long_doc = (2, "ab " * 200_000, "web", None)
    rollup.commit(
        counts(
            spark, (None, None, None, None), (1, "", None, None), long_doc, long_doc
        ),
        1,
    )
    expected = [
        (None, None, "words", 2, 0, 0),
        ("web", None, "words", 2, 1_200_000, 400_000),
    ]
    assert_rows(rollup.totals(), expected)
