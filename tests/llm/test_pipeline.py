"""Test that each pipeline stage removes the test data it targets and leaves the rest unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(900, 14)
PASSAGE = generate_text(901, 60)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 70 + 2 * doc_id)) for doc_id in range(60)]
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = [
    (100 + doc_id, text.replace(" ", "### ")) for doc_id, text in CLEAN_DOCS[:30]
]
FIRST_PASSAGE_DOC = (200, f"{generate_text(200, 70)} {PASSAGE}")
REPEATED_PASSAGE_DOC = (201, f"{PASSAGE} {generate_text(201, 70)}")
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, replace_random_words(CLEAN_DOCS[50][1], 0, 1)),
    CLEAN_DOCS[1],
]
CONTAMINATED_DOC = (400, f"{generate_text(400, 90)} {ITEM}")


def corpus(spark, rows):
    metadata_columns = {"lang": lit(None).cast("string"), "source": lit("web")}
    return documents(spark, rows).withColumns(
        metadata_columns | {"n_chars": length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:20]
    ]
    tables = {
        "documents": corpus(
            spark,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                FIRST_PASSAGE_DOC,
                REPEATED_PASSAGE_DOC,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
            ],
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": documents(spark, [(1, ITEM)], "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_only_clean_text_reaches_the_tokenizer(spark, data_dir):
    expected_docs = [*CLEAN_DOCS, FIRST_PASSAGE_DOC, (201, generate_text(201, 70))]
    result = corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256")
    assert_rows(
        result,
        [(doc_id, plain.sha256(text.encode())) for doc_id, text in expected_docs],
    )


def test_passage_removal_updates_n_chars(spark, data_dir):
    df = corpus(spark, [FIRST_PASSAGE_DOC, REPEATED_PASSAGE_DOC])
    result = corpus_pipeline.remove_repeated_passages(spark, df, data_dir)
    assert_rows(
        result,
        corpus(spark, [FIRST_PASSAGE_DOC, (201, generate_text(201, 70))]).collect(),
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, data_dir, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    df = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    result = stage(spark, df, data_dir)
    n_dropped = {"minhash_near_dedup": 5, "substring_dedup": 3}.get(name, 0)
    assert len(result.collect()) == len(make_edge_case_rows()) - n_dropped
    assert result.dtypes == df.dtypes or stage is corpus_pipeline.encode
    assert stage(spark, corpus(spark, []), data_dir).collect() == []
