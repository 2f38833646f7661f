"""Queries that run each operator on a data directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from fleetgauge.llm.bpe import with_round_trip
from fleetgauge.llm.decontamination import with_contamination
from fleetgauge.llm.embedding_dedup import CosineSearchConfig, embedding_groups
from fleetgauge.llm.licenses import with_licenses
from fleetgauge.llm.lm_scoring import score_texts, train_language_model
from fleetgauge.llm.minhash_dedup import MinHashConfig, near_duplicate_groups
from fleetgauge.llm.quality import QualityModel, train_quality_model, with_quality
from fleetgauge.llm.substring_dedup import remove_repeated_passages
from fleetgauge.llm.suffix_dedup import remove_repeated_bytes
from fleetgauge.llm.vocabulary import read_ranks
from fleetgauge.sources.scratch import report
from fleetgauge.sources.tables import spread


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from the data directory without enforcing a schema."""
    return spark.read.parquet(_location(data_dir, name))


def repeated_byte_removal(
    spark: SparkSession, data_dir: str, min_length: int = 200
) -> DataFrame:
    """Remove duplicate substrings of at least `min_length` bytes and report per-document counts."""
    cleaned = remove_repeated_bytes(_read_documents(spark, data_dir), min_length)
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by two-word shingles and flag the representatives."""
    config = MinHashConfig(shingle_words=2, threshold=threshold)
    return near_duplicate_groups(_read_documents(spark, data_dir), config)


@report
def language_model_scores(
    spark: SparkSession, data_dir: str, depth: int = 3
) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out 10%."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=10, fold=0)
    model = train_language_model(documents.filter(~held_out), depth)
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_contamination(
        _read_documents(spark, data_dir), benchmark, window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded = with_round_trip(
        _read_documents(spark, data_dir), read_ranks(folder=tokenizer_dir)
    )
    return encoded.select("doc_id", "n_tokens", *round_trip_digests())


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    documents = _read_documents(spark, data_dir)
    scored = with_quality(documents, quality_model(documents, data_dir), threshold)
    return scored.select(
        "doc_id", _is_held_out_label().alias("held_out"), "score", "predicted"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the best match's containment score."""
    return with_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        array_max("license_matches.containment").alias("containment"),
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's same-label matches, cluster and cluster representative flag."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_groups(embeddings, CosineSearchConfig(threshold))


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove `window`-word passages seen in earlier documents and report per-document counts."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir), window)
    text = coalesce("kept_text", lit(""))
    single_spaced = trim(regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the `labels` table, holding out 25% for evaluation."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents.filter(~_is_held_out_label()), labels)


def round_trip_digests() -> list[Column]:
    """Return SHA-256 digests of the two large columns that `with_round_trip` adds."""
    return [
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return spread(documents, _location(data_dir, "documents"))


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(True))


def _is_held_out_label() -> Column:
    return _is_held_out(folds=4, fold=2)
