"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory that also contains
`labels` and `benchmark`. All stages but the last preserve the input columns. Null text is treated
as empty, text is never truncated, and empty input produces empty output. See the operator
docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fleetgauge.llm.bpe import with_round_trip
from fleetgauge.llm.decontamination import drop_contaminated
from fleetgauge.llm.frames import stored_result, temp_column_name
from fleetgauge.llm.minhash_dedup import drop_near_duplicates
from fleetgauge.llm.quality import drop_low_quality
from fleetgauge.llm.queries import quality_model, read_corpus_table, round_trip_digests
from fleetgauge.llm.substring_dedup import drop_repeated_passages
from fleetgauge.llm.vocabulary import read_ranks


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least 0.7 with a classifier trained on the labelled subset."""
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster at 80% five-word shingle similarity."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and update `n_chars`.

    A document is dropped only if all of its words are removed.
    """
    original_length_col = temp_column_name()
    length = F.length("text")
    cleaned_df = drop_repeated_passages(docs.withColumn(original_length_col, length))
    if "n_chars" in docs.columns:
        n_chars = when(length < col(original_length_col), length).otherwise(
            col("n_chars")
        )
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    return cleaned_df.drop(original_length_col)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram or an entire item with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with digests of the ids and the decoded bytes."""
    encoded_df = with_round_trip(docs.select("doc_id", "text"), read_ranks())
    return encoded_df.select("doc_id", "n_tokens", *round_trip_digests(), "packed_ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each stage reads the previous stage's Parquet output."""
    return _run_stages(read_corpus_table(spark, sf_dir), STAGES, sf_dir)


@stored_result
def _run_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Run `stages` and materialize the final output, then delete its intermediate input."""
    *upstream, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _run_stages(docs, upstream, sf_dir) if upstream else docs,
        sf_dir,
    )
