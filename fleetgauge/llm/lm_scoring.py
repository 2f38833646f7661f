"""Score texts with a byte-level context-tree model and a word-level unigram baseline.

Both models are unpruned count tables over the full training corpus. Scoring broadcasts the most
frequent entries, up to a fixed limit. These cover most of any text and include every hot key. The
remaining words and n-grams of each text are joined against the full tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from fleetgauge.llm import arrays
from fleetgauge.llm.context_tree import DEPTHS, ContextTree, extract_ngrams
from fleetgauge.llm.frames import select_id_and_bytes, store, stored_result, text_bytes
from fleetgauge.llm.texts import LOWER_CASE, Words, text_blocks
from fleetgauge.session import Setting

# Maximum number of entries to broadcast for scoring, applied separately to words and n-grams.
MAX_BROADCAST_ENTRIES = Setting("spark.fleetgauge.broadcastEntries", 500_000)

_MAX_BROADCAST_WORD_LENGTH = 32
_SMOOTHING = 0.1

# The flattened words or n-grams of a block of texts, and the count per text.
_Block = tuple[pa.Array, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level model and its unigram baseline, a table of words (`unit`) and counts (`uses`).

    Each text also has one end-of-text token, which is included in `tokens` and `distinct_tokens`.
    """

    tree: ContextTree
    words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    def base_score(self, frequency: Column) -> Column:
        """Return the smoothed unigram log10 probability of a token with this training frequency."""
        total = self.tokens + _SMOOTHING * (self.distinct_tokens + 1)
        return log10((frequency + _SMOOTHING) / total)


def train_language_model(documents: DataFrame, depth: int = 3) -> LanguageModel:
    """Train on the full `text` of every row, using up to `depth` bytes of context.

    A-Z are lowercased, and words are split on ASCII whitespace. Null texts are treated as empty,
    and duplicate rows are counted each time. With empty input, every byte has probability 1/256.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")

    def count_units(
        unit_type: str, tokenize: Callable[[pa.RecordBatch], list[_Block]]
    ) -> DataFrame:
        def count_per_batch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                value_counts = pc.value_counts(
                    pa.chunked_array([units for units, _ in tokenize(batch)])
                )
                yield pa.record_batch(value_counts.flatten(), ["unit", "uses"])

        partial_counts = texts.mapInArrow(
            count_per_batch, f"unit {unit_type}, uses long"
        )
        return store(partial_counts.groupBy("unit").agg(F.sum("uses").alias("uses")))

    texts = documents.select(text_bytes().alias("text"))
    words = count_units("binary", _words)
    ngrams = count_units("long", lambda batch: _extract_ngram_blocks(batch, depth))
    num_texts, (num_words, vocab_size) = (
        documents.count(),
        words.agg(F.sum("uses"), count("*")).first(),
    )
    tree = ContextTree.from_counts(ngrams, depth)
    return LanguageModel(
        tree,
        words,
        num_texts,
        (num_words or 0) + num_texts,
        vocab_size + (num_texts > 0),
    )


@stored_result
def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `score`, `bits_per_byte`, `n_tokens`, `n_known` and `base_score` per row.

    `score` is the byte-level model's log10 probability of the text and its end-of-text marker.
    `bits_per_byte` is the corresponding code length, counting the marker as one byte. The other
    three come from the baseline: token count, in-vocabulary token count, and log10 probability.

    Null texts are treated as empty, so only the marker is scored. Long texts are not truncated.
    IDs only label the rows and may be null or duplicated. Empty input produces empty output.
    Other columns are ignored.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    depth = model.tree.depth
    words = model.words.withColumn("score", model.base_score(col("uses")))
    short_words = words.filter(length("unit") <= _MAX_BROADCAST_WORD_LENGTH)
    broadcast_words = broadcast(
        _select_most_frequent(short_words).drop("uses").toArrow()
    )
    frequent_ngrams = model.tree.log10_probabilities(
        _select_most_frequent(model.tree.counts)
    )
    broadcast_ngrams = broadcast(frequent_ngrams.toArrow())

    def score_frequent_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            word_scores = _lookup_scores(_words(batch), broadcast_words.value)
            ngram_scores = _lookup_scores(
                _extract_ngram_blocks(batch, depth), broadcast_ngrams.value
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "words": word_scores, "grams": ngram_scores}
            )

    format_lookup_type = "struct<units: long, score: double, rare: array<{}>>".format
    schema = f"doc_id long, words {format_lookup_type('binary')}, grams {format_lookup_type('long')}"
    partial_scores = select_id_and_bytes(documents).mapInArrow(
        score_frequent_units, schema
    )
    partial_scores = store(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )

    rare_words = partial_scores.select("row", explode("words.rare").alias("unit"))
    word_sums = (
        rare_words.join(model.words, "unit", "left")
        .groupBy("row")
        .agg(
            F.sum(model.base_score(zeroifnull("uses"))).alias("word_score"),
            count_if(isnull("uses")).alias("unknown"),
        )
    )
    rare_ngrams = partial_scores.select("row", explode("grams.rare").alias("unit"))
    rare_ngram_scores = model.tree.log10_probabilities(
        rare_ngrams.select("unit").distinct()
    )
    ngram_sums = rare_ngrams.join(rare_ngram_scores, "unit").groupBy("row").sum("score")
    ngram_sums = ngram_sums.toDF("row", "gram_score")

    score = col("grams.score") + zeroifnull("gram_score")
    end_token_score = model.base_score(lit(model.texts))
    joined = partial_scores.join(store(word_sums), "row", "left").join(
        ngram_sums, "row", "left"
    )
    return joined.select(
        "doc_id",
        score.alias("score"),
        (-score / math.log10(2) / col("grams.units")).alias("bits_per_byte"),
        (col("words.units") + 1).alias("n_tokens"),
        (col("words.units") - zeroifnull("unknown") + int(model.texts > 0)).alias(
            "n_known"
        ),
        (col("words.score") + zeroifnull("word_score") + end_token_score).alias(
            "base_score"
        ),
    )


def _words(batch: pa.RecordBatch) -> list[_Block]:
    blocks = (Words(texts, LOWER_CASE) for _, texts in text_blocks([batch]))
    return [(words.column(), words.counts) for words in blocks]


def _extract_ngram_blocks(batch: pa.RecordBatch, depth: int) -> list[_Block]:
    blocks = (extract_ngrams(texts, depth) for _, texts in text_blocks([batch]))
    return [(pa.array(ngrams), counts) for ngrams, counts in blocks]


def _select_most_frequent(counts: DataFrame) -> DataFrame:
    """Return the rows above the lowest `uses` cutoff that satisfies the broadcast limit."""
    frequency_bucket = floor(8 * log2("uses"))
    remaining_capacity = MAX_BROADCAST_ENTRIES.of(counts.sparkSession)
    for bucket, num_rows in sorted(
        counts.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        remaining_capacity -= num_rows
        if remaining_capacity < 0:
            return counts.filter(frequency_bucket > bucket)
    return counts


def _lookup_scores(blocks: list[_Block], lookup_table: pa.Table) -> pa.StructArray:
    """Return each text's unit count, total score of matched units, and unmatched (rare) units."""
    indices = pc.index_in(
        pa.chunked_array([units for units, _ in blocks]), lookup_table["unit"]
    )
    scores = np.append(lookup_table["score"].to_numpy(), 0.0)
    results = []
    for units, counts in blocks:
        block_indices = indices[: len(units)].fill_null(-1).to_numpy()
        indices = indices[len(units) :]
        is_rare = block_indices < 0
        offsets = arrays.sizes_to_offsets(counts)
        columns = {
            "units": counts,
            "score": arrays.group_sums(scores[block_indices], offsets, np.float64),
        }
        columns["rare"] = arrays.to_list_array(
            units.filter(is_rare), arrays.group_sums(is_rare, offsets)
        )
        results.append(pa.record_batch(columns))
    return pa.concat_batches(results).to_struct_array()
