"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

Totals are additive, so a corpus update only needs the affected documents: an insert adds their
counts, a delete subtracts them, and an update does both. Each batch of deltas is aggregated per
key and added to the previous totals, and the result is published under the batch ID with a single
rename. Commits are idempotent, so a retried job can safely commit the same batch again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    greatest,
    length,
    lit,
    map_from_arrays,
    regexp_count,
    zeroifnull,
)

from fleetgauge.llm import arrays
from fleetgauge.llm.frames import text_bytes
from fleetgauge.llm.texts import block_slices
from fleetgauge.llm.vocabulary import character_classes, split_words
from fleetgauge.sources.files import Files

ROLLUP_KEY = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_bytes", "n_tokens")

_TOTALS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in ROLLUP_KEY), *(f"{name} long" for name in MEASURES)]
)

_BYTES_PER_STEP = 1 << 22

# Maps a non-null binary text column to the token count of each row.
Tokenizer = Callable[[Column], Column]


def count_words(text: Column) -> Column:
    """Count tokens separated by ASCII whitespace."""
    return regexp_count(text.cast("string"), lit(r"\S+")).cast("long")


def bpe_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a byte-level BPE tokenizer from `ranks`. Each distinct word is encoded once per block."""
    char_classes = character_classes()

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_encoder = tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        for batch in batches:
            for block in block_slices(
                pc.binary_length(batch).to_numpy(), _BYTES_PER_STEP
            ):
                words, word_counts = split_words(batch[block], char_classes)
                words = pa.concat_arrays(words).dictionary_encode()
                distinct_words = (
                    word.decode(errors="replace")
                    for word in words.dictionary.to_pylist()
                )
                encoded_lengths = np.fromiter(
                    map(len, map(word_encoder.encode_ordinary, distinct_words)),
                    np.int32,
                )
                tokens_per_word = encoded_lengths[words.indices.to_numpy()]
                yield pa.array(
                    arrays.group_sums(
                        tokens_per_word, arrays.sizes_to_offsets(word_counts)
                    )
                )

    return count_tokens


def token_counts(
    documents: DataFrame, tokenizers: Mapping[str, Tokenizer]
) -> DataFrame:
    """Return `doc_id`, `ROLLUP_KEY` and `MEASURES` for each row and each version in `tokenizers`.

    The result can be committed directly as insert deltas. A null text counts as a document with
    zero tokens, and long texts are never truncated. A null source or language is a separate key.
    Rows are not deduplicated by `doc_id`, so a repeated row is counted again. Empty input gives
    empty output. Other columns are ignored.
    """
    counts = array(*(tokenizer(text_bytes()) for tokenizer in tokenizers.values()))
    counts_df = documents.select(
        "doc_id",
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(1).cast("long").alias("n_documents"),
        length(text_bytes()).cast("long").alias("n_bytes"),
        map_from_arrays(lit(list(tokenizers)), counts).alias("by_version"),
    )
    version_counts = explode("by_version").alias("tokenizer_version", "n_tokens")
    return counts_df.select("*", version_counts).select(
        "doc_id", *ROLLUP_KEY, *MEASURES
    )


def deletion_deltas(counts_df: DataFrame) -> DataFrame:
    """Negate the counts to produce deltas that subtract them from the totals."""
    return counts_df.withColumns({name: -col(name) for name in MEASURES})


def update_deltas(old_counts_df: DataFrame, new_counts_df: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new. Source, language or version may change."""
    return deletion_deltas(old_counts_df).unionByName(new_counts_df)


class TokenRollup:
    """Token totals stored under `location`, as a Parquet snapshot `batch=<id>` per committed batch.

    Batch IDs are consecutive from 0, like streaming micro-batch IDs, so `commit` can be passed to
    `foreachBatch`. Concurrent writers can therefore only race for the same ID, and the rename
    ensures that only one succeeds.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._files = Files(spark, location)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        names = self._files.names(self._location)
        batch_ids = [
            name.removeprefix("batch=") for name in names if name.startswith("batch=")
        ]
        return max(map(int, batch_ids), default=-1)

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Read `ROLLUP_KEY` and `MEASURES` as of a batch, by default the latest.

        Keys whose measures are all zero are omitted.
        """
        batch_id = self.last_batch() if batch_id is None else batch_id
        if batch_id < 0:
            return self._spark.createDataFrame([], _TOTALS_SCHEMA)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(self._folder(batch_id))

    def commit(self, deltas_df: DataFrame, batch_id: int) -> bool:
        """Apply deltas to the totals. Return True, or False if the batch was already committed.

        A batch that subtracts more than the current totals, or that skips an ID, raises
        `ValueError` and leaves the totals unchanged. Null counts are treated as zero.
        """
        last_batch_id = self.last_batch()
        if batch_id <= last_batch_id:
            return False
        if batch_id > last_batch_id + 1:
            raise ValueError(
                f"batch {last_batch_id + 1} must be committed before batch {batch_id}"
            )
        combined_df = self.totals(last_batch_id).unionByName(
            deltas_df.select(*ROLLUP_KEY, *MEASURES)
        )
        sums = (zeroifnull(F.sum(name)).alias(name) for name in MEASURES)
        totals_df = (
            combined_df.groupBy(*ROLLUP_KEY)
            .agg(*sums)
            .filter(greatest(*map(F.abs, MEASURES)) > 0)
        )

        staging_path = self._files.new_path(self._location)
        try:
            totals_df.write.parquet(staging_path)
            staged_df = self._spark.read.schema(_TOTALS_SCHEMA).parquet(staging_path)
            if invalid_row := staged_df.filter(
                "least(n_documents - 1, n_bytes, n_tokens) < 0"
            ).first():
                raise ValueError(
                    f"batch {batch_id} takes out counts that are not there: {invalid_row}"
                )
            self._files.publish(staging_path, self._folder(batch_id))
        except FileExistsError:
            if self.last_batch() < batch_id:
                raise
            return False
        finally:
            self._files.discard(staging_path)
        return True

    def _folder(self, batch_id: int) -> str:
        return f"{self._location}/batch={batch_id}"
