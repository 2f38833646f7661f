"""Find benchmark passages in training documents by winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of every window of
words. A window shared by a document and a benchmark item has the same minimum hash in both, so
joining on fingerprints finds every shared window. Each candidate match is then expanded to the
windows that produced its fingerprint, and those are compared word for word.

The benchmark can be any size: only a fixed-size Bloom filter is broadcast, which drops nearly all
fingerprints of clean documents before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
)

from fleetgauge.llm import arrays
from fleetgauge.llm.frames import (
    DOCUMENT_KEY,
    select_key_and_bytes,
    store,
    stored_result,
    text_bytes,
    temp_column_name,
    with_document_lookup,
)
from fleetgauge.llm.texts import ALPHANUMERIC, Words, column_blocks, text_blocks

_BLOOM_FILTER_WORDS = 1 << 20
_WINDOWS_PER_FINGERPRINT = 16


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_words`, `item_ids` and `contaminated` to every row.

    `benchmark` has `item_id` and `text`. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased. A word is a hit if it is part of a match with `window`
    consecutive words of an item, or with an entire shorter item. `hit_words` holds the zero-based
    positions of those words, and `item_ids` lists the matched items as sorted strings.

    Null text on either side has no words, and long texts are never truncated. Document ids may be
    null or duplicated; each row is evaluated on its own text. Items that share an id count once.
    An item with a null id produces hits but is not listed. Empty `documents` returns no rows, and
    an empty `benchmark` produces no hits. Existing columns are preserved unless an added column
    has the same name.
    """

    def build_fields(match: Column) -> Column:
        hit_words = coalesce(match["hit_words"], array())
        return struct(
            size(hit_words).cast("long").alias("n_hit"),
            hit_words.alias("hit_words"),
            coalesce(match["item_ids"], array()).alias("item_ids"),
            match.isNotNull().alias("contaminated"),
        )

    with_counts = documents.withColumn(
        "n_words", arrow_udf(_count_words, "long")(text_bytes())
    )
    return with_document_lookup(
        with_counts, benchmark_hits(documents, benchmark, window, gram), build_fields
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Drop the rows that `with_contamination` would flag and return the rest unchanged."""
    hits = benchmark_hits(documents, benchmark, window, gram)
    is_clean_col = temp_column_name()
    flagged = with_document_lookup(
        documents, hits, lambda match: struct(match.isNull().alias(is_clean_col))
    )
    return flagged.filter(col(is_clean_col)).drop(is_clean_col)


@stored_result
def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return `hit_words` and `item_ids` for each `DOCUMENT_KEY` with a benchmark match."""
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be at least one word")
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    width = least(arrow_udf(_count_words, "long")("text"), lit(window))
    items = items.withColumn("width", width).filter("width > 0")

    def winnow_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_widths = batch["width"].to_numpy()
            for item_width in np.unique(item_widths).tolist():
                for rows, texts in text_blocks(
                    [batch.filter(item_widths == item_width)]
                ):
                    words = Words(texts, ALPHANUMERIC)
                    yield from _winnow_fingerprints(
                        rows.select(["item_id"]), words, [item_width], gram
                    )

    def winnow_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words = Words(texts, ALPHANUMERIC)
            yield from _winnow_fingerprints(
                rows.select(DOCUMENT_KEY), words, widths, gram, bloom_filter.value
            )

    schema = "fingerprint long, width long, start long, context binary"
    item_fingerprints = store(
        items.mapInArrow(winnow_items, f"item_id string, {schema}")
    )
    widths = [
        row.width for row in item_fingerprints.select("width").distinct().collect()
    ]
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints)
    )
    doc_fingerprints = select_key_and_bytes(documents).mapInArrow(
        winnow_documents, f"doc_id long, digest long, {schema}"
    )
    candidates = doc_fingerprints.join(
        store(item_fingerprints.select("fingerprint").distinct()),
        "fingerprint",
        "left_semi",
    )

    item_windows = store(
        _expand_to_windows(item_fingerprints)
        .select("fingerprint", "phrase", "item_id")
        .distinct()
    )
    matches = _expand_to_windows(candidates).join(
        item_windows, ["fingerprint", "phrase"]
    )
    positions = sequence("start", col("start") + col("width") - 1)
    return matches.groupBy(*DOCUMENT_KEY).agg(
        sort_array(array_distinct(flatten(collect_set(positions)))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _winnow_fingerprints(
    keys: pa.RecordBatch,
    words: Words,
    widths: list[int],
    gram: int,
    bloom_filter: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Emit a row per run of windows with the same minimum hash, with their words as `context`."""
    hashes = words.hashes()
    for width in widths:
        ngram_size = min(gram, width)
        counts = np.maximum(words.counts - width + 1, 0)
        window_starts = arrays.concat_ranges(words.bounds[:-1], counts)
        offsets = arrays.sizes_to_offsets(counts)
        ngram_hashes = arrays.rolling_hashes(hashes, ngram_size)
        min_hashes = arrays.sliding_minimum(ngram_hashes, width - ngram_size + 1)[
            window_starts
        ]
        is_run_start = arrays.changes(min_hashes)
        is_run_start[offsets[:-1][counts > 0]] = is_run_start[
            ::_WINDOWS_PER_FINGERPRINT
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(min_hashes))
        fingerprints = arrays.mix64(min_hashes[run_starts] + np.uint64(width)).view(
            np.int64
        )
        if bloom_filter is not None:
            passed = np.flatnonzero(
                bloom_filter[fingerprints >> 6 & _BLOOM_FILTER_WORDS - 1]
                >> (fingerprints & 63)
                & 1
            )
            run_starts = run_starts[passed]
            run_lengths = run_lengths[passed]
            fingerprints = fingerprints[passed]

        text_indices, starts = (
            np.searchsorted(offsets, run_starts, "right") - 1,
            window_starts[run_starts],
        )
        columns = {name: keys[name].take(text_indices) for name in keys.schema.names}
        columns |= {
            "fingerprint": fingerprints,
            "width": np.full(len(text_indices), width),
        }
        columns["start"] = starts - words.bounds[text_indices]
        columns["context"] = words.phrases(starts, starts + run_lengths + width - 1)
        yield pa.record_batch(columns)


def _build_bloom_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter. Saturation only adds false positives."""
    word_index = (
        shiftright("fingerprint", 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("word")
    )
    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    nonzero_words = (
        fingerprints.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitset = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, with that window's `start` and `phrase`."""
    df = fingerprints.withColumn("context", split(col("context").cast("string"), " "))
    offsets = sequence(lit(0), size("context") - col("width").cast("int"))
    phrase = F.slice("context", col("offset") + 1, col("width").cast("int"))
    return df.withColumn("offset", explode(offsets)).withColumns(
        {"start": col("start") + col("offset"), "phrase": array_join(phrase, " ")}
    )


def _count_words(column: pa.Array) -> pa.Array:
    counts = [Words(texts, ALPHANUMERIC).counts for _, texts in column_blocks(column)]
    return pa.chunked_array(counts, pa.int64()).combine_chunks()
