"""Deduplicate passages across documents, using fixed-size blocks as anchors.

A *block* is half a window of words. Every window contains one of its document's non-overlapping
blocks, so indexing only those is enough to find every duplicate window.

1. Index and probe. Look up every rolling block of every document among the indexed blocks of
   earlier documents. Both sides are shuffled to the index buckets as packed fingerprints.
2. Extend. A block can occur in millions of documents, so hits are never joined pairwise. Expand
   both sides to the windows around the block, and match each window to its earliest source.
3. Merge windows that are consecutive in both documents into one maximal repeat, and verify it
   against its source word by word before removing anything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode,
    expr,
    flatten,
    inline,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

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
from fleetgauge.llm.texts import (
    EXACT,
    Texts,
    Words,
    binary_column,
    group_slices,
    text_blocks,
)
from fleetgauge.session import get_shuffle_task_count

# A task keeps the blocks for about this much text in memory, at 13 bytes per block.
_TEXT_BYTES_PER_BUCKET = 1 << 28

# A block that occurs more often than this in one batch is sent to its bucket only once.
_HOT_BLOCK_THRESHOLD = 16

# A source document whose passages total more words than this is processed in several parts.
_MAX_PASSAGE_WORDS = 1 << 20

_INDEXED, _PROBE, _PRESUMED_HIT = 0, 1, 2
_SOURCE = ["source_id", "source_digest"]
_PLACE = ["source_start", "length"]
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_REPEAT_TYPE = pa.struct(
    dict.fromkeys(("start", "length", "source_id", "source_start"), pa.int64())
)
_REMOVAL_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(_REPEAT_TYPE),
        "kept_text": pa.binary(),
    }
)


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Add `n_words`, `n_removed`, `repeats` and `kept_text` to every row.

    Words are split on ASCII whitespace. A word is removed if it is part of `window` consecutive
    words that also occur in a document with a smaller id. `repeats` gives each removed passage's
    word offset and first occurrence. `kept_text` preserves the spacing of the remaining words,
    and equals the original text if nothing was removed.

    A null text has no words and stays null; long texts are never truncated. Rows that share an
    id, including duplicate rows, are not deduplicated against each other. Rows with a null id
    are left unchanged and never used as a source. Empty input yields empty output. Other columns
    are preserved, unless an added column has the same name.
    """
    passages = _find_source_passages(documents, window)
    cleaned = with_document_lookup(
        documents, passages, lambda lookup: _build_removal_column(lookup, window)
    )
    return cleaned.withColumn("kept_text", _coalesce_with_original(col("kept_text")))


def drop_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_passages`, dropping fully duplicated rows."""
    passages = _find_source_passages(documents, window)
    temp_name = temp_column_name()
    cleaned = with_document_lookup(
        documents,
        passages,
        lambda lookup: struct(_build_removal_column(lookup, window).alias(temp_name)),
    )
    removal = col(temp_name)
    is_fully_removed = (removal["n_removed"] > 0) & (
        removal["n_removed"] == removal["n_words"]
    )
    # A filter would be pushed below the projection, evaluating the UDF twice for every text.
    remaining_text = when(
        ~is_fully_removed, array(_coalesce_with_original(removal["kept_text"]))
    )
    return cleaned.withColumn("text", explode(remaining_text)).drop(temp_name)


def _build_removal_column(lookup: Column, window: int) -> Column:
    @arrow_udf(from_arrow_type(_REMOVAL_TYPE))
    def remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = zip(texts, passages)
        return pa.array(
            [
                _remove_matching_runs(text.as_py(), candidates.as_py() or [], window)
                for text, candidates in rows
            ],
            _REMOVAL_TYPE,
        )

    return remove_passages(text_bytes(), lookup["passages"])


def _coalesce_with_original(kept_text: Column) -> Column:
    """Fall back to the original text, since the UDF returns null for unchanged texts."""
    return coalesce(kept_text.cast("string"), "text")


@stored_result
def _find_source_passages(documents: DataFrame, window: int) -> DataFrame:
    """Return candidate passages from earlier documents, with their offsets, per `DOCUMENT_KEY`."""
    if window < 1:
        raise ValueError("window must be at least one word")
    block_size = (window + 1) // 2
    texts = select_key_and_bytes(documents).where("doc_id IS NOT NULL")
    hits = store(_probe_blocks(texts.drop("digest"), block_size))
    windows = texts.join(hits, "doc_id").mapInArrow(
        lambda batches: _windows_around_hits(batches, block_size, window),
        "doc_id long, digest long, start long, fingerprint long",
    )
    matched = store(_match_earliest_sources(store(windows)))
    repeats = store(
        _drop_covered_repeats(_merge_consecutive_windows(matched, window), window)
    )
    passage = struct("start", "source_id", "source_start", "words")
    passages = repeats.join(
        store(_extract_passage_words(texts, repeats)), _SOURCE + _PLACE
    )
    return passages.groupBy(*DOCUMENT_KEY).agg(
        array_sort(collect_set(passage)).alias("passages")
    )


def _probe_blocks(texts: DataFrame, block_size: int) -> DataFrame:
    """Return fingerprints (`marks`) of the blocks each `doc_id` may share with other documents."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_tasks = get_shuffle_task_count(texts.sparkSession)
    num_buckets = max(4 * num_tasks, total_bytes // _TEXT_BYTES_PER_BUCKET)
    packed_blocks = texts.mapInArrow(
        lambda batches: _emit_blocks_and_probes(batches, block_size, num_buckets),
        "bucket long, role long, doc_ids binary, marks binary",
    )
    partitioned = packed_blocks.repartition(num_tasks, "bucket").sortWithinPartitions(
        "bucket", "role"
    )
    hits = partitioned.mapInArrow(_probe_bucket_index, "doc_id long, marks array<int>")
    fingerprints = array_distinct(flatten(collect_set("marks")))
    return hits.groupBy("doc_id").agg(fingerprints.alias("marks"))


def _emit_blocks_and_probes(
    batches: Iterator[pa.RecordBatch], block_size: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shingles = [
            Words(texts, EXACT).shingles(block_size)
            for _, texts in text_blocks([batch])
        ]
        hashes, counts = map(np.concatenate, zip(*shingles))
        ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        aligned = arrays.concat_ranges(0, counts) % block_size == 0
        yield from _bucket_blocks(_INDEXED, hashes[aligned], ids[aligned], num_buckets)
        yield from _bucket_blocks(_PROBE, hashes, ids, num_buckets)


def _bucket_blocks(
    role: int, hashes: np.ndarray, ids: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack blocks by bucket, avoiding skew from hot blocks.

    For a hot block, only the earliest indexed occurrence or the latest probe is sent to the index.
    The rest are presumed hits without a lookup, which adds extension work but misses no matches.
    """
    sorted_hashes = np.sort(hashes)
    hot_hashes = np.unique(
        sorted_hashes[_HOT_BLOCK_THRESHOLD:][
            sorted_hashes[_HOT_BLOCK_THRESHOLD:]
            == sorted_hashes[:-_HOT_BLOCK_THRESHOLD]
        ]
    )
    hot_rows, hot_groups = arrays.find_sorted(hot_hashes, hashes)
    order = np.lexsort(
        (ids[hot_rows] if role == _INDEXED else ~ids[hot_rows], hot_groups)
    )
    presumed_hits = np.sort(hot_rows[order][~arrays.changes(hot_groups[order])])
    id_hashes = arrays.mix64(ids[presumed_hits].view(np.uint64))
    yield _pack_buckets(
        _PRESUMED_HIT,
        id_hashes % num_buckets,
        hashes[presumed_hits],
        ids[presumed_hits],
    )
    hashes = np.delete(hashes, presumed_hits)
    ids = np.delete(ids, presumed_hits)
    yield _pack_buckets(role, (hashes >> 32) * num_buckets >> 32, hashes, ids)


def _pack_buckets(
    role: int, bucket_ids: np.ndarray, hashes: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Pack one row per bucket. `marks` holds the low 32 hash bits, which bucketing does not use."""
    keys = np.sort(bucket_ids.view(np.int64) << 32 | np.arange(len(bucket_ids)))
    order, bucket_ids = keys & 0xFFFFFFFF, keys >> 32
    group_starts = np.flatnonzero(arrays.changes(bucket_ids))
    bounds = np.append(group_starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[group_starts],
            "role": np.full(len(group_starts), role),
            "doc_ids": binary_column(ids[order].tobytes(), 8 * bounds),
            "marks": binary_column(
                hashes.astype(np.int32)[order].tobytes(), 4 * bounds
            ),
        }
    )


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        group_keys = batch["bucket"].to_numpy() << 2 | batch["role"].to_numpy()
        for rows in group_slices(group_keys, np.ones(len(group_keys), np.int64), 1):
            ids = np.frombuffer(Texts.of(batch["doc_ids"][rows]).raw, np.int64)
            fingerprints = np.frombuffer(Texts.of(batch["marks"][rows]).raw, np.int32)
            yield *divmod(group_keys[rows.start], 4), ids, fingerprints


def _probe_bucket_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the index for one bucket at a time and stream its probes against it."""
    for _, chunks in groupby(_unpack_buckets(batches), key=lambda chunk: chunk[0]):
        source_ids = np.empty(0, np.int64)
        index = np.empty(0, np.int32)
        was_hit = np.empty(0, bool)
        for role, group in groupby(chunks, key=lambda chunk: chunk[1]):
            if role == _INDEXED:
                source_ids, index = map(
                    np.concatenate, zip(*(chunk[2:] for chunk in group))
                )
                order = np.lexsort((source_ids, index))
                source_ids = source_ids[order]
                index = index[order]
                was_hit = np.zeros(len(order), bool)
                continue
            for _, _, ids, fingerprints in group:
                if role == _PROBE:
                    matched, earliest = arrays.find_sorted(index, fingerprints)
                    is_later = source_ids[earliest] < ids[matched]
                    was_hit[earliest[is_later]] = True
                    ids = ids[matched[is_later]]
                    fingerprints = fingerprints[matched[is_later]]
                yield _group_hits_by_document(ids, fingerprints)
        hit_indices, _ = arrays.find_sorted(index[was_hit], index)
        yield _group_hits_by_document(source_ids[hit_indices], index[hit_indices])


def _group_hits_by_document(
    ids: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    """Group a document's adjacent hits into one row, as every block of a shared passage is a hit."""
    group_starts = np.flatnonzero(arrays.changes(ids))
    fingerprint_lists = arrays.to_list_array(
        fingerprints, np.diff(group_starts, append=len(ids))
    )
    return pa.record_batch({"doc_id": ids[group_starts], "marks": fingerprint_lists})


def _windows_around_hits(
    batches: Iterator[pa.RecordBatch], block_size: int, window: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        words = Words(texts, EXACT)
        block_hashes = arrays.rolling_hashes(words.hashes(), block_size)
        text_idx = arrays.group_indices(words.counts)[: len(block_hashes)]
        hit_text_idx = arrays.group_indices(rows["marks"].value_lengths().to_numpy())
        hit_keys = np.sort((hit_text_idx << 32) + rows["marks"].flatten().to_numpy())
        hits, _ = arrays.find_sorted(
            hit_keys, (text_idx << 32) + block_hashes.astype(np.int32)
        )

        span_starts = np.maximum(
            hits - (window - block_size), words.bounds[text_idx[hits]]
        )
        span_stops = np.minimum(hits, words.bounds[text_idx[hits] + 1] - window) + 1
        span_starts, span_stops = arrays.merge_spans(
            span_starts[span_starts < span_stops], span_stops[span_starts < span_stops]
        )
        starts = arrays.concat_ranges(span_starts, span_stops - span_starts)
        columns = {name: rows[name].take(text_idx[starts]) for name in DOCUMENT_KEY}
        columns["start"] = starts - words.bounds[text_idx[starts]]
        fingerprints = arrays.rolling_hashes(block_hashes, window, block_size)[starts]
        yield pa.record_batch(columns | {"fingerprint": fingerprints.view(np.int64)})


def _match_earliest_sources(windows: DataFrame) -> DataFrame:
    """Join each duplicate window to its earliest source and compute the offset between them."""
    earliest = windows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("source_id"),
        min_by("digest", "doc_id").alias("source_digest"),
        min_by("start", "doc_id").alias("source_start"),
        F.max("doc_id").alias("latest_id"),
    )
    matched = windows.join(
        store(earliest.where("source_id < latest_id")), "fingerprint"
    )
    shift = (col("source_start") - col("start")).alias("shift")
    duplicates = matched.where("source_id < doc_id")
    return duplicates.select(*DOCUMENT_KEY, *_SOURCE, shift, "start")


def _merge_consecutive_windows(matched: DataFrame, window: int) -> DataFrame:
    """Merge windows that are consecutive in both documents into one repeat (gaps and islands)."""
    partition_cols = matched.drop("start").columns
    run_id = col("start") - dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy("start")
    )
    length = F.max("start") - F.min("start") + window
    repeats = (
        matched.withColumn("run", run_id)
        .groupBy(*partition_cols, "run")
        .agg(F.min("start").alias("start"), length.alias("length"))
    )
    return repeats.withColumn("source_start", col("start") + col("shift")).drop(
        "shift", "run"
    )


def _drop_covered_repeats(repeats: DataFrame, window: int) -> DataFrame:
    """Drop repeats that are covered by others. Periodic text produces one repeat per word.

    Among repeats that start less than a window apart, the first to start and the last to end
    cover all the rest.
    """
    repeat = struct("start", *_SOURCE, *_PLACE)
    outermost = array(F.min(repeat), max_by(repeat, col("start") + col("length")))
    grouped = repeats.groupBy(*DOCUMENT_KEY, expr(f"start DIV {window}"))
    covering_repeats = grouped.agg(array_distinct(outermost).alias("needed"))
    return covering_repeats.select(*DOCUMENT_KEY, inline("needed"))


def _extract_passage_words(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Extract the `words` of each distinct source passage once, however often it is repeated."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            words = Words(block, EXACT)
            text_idx = arrays.group_indices(rows["wanted"].value_lengths().to_numpy())
            start, length = rows["wanted"].flatten().flatten()
            word_starts = words.bounds[text_idx] + start.to_numpy()
            columns = {name: rows[name].take(text_idx) for name in _SOURCE}
            columns |= {"source_start": start, "length": length}
            passages = words.phrases(word_starts, word_starts + length.to_numpy())
            yield pa.record_batch(columns | {"words": passages})

    spans = store(repeats.select(*_SOURCE, *_PLACE).distinct())
    part_counts = spans.groupBy(*_SOURCE).agg(
        ceil(F.sum("length") / _MAX_PASSAGE_WORDS).alias("parts")
    )
    spans_by_part = (
        spans.join(store(part_counts), _SOURCE)
        .groupBy(*_SOURCE, pmod(xxhash64(*_PLACE), "parts").alias("part"))
        .agg(collect_list(struct(*_PLACE)).alias("wanted"))
    )
    sources = texts.toDF(*_SOURCE, "text").join(spans_by_part, _SOURCE)
    schema = "source_id long, source_digest long, source_start long, length long, words binary"
    return sources.mapInArrow(extract_passages, schema)


def _remove_matching_runs(text: bytes, passages: list[dict], window: int) -> tuple:
    """Remove runs of at least `window` words that exactly match a source passage."""
    words, repeats = text.split(), []
    for passage in passages:
        start = passage["start"]
        source_words = passage["words"].split()
        shift = passage["source_start"] - start
        for is_match, run in groupby(
            map(bytes.__eq__, words[start : start + len(source_words)], source_words)
        ):
            length = len(list(run))
            if is_match and length >= window:
                repeats.append((start, length, passage["source_id"], start + shift))
            start += length
    if not repeats:
        return len(words), 0, [], None
    keep_mask = np.ones(len(words), bool)
    for start, length, _, _ in repeats:
        keep_mask[start : start + length] = False
    kept_text = b"".join(compress(_WORD_AND_SPACE.findall(text), keep_mask.tolist()))
    return len(words), len(words) - int(keep_mask.sum()), repeats, kept_text.rstrip()
