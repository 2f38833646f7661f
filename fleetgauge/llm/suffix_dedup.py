"""Remove all occurrences of long byte substrings that appear more than once in the corpus.

A suffix array of the whole corpus does not fit on one machine, so it is sharded by content. A
*window* is `min_length` bytes, and its *anchor* is its minimizer: the smallest hash of its byte
n-grams. Equal windows have equal anchors. A *segment* is a run of consecutive windows that share
an anchor.

1. Count anchors. A window whose anchor occurs only once cannot be a duplicate.
2. Extract the remaining segments, and aggregate identical ones into one row with a count.
3. Split hot anchors (too much distinct text for one shard) by re-anchoring on longer n-grams.
4. Find duplicate windows with each shard's suffix array and Burrows-Wheeler transform (`bwt`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    length,
    struct,
    xxhash64,
)

from fleetgauge.llm import arrays, bwt
from fleetgauge.llm.frames import (
    DOCUMENT_KEY,
    select_key_and_bytes,
    store,
    stored_result,
    text_bytes,
    with_document_lookup,
)
from fleetgauge.llm.texts import (
    Texts,
    binary_column,
    group_slices,
    text_blocks,
    rebatch_by_key,
)
from fleetgauge.session import Setting, get_shuffle_task_count

# Maximum bytes of distinct segments that one anchor may contribute to a shard.
ANCHOR_BYTES = Setting("spark.fleetgauge.anchorBytes", 1 << 20)

_MAX_WINDOW_BYTES = 2_000
_WINDOWS_PER_SEGMENT = 512
_SHARD_BYTES = 1 << 17
_HASH_BLOCK_BYTES = 1 << 15
_SEGMENT_SCHEMA = "doc_id long, digest long, start long, anchor long, text binary"
_REMOVAL_SCHEMA = (
    "n_bytes long, n_removed long, n_spans long, "
    "removed_spans array<struct<start: long, stop: long>>, kept_bytes binary"
)


def remove_repeated_bytes(documents: DataFrame, min_length: int = 200) -> DataFrame:
    """Add `n_bytes`, `n_removed`, `n_spans`, `removed_spans` and `kept_bytes` to every row.

    A byte is removed if it is part of `min_length` consecutive UTF-8 bytes that also occur at
    another position, in any text. All occurrences are removed, and `kept_bytes` may not be valid
    UTF-8. The spans are the maximal removed runs, as half-open byte offsets.

    A null text is treated as empty, and long texts are never truncated. Ids only label the rows:
    they may be null or duplicated, and a duplicate row counts as another occurrence of its text.
    Empty input yields empty output. Other columns are preserved, unless an added column has the
    same name.
    """
    remove_spans_udf = arrow_udf(_remove_spans, _REMOVAL_SCHEMA)
    spans = repeated_spans(documents, min_length)
    return with_document_lookup(
        documents, spans, lambda lookup: remove_spans_udf(text_bytes(), lookup["spans"])
    )


@stored_result
def repeated_spans(documents: DataFrame, min_length: int = 200) -> DataFrame:
    """For each `DOCUMENT_KEY` with duplicate windows, return byte `spans` covering exactly those."""
    if not 1 <= min_length <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_length must be from 1 to {_MAX_WINDOW_BYTES}")
    # The last width is the window length, at which segments sharing an anchor repeat one window.
    first_width, *larger_widths = sorted(
        {-(-min_length * percent // 100) for percent in (16, 64, 92, 100)}
    )
    segments = _find_candidate_segments(
        select_key_and_bytes(documents), min_length, first_width
    )
    segments = _split_hot_anchors(segments, min_length, larger_widths)

    distinct_segments = segments.groupBy("anchor", "content", "text").agg(
        count("*").alias("copies")
    )
    shards = distinct_segments.repartition(
        get_shuffle_task_count(documents.sparkSession), "anchor"
    )
    repeats = shards.sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _search_shards(batches, min_length),
        "anchor long, content long, first long, stop long",
    )
    span = struct(
        (col("start") + col("first")).alias("start"),
        (col("start") + col("stop")).alias("stop"),
    )
    occurrences = segments.drop("text").join(repeats, ["anchor", "content"])
    return occurrences.groupBy(*DOCUMENT_KEY).agg(collect_set(span).alias("spans"))


def _find_candidate_segments(
    texts: DataFrame, min_length: int, width: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once. Only these are shuffled as text."""

    def locate_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks = text_blocks([batch], _HASH_BLOCK_BYTES)
            yield pa.concat_batches(
                [_locate_segments(*block, min_length, width) for block in blocks]
            )

    schema = "doc_id long, digest long, start long, size long, anchor long, uses long"
    locations = store(texts.mapInArrow(locate_in_batches, schema))
    shared_anchors = (
        locations.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    candidates = (
        locations.join(store(shared_anchors.select("anchor")), "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "size", "anchor")).alias("places"))
    )
    candidate_texts = with_document_lookup(
        texts, store(candidates), lambda lookup: lookup
    ).filter("places IS NOT NULL")
    return candidate_texts.mapInArrow(_extract_segments, _SEGMENT_SCHEMA)


def _locate_segments(
    rows: pa.RecordBatch, texts: Texts, min_length: int, width: int
) -> pa.RecordBatch:
    gram_hashes = texts.gram_hashes(width)
    text_idx, starts, stops, anchors = _split_into_segments(
        texts, gram_hashes, min_length, width
    )
    # Windows can repeat within one segment only if its anchor occurs in it at least twice.
    sorted_hashes = np.sort(gram_hashes[gram_hashes <= anchors.max(initial=0)])
    anchor_counts = np.searchsorted(sorted_hashes, anchors, "right") - np.searchsorted(
        sorted_hashes, anchors
    )
    columns = {name: rows[name].take(text_idx) for name in DOCUMENT_KEY}
    columns |= {"start": starts - texts.bounds[text_idx], "size": stops - starts}
    return pa.record_batch(
        columns | {"anchor": anchors.view(np.int64), "uses": anchor_counts}
    )


def _split_into_segments(
    texts: Texts, gram_hashes: np.ndarray, min_length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, stop and anchor. Each window is in exactly one."""
    anchors = arrays.sliding_minimum(gram_hashes, min_length - width + 1)
    is_run_start = arrays.changes(anchors)
    is_run_start[texts.bounds[texts.bounds < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = texts.text_at(starts)
    stops = starts + np.diff(starts, append=len(is_run_start))
    stops = np.minimum(stops, texts.bounds[text_idx + 1] - min_length + 1)

    segment_counts = np.maximum(-((starts - stops) // _WINDOWS_PER_SEGMENT), 0)
    run_idx = arrays.group_indices(segment_counts)
    starts = starts[run_idx] + _WINDOWS_PER_SEGMENT * arrays.concat_ranges(
        0, segment_counts
    )
    stops = np.minimum(stops[run_idx], starts + _WINDOWS_PER_SEGMENT)
    return text_idx[run_idx], starts, stops + min_length - 1, anchors[starts]


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        text_idx = arrays.group_indices(rows["places"].value_lengths().to_numpy())
        start, size, anchor = rows["places"].flatten().flatten()
        buffer_starts = texts.bounds[text_idx] + start.to_numpy()
        columns = {name: rows[name].take(text_idx) for name in DOCUMENT_KEY}
        content = texts.slices(buffer_starts, buffer_starts + size.to_numpy())
        yield pa.record_batch(
            columns | {"start": start, "anchor": anchor, "text": content}
        )


def _split_hot_anchors(
    segments: DataFrame, min_length: int, widths: list[int]
) -> DataFrame:
    """Materialize segments with a `content` hash, splitting anchors too large for one shard."""
    max_bytes = ANCHOR_BYTES.of(segments.sparkSession)
    derived_columns = {"content": xxhash64("text"), "size": length("text") + 1}
    segments = store(segments.withColumns(derived_columns))
    within_limit = []
    for width in widths:
        distinct_segments = segments.select("anchor", "content", "size").distinct()
        anchor_sizes = distinct_segments.groupBy("anchor").agg(
            F.sum("size").alias("load")
        )
        hot_anchors = store(
            anchor_sizes.filter(col("load") > max_bytes).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        within_limit.append(segments.join(hot_anchors, "anchor", "left_anti"))
        reanchored = _reanchor_segments(
            segments.join(hot_anchors, "anchor", "left_semi"), min_length, width
        )
        segments = store(reanchored.withColumns(derived_columns))
    return reduce(DataFrame.unionByName, within_limit, segments).drop("size")


def _reanchor_segments(segments: DataFrame, min_length: int, width: int) -> DataFrame:
    def reanchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            gram_hashes = texts.gram_hashes(width)
            text_idx, starts, stops, anchors = _split_into_segments(
                texts, gram_hashes, min_length, width
            )
            columns = {name: rows[name].take(text_idx) for name in DOCUMENT_KEY}
            columns["start"] = (
                rows["start"].to_numpy()[text_idx] + starts - texts.bounds[text_idx]
            )
            columns["anchor"] = rows["anchor"].to_numpy()[text_idx] + arrays.mix64(
                anchors
            ).view(np.int64)
            yield pa.record_batch(columns | {"text": texts.slices(starts, stops)})

    return segments.mapInArrow(reanchor_batches, _SEGMENT_SCHEMA)


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges covered by duplicate windows in each distinct segment."""
    for batch in rebatch_by_key(batches, "anchor"):
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for rows in group_slices(batch["anchor"].to_numpy(), sizes, _SHARD_BYTES):
            shard = batch[rows]
            texts = Texts.of(shard["text"])
            windows = bwt.find_repeated_windows(
                texts, shard["copies"].to_numpy(), min_length
            )
            text_idx = texts.text_at(windows)
            run_starts = np.flatnonzero(
                arrays.changes(windows + text_idx - np.arange(len(windows)))
            )
            text_idx = text_idx[run_starts]
            starts = windows[run_starts] - texts.bounds[text_idx]
            stops = starts + np.diff(run_starts, append=len(windows)) + min_length - 1
            columns = {
                name: shard[name].take(text_idx) for name in ("anchor", "content")
            }
            yield pa.record_batch(columns | {"first": starts, "stop": stops})


def _remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    text_idx = arrays.group_indices(spans.value_lengths().fill_null(0).to_numpy())
    # Pad offsets by one byte per text so that spans from adjacent texts are not merged.
    padded_offsets = texts.bounds + np.arange(len(texts.bounds))
    endpoints = (
        field.to_numpy() + padded_offsets[text_idx]
        for field in spans.flatten().flatten()
    )
    starts, stops = arrays.merge_spans(*endpoints)
    bounds = np.searchsorted(starts, padded_offsets)
    span_counts = np.diff(bounds)
    removed_sizes = arrays.group_sums(stops - starts, bounds)

    text_idx = arrays.group_indices(span_counts)
    kept_ranges = zip(
        [0, *(stops - text_idx).tolist()],
        [*(starts - text_idx).tolist(), len(texts.raw)],
    )
    kept_bytes = b"".join(
        memoryview(texts.raw)[start:stop] for start, stop in kept_ranges
    )
    merged_spans = pc.make_struct(
        starts - padded_offsets[text_idx],
        stops - padded_offsets[text_idx],
        field_names=["start", "stop"],
    )
    columns = {
        "n_bytes": texts.sizes,
        "n_removed": removed_sizes,
        "n_spans": span_counts,
    }
    columns["removed_spans"] = arrays.to_list_array(merged_spans, span_counts)
    columns["kept_bytes"] = binary_column(
        kept_bytes, arrays.sizes_to_offsets(texts.sizes - removed_sizes)
    )
    return pa.record_batch(columns).to_struct_array()
