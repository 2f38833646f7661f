"""Detect license notices in documents using MinHash LSH over sliding windows.

A notice is a tiny part of a document, so it is compared against windows rather than whole texts.
Notices are bucketed by *stride*, their length rounded up to a power of two. Each text is split into
windows two strides long and one stride apart, so every occurrence fits entirely in some window.
This gives a lower bound on the Jaccard similarity between a window and a notice it contains, which
determines the number of bands. LSH candidates are then verified against the unhashed shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    regexp_extract_all,
    size,
    struct,
)

from fleetgauge.llm import arrays
from fleetgauge.llm.frames import (
    DOCUMENT_KEY,
    select_key_and_bytes,
    store,
    stored_result,
    with_document_lookup,
)
from fleetgauge.llm.license_notices import NOTICES
from fleetgauge.llm.texts import ALPHANUMERIC, Texts, Words, block_slices, text_blocks

_SHINGLE_WORDS = 2
_ROWS_PER_BAND = 2
_PREFILTER_BITS = 20
_HASHES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class _SizeClass:
    """Windowing and MinHash parameters for notices with the same stride.

    `screen` is a bitmap prefilter of their shingle hashes. A window with fewer than `least_shared`
    hits cannot contain any of these notices, so its signature is not computed.
    """

    stride: int
    bands: int
    least_shared: int
    screen: np.ndarray

    def band_keys(self, hashes: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        """Return the MinHash LSH band keys for each non-empty group of hashes."""
        permuted = hashes[:, None] * arrays.odd_constants(self.bands * _ROWS_PER_BAND)
        signatures = np.minimum.reduceat(permuted, arrays.sizes_to_offsets(counts)[:-1])
        return arrays.matrix_to_list_array(
            arrays.band_keys(signatures, _ROWS_PER_BAND) + self.stride
        )


def with_licenses(
    documents: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    containment: float = 0.85,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add `licenses` (sorted names of detected licenses) and `license_matches` to every row.

    `notices` are (license, text) pairs. A notice matches when a single window contains at least the
    fraction `containment` of its two-word shingles, ignoring case and punctuation. The false
    negative rate for such a window is at most `miss_probability`. Each match reports the license's
    highest `containment` and the `first_word` of the earliest window with that value.

    Null texts match no license, and long texts are not truncated. IDs may be null or duplicated;
    each row is matched on its own text. Empty input produces empty output. Other columns are
    preserved, unless an added column has the same name.
    """

    def build_license_fields(lookup: Column) -> Column:
        matches = coalesce(lookup["matches"], array())
        return struct(
            matches["license"].alias("licenses"), matches.alias("license_matches")
        )

    matches_df = license_matches(documents, notices, containment, miss_probability)
    return with_document_lookup(documents, matches_df, build_license_fields)


@stored_result
def license_matches(
    documents: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    containment: float = 0.85,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return `matches` for each document that contains a notice, keyed by `DOCUMENT_KEY`."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and up to 1")
    size_classes, notice_signatures = _compute_notice_signatures(
        notices, containment, miss_probability
    )
    catalog = store(documents.sparkSession.createDataFrame(notice_signatures))
    windows = select_key_and_bytes(documents).mapInArrow(
        lambda batches: _compute_window_signatures(batches, size_classes),
        "doc_id long, digest long, first_word long, words binary, bands array<long>",
    )
    band = explode("bands").alias("band")
    window_bands = windows.select(*DOCUMENT_KEY, "first_word", "words", band)
    candidates = (
        window_bands.join(store(catalog.select("notice", band)), "band")
        .drop("band")
        .distinct()
    )

    notice_shingles = _shingles("notice_words")
    overlap_ratio = size(array_intersect(notice_shingles, _shingles("words"))) / size(
        notice_shingles
    )
    scored = candidates.join(catalog.drop("bands"), "notice").withColumn(
        "containment", overlap_ratio
    )
    best_match = F.max(
        struct("containment", (-col("first_word")).alias("earliness"))
    ).alias("best")
    by_license = scored.filter(col("containment") >= containment).groupBy(
        *DOCUMENT_KEY, "license"
    )
    match = struct(
        "license", "best.containment", (-col("best.earliness")).alias("first_word")
    )
    matches = array_sort(collect_list(match)).alias("matches")
    return by_license.agg(best_match).groupBy(*DOCUMENT_KEY).agg(matches)


def bands_needed(similarity: float, miss_probability: float) -> int:
    """Return the band count that caps the false negative rate at `miss_probability` for `similarity`."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


def _compute_notice_signatures(
    notices: Sequence[tuple[str, str]], containment: float, miss_probability: float
) -> tuple[list[_SizeClass], pa.Table]:
    words = Words(
        Texts.of(pa.array([text for _, text in notices], pa.string())), ALPHANUMERIC
    )
    hashes, counts = words.shingles(_SHINGLE_WORDS)
    if not len(counts) or not counts.all():
        raise ValueError(
            f"give at least one notice, each of at least {_SHINGLE_WORDS} words"
        )
    notice_indices = arrays.group_indices(counts)
    distinct_counts = np.array(
        [len(np.unique(group)) for group in np.split(hashes, np.cumsum(counts)[:-1])]
    )
    min_overlap = np.ceil(containment * distinct_counts - 1e-9).astype(int)
    strides = 2 ** np.ceil(np.log2(counts)).astype(int)

    size_classes, tables = [], []
    for stride in np.unique(strides).tolist():
        members, class_hashes = (
            np.flatnonzero(strides == stride),
            hashes[strides[notice_indices] == stride],
        )
        min_similarity = (min_overlap / (2 * stride + distinct_counts - min_overlap))[
            members
        ].min()
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[class_hashes >> 64 - _PREFILTER_BITS] = True
        num_bands = bands_needed(min_similarity, miss_probability)
        size_classes.append(
            _SizeClass(stride, num_bands, max(min_overlap[members].min(), 1), prefilter)
        )
        columns = {
            "notice": members,
            "license": [notices[member][0] for member in members],
        }
        columns["notice_words"] = words.phrases(
            words.bounds[members], words.bounds[members + 1]
        )
        tables.append(
            pa.table(
                columns
                | {"bands": size_classes[-1].band_keys(class_hashes, counts[members])}
            )
        )
    return size_classes, pa.concat_tables(tables)


def _compute_window_signatures(
    batches: Iterator[pa.RecordBatch], size_classes: list[_SizeClass]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        words = Words(texts, ALPHANUMERIC)
        hashes, counts = words.shingles(_SHINGLE_WORDS)
        text_offsets = arrays.sizes_to_offsets(counts)
        slots = (hashes >> 64 - _PREFILTER_BITS).view(np.int64)
        for size_class in size_classes:
            num_windows = np.maximum((counts - 1) // size_class.stride, counts > 0)
            text_indices, offsets = (
                arrays.group_indices(num_windows),
                arrays.concat_ranges(0, num_windows) * size_class.stride,
            )
            starts = text_offsets[text_indices] + offsets
            lengths = np.minimum(2 * size_class.stride, counts[text_indices] - offsets)
            hit_cumsum = arrays.sizes_to_offsets(size_class.screen[slots])
            candidates = np.flatnonzero(
                hit_cumsum[starts + lengths] - hit_cumsum[starts]
                >= size_class.least_shared
            )

            for chunk_slice in block_slices(
                lengths[candidates] * size_class.bands, _HASHES_PER_CHUNK
            ):
                chunk = candidates[chunk_slice]
                chunk_lengths = lengths[chunk]
                word_starts = words.bounds[text_indices[chunk]] + offsets[chunk]
                columns = {
                    name: rows[name].take(text_indices[chunk]) for name in DOCUMENT_KEY
                }
                columns["first_word"] = offsets[chunk]
                columns["words"] = words.phrases(
                    word_starts, word_starts + chunk_lengths + _SHINGLE_WORDS - 1
                )
                bands = size_class.band_keys(
                    hashes[arrays.concat_ranges(starts[chunk], chunk_lengths)],
                    chunk_lengths,
                )
                yield pa.record_batch(columns | {"bands": bands})


def _shingles(column_name: str) -> Column:
    """Return the distinct shingles of a column of words separated by single spaces."""
    shingle_pattern = rf"(?<![^ ])(?=([^ ]+(?: [^ ]+){{{_SHINGLE_WORDS - 1}}}))"
    return array_distinct(
        regexp_extract_all(col(column_name).cast("string"), lit(shingle_pattern))
    )
