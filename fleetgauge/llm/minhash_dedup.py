"""Cluster near-duplicate documents using min-max hashing.

Each permutation yields two signature values, the minimum and maximum hash of a document's
shingles (Ji, Li, Yan, Tian and Zhang, "Min-max hash for Jaccard similarity", 2013). Documents
that match on a whole band share an LSH bucket, and every edge is verified on the full shingle sets.

Buckets are never expanded into all pairs. Members are first compared with a single pivot, which
resolves a group of duplicates of any size. Only members still in different components need further
comparisons. Large buckets, typically caused by boilerplate, are regrouped by their members' rarest
shingles (prefix filtering), one of which every true match must share. Many texts just below the
threshold can still form a large group. Such groups are compared in `tiles`, which emit only edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    max_by,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from fleetgauge.llm import arrays
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.frames import (
    select_id_and_bytes,
    store,
    stored_result,
    temp_column_name,
)
from fleetgauge.llm.texts import LOWER_CASE, Texts, Words, text_blocks
from fleetgauge.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    intersection_sizes,
    get_block_indices,
)
from fleetgauge.session import Setting, get_shuffle_task_count

# Unresolved buckets with more members than this are regrouped by rare shingles.
LARGE_BUCKET_THRESHOLD = Setting("spark.fleetgauge.crowdedBucket", 8)

# Approximate number of shingles per side of a tile. Each text adds a fixed overhead to its
# shingle count, which also bounds the number of texts.
BLOCK_SHINGLES = Setting("spark.fleetgauge.blockShingles", 1 << 19)
_SHINGLES_PER_TEXT = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    The number of bands is chosen so that the false negative rate for a pair exactly at the
    threshold is at most `miss_probability`. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations_per_band: int = 3
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @property
    def bands(self) -> int:
        collision_prob = self.threshold ** (2 * self.permutations_per_band)
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_probability, 1 - collision_prob))
        )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(
        self, overlap: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= total_size * numerator

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of a text as word tuples rather than hashes."""
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(zip(*shifted))


@stored_result
def near_duplicate_groups(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than the shingle
    width yields one shingle of all its words. `component_id` is the smallest ID in the connected
    component, and that document is marked `kept`.

    Null or blank texts have no shingles or edges, and long texts are not truncated. Rows sharing an
    ID form one node, which can match through any of their texts, and each gets an output row. Rows
    with a null ID have no edges, get a null component and are kept. Empty input produces empty
    output. Other columns are ignored.
    """
    texts = select_id_and_bytes(documents)
    signatures = texts.withColumn("content", unhex(sha2("text", 256))).mapInArrow(
        lambda batches: _compute_signatures(batches, similarity),
        "doc_id long, content binary, size long, bands array<long>",
    )
    signatures = store(signatures)
    eligible = signatures.filter("doc_id IS NOT NULL AND size > 0")
    signature_aggs = (any_value(name).alias(name) for name in ("size", "bands"))
    deduplicated = store(
        eligible.groupBy("content").agg(
            F.min("doc_id").alias("doc_id"), *signature_aggs
        )
    )
    exact_duplicates = eligible.join(
        deduplicated.selectExpr("content", "doc_id AS first_id"), "content"
    )
    exact_duplicates = exact_duplicates.filter("doc_id <> first_id").select(
        "doc_id", "first_id"
    )

    edges = _find_distinct_text_edges(texts, deduplicated, similarity)
    components = connected_components(store(edges.union(exact_duplicates)))
    return _with_component(signatures, components).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per `near_duplicate_groups` group, preserving all columns.

    Rows sharing a retained ID are deduplicated by text. All rows with a null ID are retained.
    """
    duplicate_id_col = temp_column_name()
    digest_col = temp_column_name()
    groups = near_duplicate_groups(documents, similarity)
    duplicates = groups.filter("NOT kept").select(col("doc_id").alias(duplicate_id_col))
    docs_with_id = documents.filter("doc_id IS NOT NULL")
    deduplicated = docs_with_id.join(
        duplicates, col("doc_id") == col(duplicate_id_col), "left_anti"
    )
    deduplicated = deduplicated.withColumn(digest_col, xxhash64("text")).dropDuplicates(
        ["doc_id", digest_col]
    )
    return deduplicated.drop(digest_col).union(documents.filter("doc_id IS NULL"))


def min_max_signatures(
    hashes: np.ndarray, counts: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each group's minimum and maximum hash under each permutation, interleaved."""
    non_empty = counts > 0
    starts = arrays.sizes_to_offsets(counts)[:-1][non_empty]
    values = (hashes >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    extrema = np.empty((2 * num_permutations, len(starts)), np.uint32)
    for i, multiplier in enumerate(
        arrays.odd_constants(num_permutations).astype(np.uint32)
    ):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=extrema[2 * i])
        np.maximum.reduceat(permuted, starts, out=extrema[2 * i + 1])
    signatures = np.zeros((len(counts), 2 * num_permutations), np.uint64)
    signatures[non_empty] = extrema.T
    return signatures


def _shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of each text's distinct shingles, and the count per text."""
    words = Words(texts, LOWER_CASE)
    # Pad each text so that one shorter than `width` still yields a single shingle of all its words.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(words.counts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = arrays.rolling_hashes(padded, width)[arrays.concat_ranges(starts, counts)]
    offsets = arrays.sizes_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_mask = arrays.changes(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], arrays.group_sums(distinct_mask, offsets)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    permutations_per_band = similarity.permutations_per_band
    for rows, texts in text_blocks(batches):
        hashes, sizes = _shingle_sets(texts, similarity.shingle_words)
        signatures = min_max_signatures(
            hashes, sizes, similarity.bands * permutations_per_band
        )
        bands = arrays.matrix_to_list_array(
            arrays.band_keys(signatures, 2 * permutations_per_band)
        )
        columns = {name: rows[name] for name in ("doc_id", "content")}
        yield pa.record_batch(columns | {"size": sizes, "bands": bands})


def _find_distinct_text_edges(
    texts: DataFrame, signatures: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return verified edges that give the same components as comparing all pairs in each bucket.

    Group tables have `key`, `doc_id`, `size` and `reach`, the maximum size of a matching set.
    """
    numerator, denominator = similarity.ratio
    max_match_size = expr(f"size * {denominator} DIV {numerator}").alias("reach")
    bands = signatures.select(explode("bands").alias("key"), "doc_id", "size")
    pivots = bands.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    buckets = store(
        bands.join(store(pivots.filter("pivot < last").drop("last")), "key")
    )
    texts = store(
        texts.join(
            buckets.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
    )

    pivot_pairs = buckets.filter("pivot < doc_id").groupBy("doc_id").agg(F.min("pivot"))
    components = connected_components(_confirm(pivot_pairs, texts, similarity))
    groups = store(
        _get_unresolved_members(
            buckets.select("key", "doc_id", "size", max_match_size), components
        )
    )

    is_large_bucket = col("members") > LARGE_BUCKET_THRESHOLD.of(texts.sparkSession)
    if groups.filter(is_large_bucket).isEmpty():
        remaining_pairs = _generate_candidate_pairs(
            _exclude_main_component(groups), groups
        )
        return _confirm(remaining_pairs, texts, similarity).union(components)

    large_bucket_docs = groups.filter(is_large_bucket).select("doc_id").distinct()
    prefix_groups = _group_by_rare_shingles(
        texts.join(large_bucket_docs, "doc_id", "left_semi"), similarity
    )
    prefix_pairs = _pair_with_best_candidate(
        store(_get_unresolved_members(prefix_groups, components))
    )
    components = connected_components(
        _confirm(prefix_pairs, texts, similarity).union(components)
    )
    small_buckets = groups.filter(~is_large_bucket).select(prefix_groups.columns)
    groups = store(
        _get_unresolved_members(prefix_groups.union(small_buckets), components)
    )
    return _find_remaining_edges(groups, texts, similarity).union(components)


def _exclude_main_component(groups: DataFrame) -> DataFrame:
    return groups.filter("component <> main_component")


def _find_remaining_edges(
    groups: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Compare members outside the main component with their group: pairwise if few, else in tiles."""
    non_main_counts = (
        _exclude_main_component(groups).groupBy("key").agg(F.min("doc_id"), count("*"))
    )
    needs_tiling = col("outsiders") > LARGE_BUCKET_THRESHOLD.of(texts.sparkSession)
    # Groups with the same minimum ID outside the main component overlap heavily, so merge them.
    large_groups = store(
        non_main_counts.toDF("key", "crowd", "outsiders").filter(needs_tiling)
    )
    pairwise_members = _exclude_main_component(groups).join(
        large_groups, "key", "left_anti"
    )
    edges = _confirm(
        _generate_candidate_pairs(pairwise_members, groups), texts, similarity
    )
    if large_groups.isEmpty():
        return edges
    members = groups.join(large_groups, "key").groupBy("crowd", "doc_id", "component")
    tiles = _tile_large_groups(store(members.agg(F.max("size").alias("size"))), texts)
    repartitioned = tiles.repartition(
        get_shuffle_task_count(texts.sparkSession), "crowd", *TILE_KEY
    )
    return edges.union(
        repartitioned.groupBy("crowd", *TILE_KEY).applyInArrow(
            lambda tile: _find_tile_edges(tile, similarity),
            "doc_id long, other_id long",
        )
    )


def _tile_large_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each large group's texts to tiles, skipping pairs within its largest component."""
    block_fraction = (col("size") + _SHINGLES_PER_TEXT) / BLOCK_SHINGLES.of(
        texts.sparkSession
    )
    component_sizes = members.groupBy("crowd", "component").agg(
        F.sum(block_fraction).alias("share")
    )
    layouts = component_sizes.groupBy("crowd").agg(
        max_by("component", "share").alias("main_component"),
        ceil(F.max("share")).alias("main_blocks"),
        ceil(F.sum("share") - F.max("share")).alias("outer_blocks"),
    )
    is_main = col("component") == col("main_component")
    id_hash = xxhash64("doc_id")
    main_blocks = col("main_blocks")
    outer_blocks = col("outer_blocks")
    tiles = replicate_to_tiles(
        members.join(store(layouts.filter(outer_blocks > 0)), "crowd").join(
            texts, "doc_id"
        ),
        block=when(is_main, outer_blocks + pmod(id_hash, main_blocks)).otherwise(
            pmod(id_hash, outer_blocks)
        ),
        partners=when(is_main, outer_blocks).otherwise(outer_blocks + main_blocks),
    )
    return tiles.select("crowd", *TILE_KEY, "block", "doc_id", "component", "text")


def _find_tile_edges(tile: pa.Table, similarity: MinHashConfig) -> pa.Table:
    """Return verified edges that form a spanning forest over the components in this tile."""
    texts, (left_indices, right_indices) = tile[
        "text"
    ].combine_chunks(), get_block_indices(tile)
    hashes, sizes = _shingle_sets(Texts.of(texts), similarity.shingle_words)
    get_shingles = lru_cache(2)(lambda row: similarity.shingles(texts[row].as_py()))
    roots = tile["component"].to_numpy().copy()
    edges = []
    for left, overlaps in zip(
        left_indices, intersection_sizes(hashes, sizes, left_indices, right_indices)
    ):
        candidates = right_indices[
            similarity.links(overlaps, sizes[left] + sizes[right_indices])
        ]
        while len(candidates := candidates[roots[candidates] != roots[left]]):
            right, candidates = candidates[0], candidates[1:]
            left_set = get_shingles(left)
            right_set = get_shingles(right)
            if similarity.links(
                len(left_set & right_set), len(left_set) + len(right_set)
            ):
                roots[roots == roots[right]] = roots[left]
                edges.append((left, right))
    ids = tile["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"doc_id": ids[:, 0], "other_id": ids[:, 1]})


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _get_unresolved_members(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Return members, with their `component`, that could match another component in their group."""
    members = _with_component(groups, components)
    component_stats = members.groupBy("key", "component").agg(
        count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    group_stats = component_stats.groupBy("key").agg(
        count("*").alias("parts"),
        F.sum("members").alias("members"),
        max_by("component", "members").alias("main_component"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    unresolved = members.join(store(group_stats.filter("parts > 1")), "key")
    size_filtered = unresolved.filter("reach >= least_size AND size <= most_reach")
    return size_filtered.select(
        *groups.columns, "component", "main_component", "members"
    )


def _group_by_rare_shingles(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Group texts by their rarest shingles (prefix filtering), so every matching pair shares a group.

    With shingles sorted by ascending frequency, two texts can overlap only from their first shared
    shingle onward. This bounds the size of a match and prunes all but the first few shingles.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            hashes, sizes = _shingle_sets(block, similarity.shingle_words)
            text_indices = arrays.group_indices(sizes)
            columns = {
                name: rows[name].take(text_indices) for name in ("doc_id", "digest")
            }
            yield pa.record_batch(
                columns | {"size": sizes[text_indices], "key": hashes.view(np.int64)}
            )

    numerator, denominator = similarity.ratio
    schema = "doc_id long, digest long, size long, key long"
    shingles = store(
        texts.withColumn("digest", xxhash64("text")).mapInArrow(
            explode_shingles, schema
        )
    )
    shared_shingles = store(
        shingles.groupBy("key").agg(count("*").alias("uses")).filter("uses > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "digest").orderBy(
        desc("uses"), "key"
    )
    ranked = shingles.join(shared_shingles, "key").withColumn(
        "overlap", row_number().over(frequency_window)
    )
    max_match_size = expr(
        f"overlap * {numerator + denominator}L DIV {numerator} - size"
    ).alias("reach")
    prefix_shingles = ranked.filter(f"overlap * {denominator}L >= size * {numerator}")
    return store(prefix_shingles.select("key", "doc_id", "size", max_match_size))


def _pair_with_best_candidate(groups: DataFrame) -> DataFrame:
    """Pair members with their group's pivot, the member with the least unique content."""
    member = struct(col("reach") / col("size"), "doc_id", "size", "reach", "component")
    pivots = (
        groups.groupBy("key").agg(F.max(member).alias("pivot")).select("key", "pivot.*")
    )
    return _generate_candidate_pairs(store(pivots), groups)


def _generate_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct pairs in the same group with different components and compatible sizes."""

    def prepare_join_side(members: DataFrame, alias: str) -> tuple[DataFrame, Column]:
        member = struct("doc_id", "size", "reach", "component").alias(alias)
        return members.select("key", member), col(alias)

    (left, a), (right, b) = prepare_join_side(left, "a"), prepare_join_side(right, "b")
    sizes_compatible = (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])
    pairs = left.join(right, "key").filter(
        sizes_compatible & (a["component"] != b["component"])
    )
    ids = a["doc_id"], b["doc_id"]
    return pairs.select(greatest(*ids), least(*ids)).distinct()


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the ID pairs whose exact Jaccard similarity, on unhashed shingles, meets the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_right_shingles = lru_cache(1)(similarity.shingles)
        for batch in batches:
            is_match = np.zeros(len(batch), bool)
            for row, (left, right) in enumerate(
                zip(batch["text"], batch["other_text"])
            ):
                left_set = similarity.shingles(left.as_py())
                right_set = get_right_shingles(right.as_py())
                is_match[row] = similarity.links(
                    len(left_set & right_set), len(left_set) + len(right_set)
                )
            yield batch.select(["doc_id", "other_id"]).filter(is_match)

    text_pairs = pairs.toDF("doc_id", "other_id").join(texts, "doc_id")
    text_pairs = text_pairs.join(texts.toDF("other_id", "other_text"), "other_id")
    return store(text_pairs.mapInArrow(verify_pairs, "doc_id long, other_id long"))
