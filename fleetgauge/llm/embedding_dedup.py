"""Cluster near-duplicate embeddings within each label by cosine similarity.

Identical vectors are deduplicated into one row with a count, a binary code and a correction factor
(`binary_codes`). Rows are then compared within `tiles` in two passes. The first shuffles only the
codes and drops rows with no candidate match in a tile. The second joins the remaining rows to
their vectors, estimates each cosine from the corrected codes, and computes it exactly only for
pairs whose confidence interval reaches the threshold. Each tile returns link counts and a spanning
forest, so a dense cluster is never emitted as individual pairs.

Small labels are split directly into blocks. That would be quadratic for large labels, so they are
first bucketed into *cells* by several rounds of random-hyperplane locality-sensitive hashing (LSH),
and each cell is then split into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    exists,
    forall,
    get,
    greatest,
    least,
    lit,
    log2,
    md5,
    pmod,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgauge.llm import arrays, binary_codes
from fleetgauge.llm.components import connected_components, find_component_roots
from fleetgauge.llm.frames import store, stored_result
from fleetgauge.llm.tiles import TILE_KEY, replicate_to_tiles, get_block_indices
from fleetgauge.session import Setting

# Approximate number of distinct vectors per block.
BLOCK_VECTORS = Setting("spark.fleetgauge.blockVectors", 2048)

_MAX_HYPERPLANES = 30
_ROUNDING_TOLERANCE = 1e-4
_ROWS_PER_CHUNK = 256
_GROUP_KEYS = ["label", "dimension"]
_CELL_KEYS = [*_GROUP_KEYS, "planes", "deal", "cell"]


@dataclass(frozen=True)
class CosineSearchConfig:
    """The cosine similarity threshold, and false-negative bounds for pairs at that threshold.

    A pair is verified exactly unless its estimate is `deviations` standard deviations below the
    threshold. The binary code filter misses it with probability about `miss_probability`, and in
    a large label LSH misses it with at most that probability. Codes have one bit per dimension,
    with a minimum of `code_bits`.
    """

    threshold: float = 0.93
    deviations: float = 5.0
    miss_probability: float = 1e-6
    seed: int = 0
    code_bits: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    def deals(self, num_planes: int) -> int:
        """Return the number of LSH rounds needed with `num_planes` hyperplanes per round."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))
            if num_planes
            else 1
        )

    def cells(self, vectors: np.ndarray, num_planes: int, lsh_round: int) -> np.ndarray:
        """Return each vector's cell id for the given LSH round."""
        rng = np.random.default_rng([self.seed, 1, lsh_round])
        normals = rng.normal(size=(vectors.shape[1], num_planes))
        return (vectors @ normals > 0) @ (1 << np.arange(num_planes))


@stored_result
def embedding_groups(
    embeddings: DataFrame, search: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Cluster embeddings and return `vec_id`, `n_links`, `component_id` and `kept` for every row.

    Two rows are linked if they share a `label` and the double-precision cosine similarity of their
    `embedding` reaches the threshold. `n_links` counts a row's direct links. `component_id` is the
    smallest id in its connected component, and the vector with that id is marked `kept`.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    has a null or non-finite element. A row with a null id has a null component and is kept.
    Vectors of different dimensions are never linked. Duplicate rows count as separate vectors, and
    rows that share an id share a component. Empty input returns no rows. Other columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall(vector, lambda value: F.abs(value) < math.inf)
        & exists(vector, lambda value: value != 0)
    )
    content_hash = when(is_valid, unhex(md5(to_json(struct("label", "embedding")))))
    rows = store(
        embeddings.select(
            col("vec_id").cast("long"),
            content_hash.alias("content"),
            "label",
            vector.alias("vector"),
        )
    )
    distinct_vectors = (
        rows.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            *(any_value(name).alias(name) for name in ("label", "vector")),
        )
    )
    encoded = store(_with_binary_codes(distinct_vectors, search))
    candidates = store(_suspects(_assign_tiles(_assign_cells(encoded, search)), search))
    tiles = candidates.join(encoded.drop(*_GROUP_KEYS), "content").groupBy(
        *_CELL_KEYS, *TILE_KEY
    )
    schema = "content binary, first_id long, root long, links long"
    matches = store(
        tiles.applyInArrow(lambda tile: _compare_tile(tile, search), schema)
    )

    degrees = matches.groupBy("content").agg(F.sum("links").alias("links"))
    vector_stats = encoded.select("content", "first_id", "copies").join(
        degrees, "content", "left"
    )
    members = store(
        rows.select("vec_id", "content").join(store(vector_stats), "content", "left")
    )
    edges = members.select("vec_id", "first_id").union(
        matches.select("first_id", "root")
    )
    components = connected_components(
        store(edges.filter("vec_id <> first_id").distinct())
    )

    component_id = coalesce("root", "vec_id")
    return members.join(components.toDF("vec_id", "root"), "vec_id", "left").select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _scale_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale equal-length vectors by powers of two to avoid overflow; return them with norms."""
    vectors = arrays.as_matrix(column)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _normalize_and_rotate(
    vectors: np.ndarray, norms: np.ndarray, search: CosineSearchConfig
) -> np.ndarray:
    rotation = binary_codes.random_rotation(
        vectors.shape[1], search.seed, search.code_bits
    )
    return vectors / norms[:, None] @ rotation


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has one value of `key`."""
    for batch in batches:
        values = batch[key].to_numpy()
        yield from (batch.filter(values == value) for value in np.unique(values))


def _with_binary_codes(vectors: DataFrame, search: CosineSearchConfig) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_key(batches, "dimension"):
            codes, corrections = binary_codes.encode(
                _normalize_and_rotate(*_scale_vectors(batch["vector"]), search)
            )
            encoded = batch.append_column("code", arrays.matrix_to_list_array(codes))
            yield encoded.append_column("correction", pa.array(corrections))

    df = vectors.withColumn("dimension", size("vector"))
    return df.mapInArrow(
        encode, f"{df.schema.toDDL()}, code array<long>, correction double"
    )


def _assign_cells(encoded: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Emit each code once per LSH round, with its cell. A label without hyperplanes is one cell."""

    def hash_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_key(
            _split_batches_by_key(batches, "dimension"), "planes"
        ):
            (vectors, _), num_planes = (
                _scale_vectors(batch["vector"]),
                batch["planes"][0].as_py(),
            )
            codes = batch.drop_columns("vector")
            for lsh_round in range(search.deals(num_planes)):
                with_round = codes.append_column(
                    "deal", pa.array(np.full(len(batch), lsh_round))
                )
                yield with_round.append_column(
                    "cell", pa.array(search.cells(vectors, num_planes, lsh_round))
                )

    num_planes = _num_hyperplanes(
        F.count("*") / BLOCK_VECTORS.of(encoded.sparkSession), search
    )
    plane_counts = store(encoded.groupBy(*_GROUP_KEYS).agg(num_planes.alias("planes")))
    with_planes = encoded.select(*_GROUP_KEYS, "content", "code", "vector").join(
        plane_counts, _GROUP_KEYS
    )
    schema = f"{with_planes.drop('vector').schema.toDDL()}, deal long, cell long"
    return with_planes.mapInArrow(hash_to_cells, schema)


def _num_hyperplanes(num_blocks: Column, search: CosineSearchConfig) -> Column:
    """Return the hyperplane count for one-block cells, or 0 if LSH would not reduce replication."""
    num_planes = least(ceil(log2(greatest(num_blocks, lit(1)))), lit(_MAX_HYPERPLANES))
    num_rounds = get(
        lit([search.deals(count) for count in range(_MAX_HYPERPLANES + 1)]), num_planes
    )
    return when(num_rounds < num_blocks, num_planes).otherwise(0)


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Split each cell into blocks and replicate each row to every tile that includes its block."""
    num_blocks = ceil(F.count("*") / BLOCK_VECTORS.of(cells.sparkSession)).alias(
        "blocks"
    )
    large_cells = store(cells.groupBy(*_CELL_KEYS).agg(num_blocks).filter("blocks > 1"))
    with_blocks = cells.join(large_cells, _CELL_KEYS, "left").fillna(1, "blocks")
    return replicate_to_tiles(
        with_blocks, pmod(xxhash64("content"), "blocks"), col("blocks")
    ).drop("blocks")


def _suspects(tiles: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Return candidate rows whose binary code is similar to one on the other side of their tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        signs = binary_codes.unpack_signs(
            arrays.as_matrix(tile["code"].combine_chunks())
        )
        min_agreement = binary_codes.least_agreement(
            signs.shape[1], search.threshold, search.miss_probability
        )
        (left_indices, right_indices), is_candidate = get_block_indices(tile), np.zeros(
            len(tile), bool
        )
        right_signs = signs[right_indices].T
        for chunk in _split_into_chunks(left_indices):
            is_close = (signs[chunk] @ right_signs >= min_agreement) & (
                chunk[:, None] != right_indices
            )
            is_candidate[chunk] |= is_close.any(axis=1)
            is_candidate[right_indices] |= is_close.any(axis=0)
        return tile.drop_columns("code").filter(is_candidate)

    return tiles.groupBy(*_CELL_KEYS, *TILE_KEY).applyInArrow(
        filter_candidates, tiles.drop("code").schema
    )


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _ROWS_PER_CHUNK + 1)


def _compare_tile(tile: pa.Table, search: CosineSearchConfig) -> pa.Table:
    """Return the link count and local component root of each linked vector in the tile."""
    ids = tile["first_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    for left, right in _iter_similar_pairs(tile, search):
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        roots = find_component_roots(len(tile), roots[left], roots[right])[roots]
    columns = {
        "content": tile["content"],
        "first_id": ids,
        "root": ids[roots],
        "links": degrees,
    }
    return pa.table(columns).filter(degrees > 0)


def _iter_similar_pairs(
    tile: pa.Table, search: CosineSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in bounded chunks, the row indices of similar pairs that no other tile reports."""
    num_planes, lsh_round, low_block, high_block = (
        tile[name][0].as_py() for name in ("planes", "deal", *TILE_KEY)
    )
    left_indices, right_indices = get_block_indices(tile)
    vectors, norms = _scale_vectors(tile["vector"].combine_chunks())
    queries = _normalize_and_rotate(
        vectors[right_indices], norms[right_indices], search
    )
    codes = arrays.as_matrix(tile["code"].combine_chunks())
    corrections = tile["correction"].to_numpy()
    error_bounds = binary_codes.error_bound(
        corrections, queries.shape[1], search.threshold, search.deviations
    )
    min_estimates = (search.threshold - error_bounds - _ROUNDING_TOLERANCE).astype(
        np.float32
    )
    prior_cells = [
        search.cells(vectors, num_planes, prior_round)
        for prior_round in range(lsh_round)
    ]

    for chunk in _split_into_chunks(left_indices):
        estimates = binary_codes.estimate_inner_products(
            codes[chunk], corrections[chunk], queries
        )
        is_candidate = estimates >= min_estimates[chunk, None]
        if low_block == high_block:
            is_candidate &= chunk[:, None] < right_indices
        candidates = [right_indices[mask] for mask in is_candidate]
        dot_products = [
            vectors[neighbors] @ vectors[i] for i, neighbors in zip(chunk, candidates)
        ]
        left = np.repeat(chunk, is_candidate.sum(axis=1))
        if not len(left):
            continue
        right = np.concatenate(candidates)
        is_match = (
            np.concatenate(dot_products) / (norms[left] * norms[right])
            >= search.threshold
        )
        for cell_ids in prior_cells:
            is_match &= cell_ids[left] != cell_ids[right]
        yield left[is_match], right[is_match]
