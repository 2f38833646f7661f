"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from fleetgauge.llm.frames import store
from fleetgauge.session import Setting

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_TASK = Setting("spark.fleetgauge.linksPerTask", 1_000_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two columns of non-null longs. Each iteration contracts the edges within a task
    into stars and then applies pointer jumping, so long chains shrink geometrically. Edges are
    partitioned by their larger endpoint, so a huge component is never collected into one task.
    """
    max_edges = EDGES_PER_TASK.of(edges.sparkSession)
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    while edges.count() > max_edges:
        edges = store(
            _contract_edges(edges.hint("rebalance", "node"), max_edges).distinct()
        )
        roots = edges.groupBy("node").agg(
            F.min("root").alias("top"), count("*").alias("roots")
        )
        joined = edges.join(roots.withColumnRenamed("node", "root"), "root", "left")
        if (
            roots.filter("roots > 1").isEmpty()
            and joined.filter("top IS NOT NULL").isEmpty()
        ):
            return edges
        edges = store(joined.select("node", coalesce("top", "root").alias("root")))
    return store(_contract_edges(edges.coalesce(1), max_edges))


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to `num_nodes - 1`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _contract_edges(edges: DataFrame, max_edges: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges > max_edges:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer, num_edges = [], 0
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    return edges.mapInArrow(contract, "node long, root long")


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    is_non_root = roots != nodes
    return pa.record_batch({"node": nodes[is_non_root], "root": roots[is_non_root]})
