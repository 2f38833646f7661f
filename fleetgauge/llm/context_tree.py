"""A byte-level context-tree weighting model (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modeled as eight binary decisions. Each decision has a tree whose nodes are contexts
of zero to `depth` preceding bytes. A node averages its own Krichevsky-Trofimov (KT) estimate with
the product of its children's probabilities, so the root weights every pruning of the tree by how
well it encodes the training data. The model depends only on counts, so Spark can train it in any
order.

An n-gram packs a byte and its context into one integer: the predicted byte is the most significant
and the oldest context byte the least. Trees are split at two bytes of context. The subtrees rooted
there (*branches*) are weighted in Spark tasks, and the upper levels (`crown`, at most 65,535
nodes) on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright

from fleetgauge.llm import arrays
from fleetgauge.llm.texts import Texts, group_slices, rebatch_by_key
from fleetgauge.session import get_shuffle_task_count

# A branch holds at most 256 ** (depth - 1) n-grams, which bounds memory use per task.
DEPTHS = range(2, 5)

# This byte never occurs in UTF-8, so it pads the initial context and marks the end of a text.
_BOUNDARY_BYTE = 0xFF

_BRANCH_DEPTH = 2
_NGRAMS_PER_CHUNK = 1 << 14


@dataclass(frozen=True)
class Nodes:
    """Nodes at one depth. Each key packs the decision, then the context, most recent byte first."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    def parents(self) -> tuple[Nodes, np.ndarray]:
        """Return the parent nodes (one less byte of context) and each node's parent index."""
        return _aggregate_nodes(
            self.keys >> 8, self.zeros, self.ones, self.log_weighted
        )

    def blend(
        self, indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Mix each bit's KT estimate at its node with its probability at the child node."""
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        weight = self.own_share[indices]
        kt_estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * kt_estimate + (1 - weight) * child_probs


@dataclass(frozen=True)
class ContextTree:
    """A trained model: n-grams (`unit`) with their counts (`uses`), and the upper tree levels."""

    counts: DataFrame
    depth: int
    crown: tuple[Nodes, ...]

    @classmethod
    def from_counts(cls, counts: DataFrame, depth: int) -> ContextTree:
        def compute_branch_roots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ngrams, ngram_counts, _ in _iter_branches(batches):
                roots = _weight_branches(ngrams, ngram_counts, depth)[0]
                columns = {
                    "key": roots.keys >> 8,
                    "zeros": roots.zeros,
                    "ones": roots.ones,
                }
                yield pa.record_batch(columns | {"log_children": roots.log_weighted})

        schema = "key long, zeros double, ones double, log_children double"
        roots = _partition_by_branch(counts, depth).mapInArrow(
            compute_branch_roots, schema
        )
        sums = roots.groupBy("key").sum("zeros", "ones", "log_children").toArrow()
        branch_parents, _ = _aggregate_nodes(
            *(column.to_numpy() for column in sums.columns)
        )
        return cls(counts, depth, (branch_parents, branch_parents.parents()[0]))

    def log10_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the last byte's `score` for each distinct n-gram (`unit`), even if unseen."""
        depth, upper_levels = self.depth, self.crown

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for units, counts, is_query in _iter_branches(batches):
                if not is_query.any():
                    continue
                _, keys, bits, probs = _weight_branches(units, counts, depth)
                for nodes in upper_levels:
                    keys = keys >> 8
                    found, node_indices = arrays.find_sorted(nodes.keys, keys)
                    probs[found] = nodes.blend(node_indices, bits[found], probs[found])
                scores = np.log10(probs).reshape(-1, 8).sum(axis=1)
                yield pa.record_batch(
                    {"unit": units[is_query], "score": scores[is_query]}
                )

        queries = ngrams.select("unit", lit(0).cast("long").alias("uses"))
        combined = _partition_by_branch(self.counts.unionByName(queries), depth)
        return combined.mapInArrow(predict, "unit long, score double")


def extract_ngrams(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram per byte (A-Z lowercased) and end marker, plus the count per text."""
    data = np.frombuffer(texts.raw.lower(), np.uint8)
    padded = np.insert(data, np.repeat(texts.bounds, depth), _BOUNDARY_BYTE).tobytes()
    windows = np.ndarray(len(padded), "<i8", padded + bytes(8), strides=1)
    counts = texts.sizes + 1
    starts = arrays.concat_ranges(
        texts.bounds[:-1] + depth * np.arange(len(counts)), counts
    )
    return windows[starts] & (1 << 8 * (depth + 1)) - 1, counts


def _partition_by_branch(ngrams: DataFrame, depth: int) -> DataFrame:
    branch = shiftright("unit", 8 * (depth - _BRANCH_DEPTH)).bitwiseAND(
        256**_BRANCH_DEPTH - 1
    )
    partitioned = ngrams.withColumn("branch", branch).repartition(
        get_shuffle_task_count(ngrams.sparkSession), "branch"
    )
    return partitioned.sortWithinPartitions("branch")


def _iter_branches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield n-grams, counts and a zero-count mask in chunks that never split a branch."""
    for batch in rebatch_by_key(batches, "branch"):
        ngrams = batch["unit"].to_numpy()
        counts = batch["uses"].to_numpy()
        for chunk in group_slices(
            batch["branch"].to_numpy(), np.ones_like(counts), _NGRAMS_PER_CHUNK
        ):
            yield ngrams[chunk], counts[chunk], counts[chunk] == 0


def _weight_branches(ngrams: np.ndarray, counts: np.ndarray, depth: int) -> tuple:
    """Compute the weighted probabilities of branches bottom-up.

    Returns the branch roots and, for each binary decision of each n-gram, its root's key, its bit,
    and the probability that the root assigns to that bit.
    """
    prefixed_byte = ngrams[:, None] >> 8 * depth | 256
    shifts = np.arange(8, 0, -1)
    keys = (
        prefixed_byte >> shifts << 8 * depth | ngrams[:, None] & (1 << 8 * depth) - 1
    ).ravel()
    bits = (prefixed_byte >> shifts - 1 & 1).ravel()
    counts = np.repeat(counts, 8)

    nodes, node_indices = _aggregate_nodes(keys, counts * (1 - bits), counts * bits)
    probs = nodes.blend(node_indices, bits, np.zeros(len(bits)))
    for _ in range(depth - _BRANCH_DEPTH):
        nodes, parent_indices = nodes.parents()
        node_indices = parent_indices[node_indices]
        probs = nodes.blend(node_indices, bits, probs)
    return nodes, nodes.keys[node_indices], bits, probs


def _aggregate_nodes(
    keys: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> tuple[Nodes, np.ndarray]:
    """Sum rows by key; return nodes and each row's node index. Omit `log_children` for leaves."""
    keys, node_indices = np.unique(keys, return_inverse=True)
    zeros = np.bincount(node_indices, zeros)
    ones = np.bincount(node_indices, ones)
    log_kt = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    log_kt -= math.log(math.pi)
    if log_children is None:
        return Nodes(keys, zeros, ones, log_kt, np.ones(len(keys))), node_indices
    log_sum = np.logaddexp(log_kt, np.bincount(node_indices, log_children))
    return (
        Nodes(keys, zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum)),
        node_indices,
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    logs = np.fromiter(map(math.lgamma, distinct.tolist()), float, len(distinct))
    return logs[np.searchsorted(distinct, values)]
