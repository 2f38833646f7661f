"""Stateful deduplication: a sequential scan of each lane that tracks kept rows until they expire.

Whether a row is kept depends on whether earlier ones were, which no window function can express.
Spark partitions and sorts the lanes, and each task streams its partition through Arrow.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import StructField, StructType

from fleetgauge.sources.tables import DEVICE_KEY

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_originals(
    rows: DataFrame,
    order_cols: Sequence[str],
    keep: Sequence[str],
    by_uuid: bool = True,
    scopes: Mapping[str, Sequence[str]] | None = None,
    **ttls_ms: int,
) -> DataFrame:
    """Annotate each row with the unexpired kept row it duplicates, matching on uuid, then on ts.

    Rows that share a key must have the same `_lane`. The result has the `keep` columns plus one
    column per named TTL. That column is null for a kept row, and otherwise holds the original
    row's last `order_cols` value and uuid. State is keyed by device, or by the columns that
    `scopes` lists under the TTL's name.
    """
    scopes = scopes or dict.fromkeys(ttls_ms, DEVICE_KEY)
    dedup_keys = ["uuid", "ts"] if by_uuid else ["ts"]
    id_cols = [order_cols[-1], *dedup_keys[:-1]]
    scope_cols = dict.fromkeys(itertools.chain(*scopes.values()))
    required_cols = ["_lane", "_arrived_ms", *scope_cols, *dedup_keys, order_cols[-1]]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states = [
            _DedupState(ttl_ms, scopes[name], dedup_keys, id_cols)
            for name, ttl_ms in ttls_ms.items()
        ]
        for batch in batches:
            # Buffer at least as many rows as the state holds, so long lanes take linear time.
            chunk, min_rows = [batch], max(map(len, states))
            while sum(map(len, chunk)) < min_rows and (
                next_batch := next(batches, None)
            ):
                chunk.append(next_batch)
            table = pa.Table.from_batches(chunk)
            originals = [state.judge(table.select(required_cols)) for state in states]
            annotated = pa.table(
                table.select(keep).columns + originals, [*keep, *ttls_ms]
            )
            yield from annotated.to_batches()

    sorted_df = (
        rows.repartition("_lane")
        .sortWithinPartitions("_lane", *order_cols)
        .withColumn("_arrived_ms", unix_millis(order_cols[0]))
        .select(*dict.fromkeys([*keep, *required_cols]))
    )
    input_schema = sorted_df.schema.toNullable()
    original_type = StructType([input_schema[name] for name in id_cols])
    fields = [input_schema[name] for name in keep] + [
        StructField(name, original_type) for name in ttls_ms
    ]
    return sorted_df.mapInArrow(process_partition, StructType(fields))


class _DedupState:
    """The kept rows of the current lane that arrived within the last `ttl_ms`."""

    def __init__(
        self,
        ttl_ms: int,
        scope: Sequence[str],
        dedup_keys: Sequence[str],
        id_cols: Sequence[str],
    ):
        self._length_ms = ttl_ms
        self._scope = scope
        self._keys = dedup_keys
        self._identity = id_cols
        self._kept: list[pa.Table] = []

    def __len__(self) -> int:
        return sum(map(len, self._kept))

    def judge(self, chunk: pa.Table) -> pa.ChunkedArray:
        """Update the state and return the ID of each row's original, or null if the row is kept."""
        rows = pa.concat_tables([*self._kept, chunk])
        lanes = rows["_lane"].to_numpy()
        arrival_times = rows["_arrived_ms"].to_numpy()
        scope_codes = _factorize_keys(rows, self._scope, np.zeros(len(rows), np.int64))
        key_codes = [_factorize_keys(rows, [key], scope_codes) for key in self._keys]
        original_indices = _find_original_indices(
            key_codes, arrival_times, self._length_ms
        )
        is_active = (lanes == lanes[-1]) & (
            arrival_times > arrival_times[-1] - self._length_ms
        )
        self._kept = [rows.filter(is_active & (original_indices < 0))]
        original_indices = original_indices[-len(chunk) :]
        row_ids = rows.select(self._identity).to_struct_array()
        return row_ids.take(pa.array(original_indices, mask=original_indices < 0))


def _factorize_keys(
    rows: pa.Table, columns: Sequence[str], codes: np.ndarray
) -> np.ndarray:
    """Assign a dense integer code to each distinct combination of `codes` and `columns` values."""
    for name in columns:
        column_codes = (
            rows[name].dictionary_encode().combine_chunks().indices.to_numpy()
        )
        combined = pa.array(codes * len(rows) + column_codes).dictionary_encode()
        codes = combined.indices.to_numpy().astype(np.int64)
    return codes


def _find_original_indices(
    key_codes: list[np.ndarray], arrival_times: np.ndarray, ttl_ms: int
) -> np.ndarray:
    """Return the index of the kept row that each row duplicates, or -1 if the row itself is kept.

    Rows whose keys are all unique are always kept, so the loop only visits the few that share one.
    """
    original_indices = np.full(len(arrival_times), -1)
    conflict_indices = np.flatnonzero(
        np.any([np.bincount(codes)[codes] > 1 for codes in key_codes], axis=0)
    )
    conflict_keys = zip(
        *(
            (codes[conflict_indices] * len(key_codes) + i).tolist()
            for i, codes in enumerate(key_codes)
        )
    )
    state: dict[int, tuple[int, int]] = {}
    for row_index, arrival_ms, row_keys in zip(
        conflict_indices.tolist(),
        arrival_times[conflict_indices].tolist(),
        conflict_keys,
    ):
        for key in row_keys:
            original_index, expiry_ms = state.get(key, (-1, arrival_ms))
            if arrival_ms < expiry_ms:
                original_indices[row_index] = original_index
                break
        else:
            state.update(dict.fromkeys(row_keys, (row_index, arrival_ms + ttl_ms)))
    return original_indices
