"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each partition.

Each word is represented as one row per token. A recursive query joins those rows to the merge table
and merges each word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding joins
ids to their bytes and concatenates them in order. There is no shuffle, and only the
vocabulary is broadcast.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from contextlib import closing

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from fleetgauge.llm import arrays
from fleetgauge.llm.frames import text_bytes, with_struct_fields
from fleetgauge.llm.texts import Texts, binary_column, block_slices, column_blocks
from fleetgauge.llm.vocabulary import character_classes, split_words

# Each row is a token spanning bytes [start, stop) of its word, plus the next token's id. A merge
# drops the left token, extends the right one to cover both, and updates the preceding `next_id`.
MERGE_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, finished) AS (
    SELECT word, start, stop, id, next_id, false FROM word_bytes
    UNION ALL (
        WITH chosen AS (
            SELECT word, min((merged::BIGINT << 16) | (start::BIGINT << 8) | stop) AS pair
            FROM tokens JOIN merges USING (id, next_id)
            GROUP BY word
        ), pairs AS (
            SELECT word, (pair >> 16)::INTEGER AS merged,
                ((pair >> 8) & 255)::UTINYINT AS left_start, (pair & 255)::UTINYINT AS right_start
            FROM chosen
        )
        SELECT word,
            if(start = right_start, left_start, start),
            stop,
            if(start = right_start, merged, id),
            if(stop = left_start, merged, next_id),
            merged IS NULL
        FROM tokens LEFT JOIN pairs USING (word)
        WHERE NOT finished AND start IS DISTINCT FROM left_start
    )
)
SELECT word, id FROM tokens WHERE finished ORDER BY word, start
"""

# DuckDB only concatenates strings, so token bytes are stored hex-encoded.
DECODE_TOKENS_SQL = """
SELECT part, count(*) AS known, unhex(string_agg(digits, '' ORDER BY position)) AS decoded
FROM placed_ids JOIN spellings USING (id)
GROUP BY part ORDER BY part
"""

# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words use
# an equivalent heap-based implementation.
_MAX_SQL_WORD_BYTES = 128

_BYTES_PER_QUERY = 1 << 18
_IDS_PER_QUERY = 1 << 18
_BYTES_PER_STEP = 1 << 22
_REMEMBERED_BYTES = 1 << 25


def with_token_ids(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `token_ids`, the encoding of the full `text` without special tokens.

    Null text is treated as empty and yields no ids; texts and words are never truncated. Rows are
    encoded independently, so null or duplicate ids and duplicate rows have no effect. Empty input
    produces empty output. Other columns are preserved unless they share the added column's name.
    """
    broadcast_vocab = _broadcast_vocabulary(documents.sparkSession, ranks)

    @arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(*broadcast_vocab.value)) as codec:
            yield from codec.encode(columns)

    return documents.withColumn("token_ids", encode(text_bytes()))


def with_decoded(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the bytes decoded from `token_ids`.

    A null list is treated as empty. A list containing a null or unknown id decodes to null. Rows
    and other columns are handled as in `with_token_ids`.
    """
    broadcast_vocab = _broadcast_vocabulary(rows.sparkSession, ranks)

    @arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(*broadcast_vocab.value)) as codec:
            yield from map(codec.decode, columns)

    return rows.withColumn("decoded", decode("token_ids"))


def with_round_trip(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode in one pass, and add `n_tokens`, `packed_ids` and `decoded`.

    `packed_ids` stores the ids as little-endian 32-bit integers, as training data loaders expect.
    Rows and other columns are handled as in `with_token_ids`.
    """
    broadcast_vocab = _broadcast_vocabulary(documents.sparkSession, ranks)

    @arrow_udf("n_tokens long, packed_ids binary, decoded binary")
    def round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(*broadcast_vocab.value)) as codec:
            for ids in codec.encode(columns):
                counts = ids.value_lengths().to_numpy().astype(np.int64)
                packed = ids.flatten().to_numpy().astype("<u4", copy=False)
                packed = binary_column(packed, 4 * arrays.sizes_to_offsets(counts))
                fields = {
                    "n_tokens": counts,
                    "packed_ids": packed,
                    "decoded": codec.decode(ids),
                }
                yield pa.record_batch(fields).to_struct_array()

    return with_struct_fields(documents, round_trip(text_bytes()))


def _broadcast_vocabulary(spark: SparkSession, ranks: dict[bytes, int]) -> Broadcast:
    """Broadcast the `Codec` arguments. Their size scales with the vocabulary, not the corpus."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return spark.sparkContext.broadcast(
        (ranks, build_merge_table(ranks), character_classes())
    )


def build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """List all (`id`, `next_id`) pairs that concatenate to a token, whose id is the merge rank."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T.copy()
    return pa.table(list(columns), ["id", "next_id", "merged"])


class Codec:
    """Per-task BPE codec with an in-process DuckDB database and a bounded word encoding cache."""

    def __init__(
        self, ranks: dict[bytes, int], merges: pa.Table, char_classes: np.ndarray
    ):
        self._ranks, self._classes = ranks, char_classes
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens = pa.array(ranks.keys(), pa.binary())
        ids = pa.array(ranks.values(), pa.int32())
        # Seed the cache so an in-vocabulary word maps to its own token, regardless of merge rules.
        self._words = tokens
        self._encodings = arrays.to_list_array(ids, np.ones(len(ids), int))

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        vocab = self._database.from_arrow(pa.table({"id": ids, "token": tokens}))
        vocab.select("id, hex(token) AS digits").create("spellings")

    def close(self) -> None:
        self._database.close()

    def encode(self, columns: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in the binary columns, in size-bounded batches."""
        for column in columns:
            for rows in block_slices(
                pc.binary_length(column).to_numpy(), _BYTES_PER_STEP
            ):
                yield self._encode(column[rows])

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains an unknown id."""
        counts = column.value_lengths().fill_null(0).to_numpy()
        ids = column.flatten()
        offsets = arrays.sizes_to_offsets(counts)
        num_valid = np.zeros(len(column), int)
        sizes = np.zeros(len(column), int)
        chunks = []
        for start in range(0, len(ids), _IDS_PER_QUERY):
            batch = ids[start : start + _IDS_PER_QUERY]
            rows = arrays.group_indices(
                np.diff(offsets.clip(start, start + len(batch)))
            ).astype(np.int32)
            columns = {
                "part": rows,
                "position": np.arange(len(batch), dtype=np.int32),
                "id": batch,
            }
            result = self._query(DECODE_TOKENS_SQL, placed_ids=columns)
            decoded = Texts.of(result["decoded"].combine_chunks())
            num_valid[result["part"].to_numpy()] += result["known"].to_numpy()
            sizes[result["part"].to_numpy()] += decoded.sizes
            chunks.append(decoded.raw)
        output = binary_column(b"".join(chunks), arrays.sizes_to_offsets(sizes))
        return (
            output
            if np.array_equal(num_valid, counts)
            else pc.if_else(num_valid == counts, output, None)
        )

    def _encode(self, column: pa.Array) -> pa.ListArray:
        words, counts = split_words(column, self._classes)
        cache_indices = self._learn(words)
        encoded = self._encodings.take(cache_indices)
        word_offsets = arrays.sizes_to_offsets(counts)
        return arrays.to_list_array(
            encoded.values, np.diff(encoded.offsets.to_numpy()[word_offsets])
        )

    def _learn(self, words: list[pa.Array]) -> pa.Array:
        """Encode and cache any uncached words, and return the cache index of each word."""
        if self._words.nbytes + self._encodings.nbytes > _REMEMBERED_BYTES:
            vocab_slice = slice(len(self._ranks))
            self._words, self._encodings = (
                self._words[vocab_slice],
                self._encodings[vocab_slice],
            )
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, *words]).dictionary_encode()
        uncached = dict_encoded.dictionary[num_cached:]
        # Batch words of similar length so that only a few queries need many iterations.
        sizes = pc.binary_length(uncached).to_numpy()
        order = np.argsort(sizes, kind="stable")
        short, long = np.split(order, [np.count_nonzero(sizes <= _MAX_SQL_WORD_BYTES)])
        merged = [
            self._merge(batch)
            for _, batch in column_blocks(uncached.take(short), _BYTES_PER_QUERY)
        ]
        heap_merged = [
            merge_long_word(word, self._ranks)
            for word in uncached.take(long).to_pylist()
        ]
        merged = pa.concat_arrays(
            [*merged, pa.array(heap_merged, self._encodings.type)]
        )
        self._words = dict_encoded.dictionary
        self._encodings = pa.concat_arrays(
            [self._encodings, merged.take(np.argsort(order))]
        )
        return dict_encoded.indices[num_cached:]

    def _merge(self, words: Texts) -> pa.ListArray:
        ids = self._byte_ids[words.data]
        starts = arrays.concat_ranges(0, words.sizes).astype(np.uint8)
        next_ids = np.roll(ids, -1)
        next_ids[words.bounds[1:] - 1] = -1
        rows = {
            "word": arrays.group_indices(words.sizes).astype(np.int32),
            "start": starts,
        }
        rows |= {"stop": starts + 1, "id": ids, "next_id": next_ids}
        tokens = self._query(MERGE_WORDS_SQL, word_bytes=rows)
        return arrays.to_list_array(
            tokens["id"].to_numpy(), np.bincount(tokens["word"].to_numpy())
        )

    def _query(self, statement: str, **tables: dict) -> pa.Table:
        for name, columns in tables.items():
            self._database.register(name, pa.table(columns))
        return self._database.sql(statement).to_arrow_table()


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word in O(n log n) by repeatedly merging its leftmost lowest-rank pair."""
    size, heap = len(word), []
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size + 1))

    def push_pair(start: int) -> None:
        if start >= 0 and next_pos[start] < size:
            stop = next_pos[next_pos[start]]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = next_pos[start]
        if middle and next_pos[middle] == stop:
            next_pos[start], next_pos[middle], prev_pos[stop] = stop, 0, start
            push_pair(prev_pos[start])
            push_pair(start)
    return [
        ranks[word[start:stop]] for start, stop in enumerate(next_pos[:size]) if stop
    ]
