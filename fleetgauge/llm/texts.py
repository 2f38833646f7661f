"""Blocks of texts as flat buffers, and their words, for use inside tasks.

Tasks work on many texts at once, a block at a time. Their memory follows the block size or the
longest text, whichever is larger, and never the size of a partition.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm import arrays

# Small enough for the arrays made from a block to stay in the processor's cache.
BLOCK_BYTES = 1 << 18

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _make_translation_table(separators: str) -> bytes:
    return bytes(_SPACE if chr(byte) in separators else byte for byte in range(256))


# Ways to spell words, as byte translations that turn every separator into a space.
EXACT = _make_translation_table(string.whitespace)
LOWER_CASE = EXACT.lower()
ALPHANUMERIC = _make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
).lower()


@dataclass(frozen=True)
class Texts:
    """Byte strings laid end to end. Text `i` is `raw[bounds[i]:bounds[i + 1]]`."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """The values of a binary column without nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        raw = (
            data[bounds[0] : bounds[-1]].to_pybytes() if bounds[-1] > bounds[0] else b""
        )
        return cls(raw, bounds - bounds[0])

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        spans = zip(starts.tolist(), stops.tolist())
        return pa.array([self.raw[start:stop] for start, stop in spans], pa.binary())

    def gram_hashes(self, width: int) -> np.ndarray:
        """A hash of every `width` consecutive bytes, also across the ends of texts."""
        covered = min(width, 8)
        count = max(len(self.raw) - covered + 1, 0)
        hashes = arrays.mix64(
            _uint64_windows(self.raw)[:count] & _LOW_BYTE_MASKS[covered]
        )
        return arrays.rolling_hashes(hashes, width, covered)


class Words:
    """The words of a block of texts. Text `i` holds words `bounds[i]` up to `bounds[i + 1]`."""

    def __init__(self, texts: Texts, spelling: bytes):
        self._raw = texts.raw.translate(spelling)
        inside = np.frombuffer(self._raw, np.uint8) != _SPACE
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[texts.bounds] = False
        self.starts = np.flatnonzero(inside & ~joined[:-1])
        self.stops = np.flatnonzero(inside & ~joined[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        eight = _uint64_windows(self._raw)
        sizes = self.stops - self.starts
        heads = eight[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = arrays.mix64(heads) + sizes.view(np.uint64) * arrays.GOLDEN_GAMMA
        long = np.flatnonzero(sizes > 8)
        more = (sizes[long] - 1) // 8
        word = np.repeat(long, more)
        step = arrays.concat_ranges(1, more) * 8
        parts = (
            eight[self.starts[word] + step]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word] - step, 8)]
        )
        parts = arrays.mix64(arrays.mix64(parts) + step.view(np.uint64))
        hashes[long] += arrays.group_sums(
            parts, arrays.sizes_to_offsets(more), np.uint64
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `width` words within a text, in order, and each text's count."""
        counts = np.maximum(self.counts - width + 1, 0)
        hashes = arrays.rolling_hashes(self.hashes(), width)
        return hashes[arrays.concat_ranges(self.bounds[:-1], counts)], counts

    def column(self) -> pa.Array:
        """The words themselves."""
        letters = self._raw.translate(None, b" ")
        return binary_column(letters, arrays.sizes_to_offsets(self.stops - self.starts))

    def phrases(self, firsts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Each non-empty range of words, joined by single spaces."""
        spans = zip(self.starts[firsts].tolist(), self.stops[stops - 1].tolist())
        return pa.array(
            [b" ".join(self._raw[a:b].split()) for a, b in spans], pa.binary()
        )


def binary_column(raw: bytes, bounds: np.ndarray) -> pa.Array:
    """The parts of `raw` between consecutive bounds, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def block_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut consecutive rows into blocks whose sizes add up to about `limit`."""
    firsts = np.flatnonzero(
        arrays.changes(arrays.sizes_to_offsets(sizes)[:-1] // limit)
    )
    return [
        slice(first, stop) for first, stop in pairwise([*firsts.tolist(), len(sizes)])
    ]


def column_blocks(
    column: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """A binary column in blocks of about `limit` bytes: which rows, and their texts."""
    for rows in block_slices(pc.binary_length(column).to_numpy(), limit):
        yield rows, Texts.of(column[rows])


def text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The rows of a partition in blocks of about `limit` bytes of `text`."""
    for batch in batches:
        for rows, texts in column_blocks(batch["text"], limit):
            yield batch[rows], texts


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by a key anew, so that no key spans two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = np.flatnonzero(arrays.changes(batch[key].to_numpy()))[-1]
        if last_group or (waiting and waiting[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*waiting, batch[:last_group]])
            waiting = []
        waiting.append(batch[last_group:])
    if waiting:
        yield pa.concat_batches(waiting)


def group_slices(keys: np.ndarray, sizes: np.ndarray, limit: int) -> list[slice]:
    """Like `block_slices`, but adjacent rows with equal keys stay together."""
    bounds = np.append(np.flatnonzero(arrays.changes(keys)), len(keys))
    blocks = block_slices(arrays.group_sums(sizes, bounds), limit)
    return [slice(bounds[block.start], bounds[block.stop]) for block in blocks]


def _uint64_windows(raw: bytes) -> np.ndarray:
    """The eight bytes that start at each position, as one number."""
    return np.ndarray(len(raw), "<u8", raw + bytes(8), strides=1)
