"""Find repeated windows in a text shard using its suffix array and Burrows-Wheeler transform (BWT).

LCP construction follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform" (2013), capped at the window length.
"""

from __future__ import annotations

import numpy as np

from fleetgauge.llm import arrays
from fleetgauge.llm.texts import Texts

# Two ranks and a position are packed into one 63-bit sort key.
MAX_SYMBOLS = 1 << 21

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def find_repeated_windows(
    texts: Texts, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of `length`-byte windows that occur more than once.

    Windows never cross text boundaries. Text `i` represents `copy_counts[i]` identical texts.
    """
    symbols = _encode_symbols(texts)
    suffix_array = build_suffix_array(symbols, length)
    lcp = compute_bounded_lcp(symbols[suffix_array - 1], length)

    num_windows = np.maximum(texts.sizes - length + 1, 0)
    positions = arrays.concat_ranges(texts.bounds[:-1], num_windows)
    text_ids = arrays.group_indices(num_windows)
    interval_ids = np.empty(len(symbols), np.int32)
    interval_ids[suffix_array] = np.cumsum(lcp < length, dtype=np.int32)
    interval_ids = interval_ids[positions + text_ids]
    return positions[np.bincount(interval_ids, copy_counts[text_ids])[interval_ids] > 1]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first `depth` symbols.

    The last symbol must be the only zero. Each pass sorts only the suffixes that are still tied.
    """
    count = len(symbols)
    if count > MAX_SYMBOLS:
        raise ValueError(f"a shard of {count} symbols is larger than {MAX_SYMBOLS}")
    index_bits = (count - 1).bit_length()
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = min((63 - index_bits) // symbol_bits, count)
    prefix_keys = np.zeros(count, np.int64)
    for offset in range(prefix_len):
        prefix_keys <<= symbol_bits
        prefix_keys[: count - offset] |= symbols[offset:]

    suffix_array = np.empty(count, np.int64)
    rank = np.empty(count, np.int32)
    slots = suffixes = np.arange(count)
    while len(slots):
        sort_keys = prefix_keys << index_bits | suffixes
        sort_keys.sort()
        suffix_array[slots] = suffixes = sort_keys & ((1 << index_bits) - 1)
        if prefix_len >= depth:
            break
        is_group_start = arrays.changes(sort_keys >> index_bits)
        rank[suffixes] = group_ranks = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        prefix_keys = group_ranks[tied] << index_bits | rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from the BWT, capping values at `limit`.

    Level `n` holds the suffix array intervals of strings of length `n`. Extending each interval
    backwards by every BWT symbol it contains gives the next level. If the LCP value at a new
    interval's end is unset, it is set to `n`; only those intervals advance to the next level.
    """
    count = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    is_group_start = arrays.changes(bwt[symbol_order])
    lf_mapping, prev_occ, next_occ = np.empty((3, count), np.int32)
    lf_mapping[symbol_order] = np.arange(count)
    prev_occ[symbol_order] = np.where(is_group_start, -1, np.roll(symbol_order, 1))
    next_occ[symbol_order] = np.where(
        np.roll(is_group_start, -1), count, np.roll(symbol_order, -1)
    )

    lcp = np.full(count + 1, limit, np.min_scalar_type(limit))
    lcp[[0, count]] = 0
    starts, stops = np.array([[0], [count]], np.int32)
    for level in range(limit):
        sizes = stops - starts
        rows = arrays.concat_ranges(starts, sizes)
        first_occ = rows.compress(prev_occ[rows] < np.repeat(starts, sizes))
        last_occ = rows.compress(next_occ[rows] >= np.repeat(stops, sizes))
        starts = np.sort(lf_mapping[first_occ])
        stops = np.sort(lf_mapping[last_occ]) + 1
        unset = np.flatnonzero(lcp.take(stops) == limit)
        if not len(unset):
            break
        starts, stops = starts[unset], stops[unset]
        lcp[stops] = level
    return lcp[:count]


def _encode_symbols(texts: Texts) -> np.ndarray:
    """Remap the texts to a compact alphabet and append a separator to each."""
    present = np.bincount(texts.data, minlength=256) > 0
    alphabet = (np.cumsum(present) - 1 + _FIRST_BYTE).astype(np.uint16)
    symbols = np.insert(alphabet.take(texts.data), texts.bounds[1:], _SEPARATOR)
    symbols[-1] = _END
    return symbols
